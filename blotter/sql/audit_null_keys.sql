-- uses: star_schema
SELECT CAST(count(*) FILTER (WHERE date_key IS NULL) AS BIGINT) AS date_null,
       CAST(count(*) FILTER (WHERE area_key IS NULL) AS BIGINT) AS area_null,
       CAST(count(*) FILTER (WHERE crime_key IS NULL) AS BIGINT) AS crime_null,
       CAST(count(*) FILTER (WHERE premis_key IS NULL) AS BIGINT) AS premis_null,
       CAST(count(*) FILTER (WHERE weapon_key IS NULL) AS BIGINT) AS weapon_null,
       CAST(count(*) FILTER (WHERE status_key IS NULL) AS BIGINT) AS status_null,
       CAST(count(*) FILTER (WHERE age_group_key IS NULL) AS BIGINT) AS age_group_null
FROM fact_crime
