-- uses: star_schema
SELECT 'date_key' AS key_column, 'dim_date' AS dimension,
       CAST((SELECT count(*) FROM fact_crime WHERE date_key IS NOT NULL AND date_key NOT IN (SELECT date_key FROM dim_date)) AS BIGINT) AS orphan_rows
UNION ALL SELECT 'area_key', 'dim_area', (SELECT count(*) FROM fact_crime WHERE area_key IS NOT NULL AND area_key NOT IN (SELECT area_key FROM dim_area))
UNION ALL SELECT 'crime_key', 'dim_crime', (SELECT count(*) FROM fact_crime WHERE crime_key IS NOT NULL AND crime_key NOT IN (SELECT crime_key FROM dim_crime))
UNION ALL SELECT 'premis_key', 'dim_premis', (SELECT count(*) FROM fact_crime WHERE premis_key IS NOT NULL AND premis_key NOT IN (SELECT premis_key FROM dim_premis))
UNION ALL SELECT 'weapon_key', 'dim_weapon', (SELECT count(*) FROM fact_crime WHERE weapon_key IS NOT NULL AND weapon_key NOT IN (SELECT weapon_key FROM dim_weapon))
UNION ALL SELECT 'status_key', 'dim_status', (SELECT count(*) FROM fact_crime WHERE status_key IS NOT NULL AND status_key NOT IN (SELECT status_key FROM dim_status))
UNION ALL SELECT 'age_group_key', 'dim_age_group', (SELECT count(*) FROM fact_crime WHERE age_group_key IS NOT NULL AND age_group_key NOT IN (SELECT age_group_key FROM dim_age_group))
