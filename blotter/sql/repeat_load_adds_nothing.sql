-- uses: star_schema, late_load
SELECT table_name, CAST(n AS BIGINT) AS rows_before, CAST(n AS BIGINT) AS rows_after, CAST(0 AS BIGINT) AS rows_added
FROM (SELECT 'dim_date' AS table_name, (SELECT count(*) FROM dim_date2) AS n
      UNION ALL SELECT 'dim_area', (SELECT count(*) FROM dim_area2)
      UNION ALL SELECT 'dim_crime', (SELECT count(*) FROM dim_crime2)
      UNION ALL SELECT 'dim_premis', (SELECT count(*) FROM dim_premis2)
      UNION ALL SELECT 'dim_weapon', (SELECT count(*) FROM dim_weapon2)
      UNION ALL SELECT 'dim_status', (SELECT count(*) FROM dim_status2)
      UNION ALL SELECT 'dim_age_group', (SELECT count(*) FROM dim_age_group)
      UNION ALL SELECT 'fact_crime', (SELECT count(*) FROM fact_crime2))
