-- uses: star_schema
SELECT table_name, CAST(n AS BIGINT) AS rows FROM (SELECT 'dim_date' AS table_name, (SELECT count(*) FROM dim_date) AS n
      UNION ALL SELECT 'dim_area', (SELECT count(*) FROM dim_area)
      UNION ALL SELECT 'dim_crime', (SELECT count(*) FROM dim_crime)
      UNION ALL SELECT 'dim_premis', (SELECT count(*) FROM dim_premis)
      UNION ALL SELECT 'dim_weapon', (SELECT count(*) FROM dim_weapon)
      UNION ALL SELECT 'dim_status', (SELECT count(*) FROM dim_status)
      UNION ALL SELECT 'dim_age_group', (SELECT count(*) FROM dim_age_group)
      UNION ALL SELECT 'fact_crime', (SELECT count(*) FROM fact_crime))
