-- uses: star_schema
, key_values AS (
  SELECT 'dim_date' AS table_name, 'date_key' AS key_columns, CAST(date_key AS VARCHAR) AS v, date_key IS NULL AS has_null FROM dim_date
  UNION ALL SELECT 'dim_area', 'area_key', CAST(area_key AS VARCHAR), area_key IS NULL FROM dim_area
  UNION ALL SELECT 'dim_crime', 'crime_key', CAST(crime_key AS VARCHAR), crime_key IS NULL FROM dim_crime
  UNION ALL SELECT 'dim_premis', 'premis_key', CAST(premis_key AS VARCHAR), premis_key IS NULL FROM dim_premis
  UNION ALL SELECT 'dim_weapon', 'weapon_key', CAST(weapon_key AS VARCHAR), weapon_key IS NULL FROM dim_weapon
  UNION ALL SELECT 'dim_status', 'status_key', CAST(status_key AS VARCHAR), status_key IS NULL FROM dim_status
  UNION ALL SELECT 'dim_age_group', 'age_group_key', CAST(age_group_key AS VARCHAR), age_group_key IS NULL FROM dim_age_group
  UNION ALL SELECT 'fact_crime', 'dr_no', CAST(dr_no AS VARCHAR), dr_no IS NULL FROM fact_crime
  UNION ALL SELECT 'dim_date', 'date_occ', CAST(date_occ AS VARCHAR), date_occ IS NULL FROM dim_date
  UNION ALL SELECT 'dim_area', 'area,area_name,rpt_dist_no',
                   concat_ws('|', CAST(area AS VARCHAR), area_name, CAST(rpt_dist_no AS VARCHAR)),
                   area IS NULL OR area_name IS NULL OR rpt_dist_no IS NULL FROM dim_area
  UNION ALL SELECT 'dim_crime', 'crm_cd', CAST(crm_cd AS VARCHAR), crm_cd IS NULL FROM dim_crime
  UNION ALL SELECT 'dim_premis', 'premis_cd', CAST(premis_cd AS VARCHAR), premis_cd IS NULL FROM dim_premis
  UNION ALL SELECT 'dim_weapon', 'weapon_used_cd', CAST(weapon_used_cd AS VARCHAR), weapon_used_cd IS NULL FROM dim_weapon
  UNION ALL SELECT 'dim_status', 'status', status, status IS NULL FROM dim_status
  UNION ALL SELECT 'dim_age_group', 'age_group_label', age_group_label, age_group_label IS NULL FROM dim_age_group
)
SELECT table_name, key_columns,
       CAST(count(*) FILTER (WHERE NOT has_null AND n > 1) AS BIGINT) AS duplicate_values,
       CAST(coalesce(sum(n) FILTER (WHERE has_null), 0) AS BIGINT) AS null_rows
FROM (SELECT table_name, key_columns, v, has_null, count(*) AS n FROM key_values GROUP BY ALL)
GROUP BY table_name, key_columns
