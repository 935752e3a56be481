SELECT table_name, CAST(position AS INT) AS position, column_name, data_type FROM (VALUES
  ('dim_date', 1, 'date_key', 'int'),
  ('dim_date', 2, 'date_occ', 'date'),
  ('dim_date', 3, 'year', 'int'),
  ('dim_date', 4, 'month', 'int'),
  ('dim_date', 5, 'day', 'int'),
  ('dim_date', 6, 'day_of_week', 'int'),
  ('dim_area', 1, 'area_key', 'int'),
  ('dim_area', 2, 'area', 'int'),
  ('dim_area', 3, 'area_name', 'string'),
  ('dim_area', 4, 'rpt_dist_no', 'int'),
  ('dim_crime', 1, 'crime_key', 'int'),
  ('dim_crime', 2, 'crm_cd', 'int'),
  ('dim_crime', 3, 'crm_cd_desc', 'string'),
  ('dim_premis', 1, 'premis_key', 'int'),
  ('dim_premis', 2, 'premis_cd', 'int'),
  ('dim_premis', 3, 'premis_desc', 'string'),
  ('dim_weapon', 1, 'weapon_key', 'int'),
  ('dim_weapon', 2, 'weapon_used_cd', 'int'),
  ('dim_weapon', 3, 'weapon_desc', 'string'),
  ('dim_status', 1, 'status_key', 'int'),
  ('dim_status', 2, 'status', 'string'),
  ('dim_status', 3, 'status_desc', 'string'),
  ('dim_age_group', 1, 'age_group_key', 'int'),
  ('dim_age_group', 2, 'age_group_label', 'string'),
  ('dim_age_group', 3, 'age_min', 'int'),
  ('dim_age_group', 4, 'age_max', 'int'),
  ('fact_crime', 1, 'dr_no', 'bigint'),
  ('fact_crime', 2, 'date_key', 'int'),
  ('fact_crime', 3, 'area_key', 'int'),
  ('fact_crime', 4, 'crime_key', 'int'),
  ('fact_crime', 5, 'premis_key', 'int'),
  ('fact_crime', 6, 'weapon_key', 'int'),
  ('fact_crime', 7, 'status_key', 'int'),
  ('fact_crime', 8, 'age_group_key', 'int'),
  ('fact_crime', 9, 'time_occ', 'int'),
  ('fact_crime', 10, 'vict_age', 'int'),
  ('fact_crime', 11, 'vict_sex', 'string'),
  ('fact_crime', 12, 'vict_descent', 'string'),
  ('fact_crime', 13, 'lat', 'double'),
  ('fact_crime', 14, 'lon', 'double'),
  ('fact_crime', 15, 'crm_cd_1', 'int'),
  ('fact_crime', 16, 'crm_cd_2', 'int'),
  ('fact_crime', 17, 'crm_cd_3', 'int'),
  ('fact_crime', 18, 'crm_cd_4', 'int')
) AS t(table_name, position, column_name, data_type)
