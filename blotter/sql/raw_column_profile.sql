SELECT CAST(position AS INT) AS position, column_name, data_type, CAST(rows AS BIGINT) AS rows, CAST(null_rows AS BIGINT) AS null_rows, CAST(blank_rows AS BIGINT) AS blank_rows, CAST(invalid_rows AS BIGINT) AS invalid_rows FROM (
SELECT 1 AS position, 'dr_no' AS column_name, 'bigint' AS data_type, count(*) AS rows, count(*) FILTER (WHERE dr_no IS NULL) AS null_rows, 0 AS blank_rows, 0 AS invalid_rows FROM crime_reports
UNION ALL
SELECT 2 AS position, 'date_occ' AS column_name, 'string' AS data_type, count(*) AS rows, count(*) FILTER (WHERE date_occ IS NULL) AS null_rows, count(*) FILTER (WHERE trim(date_occ, ' ') = '') AS blank_rows, count(*) FILTER (WHERE date_occ IS NOT NULL AND NOT coalesce(regexp_full_match(split_part(date_occ, ' ', 1), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') AND try_strptime(split_part(date_occ, ' ', 1), '%m/%d/%Y') IS NOT NULL, false)) AS invalid_rows FROM crime_reports
UNION ALL
SELECT 3 AS position, 'time_occ' AS column_name, 'int' AS data_type, count(*) AS rows, count(*) FILTER (WHERE time_occ IS NULL) AS null_rows, 0 AS blank_rows, 0 AS invalid_rows FROM crime_reports
UNION ALL
SELECT 4 AS position, 'area' AS column_name, 'int' AS data_type, count(*) AS rows, count(*) FILTER (WHERE area IS NULL) AS null_rows, 0 AS blank_rows, 0 AS invalid_rows FROM crime_reports
UNION ALL
SELECT 5 AS position, 'area_name' AS column_name, 'string' AS data_type, count(*) AS rows, count(*) FILTER (WHERE area_name IS NULL) AS null_rows, count(*) FILTER (WHERE trim(area_name, ' ') = '') AS blank_rows, 0 AS invalid_rows FROM crime_reports
UNION ALL
SELECT 6 AS position, 'rpt_dist_no' AS column_name, 'int' AS data_type, count(*) AS rows, count(*) FILTER (WHERE rpt_dist_no IS NULL) AS null_rows, 0 AS blank_rows, 0 AS invalid_rows FROM crime_reports
UNION ALL
SELECT 7 AS position, 'crm_cd' AS column_name, 'int' AS data_type, count(*) AS rows, count(*) FILTER (WHERE crm_cd IS NULL) AS null_rows, 0 AS blank_rows, 0 AS invalid_rows FROM crime_reports
UNION ALL
SELECT 8 AS position, 'crm_cd_desc' AS column_name, 'string' AS data_type, count(*) AS rows, count(*) FILTER (WHERE crm_cd_desc IS NULL) AS null_rows, count(*) FILTER (WHERE trim(crm_cd_desc, ' ') = '') AS blank_rows, 0 AS invalid_rows FROM crime_reports
UNION ALL
SELECT 9 AS position, 'premis_cd' AS column_name, 'int' AS data_type, count(*) AS rows, count(*) FILTER (WHERE premis_cd IS NULL) AS null_rows, 0 AS blank_rows, 0 AS invalid_rows FROM crime_reports
UNION ALL
SELECT 10 AS position, 'premis_desc' AS column_name, 'string' AS data_type, count(*) AS rows, count(*) FILTER (WHERE premis_desc IS NULL) AS null_rows, count(*) FILTER (WHERE trim(premis_desc, ' ') = '') AS blank_rows, 0 AS invalid_rows FROM crime_reports
UNION ALL
SELECT 11 AS position, 'weapon_used_cd' AS column_name, 'int' AS data_type, count(*) AS rows, count(*) FILTER (WHERE weapon_used_cd IS NULL) AS null_rows, 0 AS blank_rows, 0 AS invalid_rows FROM crime_reports
UNION ALL
SELECT 12 AS position, 'weapon_desc' AS column_name, 'string' AS data_type, count(*) AS rows, count(*) FILTER (WHERE weapon_desc IS NULL) AS null_rows, count(*) FILTER (WHERE trim(weapon_desc, ' ') = '') AS blank_rows, 0 AS invalid_rows FROM crime_reports
UNION ALL
SELECT 13 AS position, 'status' AS column_name, 'string' AS data_type, count(*) AS rows, count(*) FILTER (WHERE status IS NULL) AS null_rows, count(*) FILTER (WHERE trim(status, ' ') = '') AS blank_rows, 0 AS invalid_rows FROM crime_reports
UNION ALL
SELECT 14 AS position, 'status_desc' AS column_name, 'string' AS data_type, count(*) AS rows, count(*) FILTER (WHERE status_desc IS NULL) AS null_rows, count(*) FILTER (WHERE trim(status_desc, ' ') = '') AS blank_rows, 0 AS invalid_rows FROM crime_reports
UNION ALL
SELECT 15 AS position, 'vict_age' AS column_name, 'int' AS data_type, count(*) AS rows, count(*) FILTER (WHERE vict_age IS NULL) AS null_rows, 0 AS blank_rows, count(*) FILTER (WHERE vict_age < 0 OR vict_age > 200) AS invalid_rows FROM crime_reports
UNION ALL
SELECT 16 AS position, 'vict_sex' AS column_name, 'string' AS data_type, count(*) AS rows, count(*) FILTER (WHERE vict_sex IS NULL) AS null_rows, count(*) FILTER (WHERE trim(vict_sex, ' ') = '') AS blank_rows, 0 AS invalid_rows FROM crime_reports
UNION ALL
SELECT 17 AS position, 'vict_descent' AS column_name, 'string' AS data_type, count(*) AS rows, count(*) FILTER (WHERE vict_descent IS NULL) AS null_rows, count(*) FILTER (WHERE trim(vict_descent, ' ') = '') AS blank_rows, 0 AS invalid_rows FROM crime_reports
UNION ALL
SELECT 18 AS position, 'lat' AS column_name, 'double' AS data_type, count(*) AS rows, count(*) FILTER (WHERE lat IS NULL) AS null_rows, 0 AS blank_rows, 0 AS invalid_rows FROM crime_reports
UNION ALL
SELECT 19 AS position, 'lon' AS column_name, 'double' AS data_type, count(*) AS rows, count(*) FILTER (WHERE lon IS NULL) AS null_rows, 0 AS blank_rows, 0 AS invalid_rows FROM crime_reports
UNION ALL
SELECT 20 AS position, 'crm_cd_1' AS column_name, 'int' AS data_type, count(*) AS rows, count(*) FILTER (WHERE crm_cd_1 IS NULL) AS null_rows, 0 AS blank_rows, 0 AS invalid_rows FROM crime_reports
UNION ALL
SELECT 21 AS position, 'crm_cd_2' AS column_name, 'int' AS data_type, count(*) AS rows, count(*) FILTER (WHERE crm_cd_2 IS NULL) AS null_rows, 0 AS blank_rows, 0 AS invalid_rows FROM crime_reports
UNION ALL
SELECT 22 AS position, 'crm_cd_3' AS column_name, 'int' AS data_type, count(*) AS rows, count(*) FILTER (WHERE crm_cd_3 IS NULL) AS null_rows, 0 AS blank_rows, 0 AS invalid_rows FROM crime_reports
UNION ALL
SELECT 23 AS position, 'crm_cd_4' AS column_name, 'int' AS data_type, count(*) AS rows, count(*) FILTER (WHERE crm_cd_4 IS NULL) AS null_rows, 0 AS blank_rows, 0 AS invalid_rows FROM crime_reports
UNION ALL
SELECT 24 AS position, 'ingested_at' AS column_name, 'timestamp' AS data_type, count(*) AS rows, count(*) FILTER (WHERE ingested_at IS NULL) AS null_rows, 0 AS blank_rows, 0 AS invalid_rows FROM crime_reports
)
