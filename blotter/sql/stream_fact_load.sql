WITH all_rows AS (SELECT * FROM crime_reports UNION ALL SELECT * FROM crime_reports_late),
firsts AS (
  SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY dr_no ORDER BY ingested_at) AS rn FROM all_rows)
  WHERE rn = 1
)
SELECT f.dr_no, f.ingested_at,
       CASE WHEN regexp_full_match(split_part(f.date_occ, ' ', 1), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
            THEN CAST(try_strptime(split_part(f.date_occ, ' ', 1), '%m/%d/%Y') AS DATE) END AS occ_date,
       f.area, f.area_name, f.rpt_dist_no, coalesce(f.crm_cd, -1) AS crm_cd, coalesce(f.premis_cd, -1) AS premis_cd,
       coalesce(f.weapon_used_cd, -1) AS weapon_used_cd, coalesce(trim(upper(f.status), ' '), 'UNK') AS status,
       coalesce(g.age_group_label, 'UNKNOWN / NOT PROVIDED') AS age_group_label
FROM firsts f
LEFT JOIN age_bands g ON f.vict_age BETWEEN 0 AND 200 AND f.vict_age BETWEEN g.age_min AND g.age_max
