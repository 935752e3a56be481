WITH all_rows AS (SELECT * FROM crime_reports UNION ALL SELECT * FROM crime_reports_late),
firsts AS (
  SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY dr_no ORDER BY ingested_at) AS rn FROM all_rows)
  WHERE rn = 1
),
dated AS (
  SELECT area_name, CASE WHEN regexp_full_match(split_part(date_occ, ' ', 1), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                         THEN CAST(try_strptime(split_part(date_occ, ' ', 1), '%m/%d/%Y') AS DATE) END AS d
  FROM firsts WHERE area IS NOT NULL AND area_name IS NOT NULL AND rpt_dist_no IS NOT NULL
)
SELECT area_name AS division, CAST(year(d) AS INT) AS year, CAST(month(d) AS INT) AS month, CAST(count(*) AS BIGINT) AS n
FROM dated WHERE d IS NOT NULL GROUP BY 1, 2, 3
