WITH t AS (
  SELECT date_occ AS date_text, count(*) AS rows,
         CASE WHEN regexp_full_match(split_part(date_occ, ' ', 1), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
              THEN CAST(try_strptime(split_part(date_occ, ' ', 1), '%m/%d/%Y') AS DATE) END AS occ_date
  FROM crime_reports GROUP BY date_occ
)
SELECT date_text, occ_date, CAST(year(occ_date) AS INT) AS year, CAST(month(occ_date) AS INT) AS month,
       CAST(day(occ_date) AS INT) AS day, CAST(dayofweek(occ_date) AS INT) AS day_of_week,
       CASE WHEN date_text IS NOT NULL THEN occ_date IS NOT NULL END AS valid, CAST(rows AS BIGINT) AS rows
FROM t
