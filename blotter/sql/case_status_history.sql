WITH versions AS (
  SELECT DISTINCT dr_no, ingested_at, coalesce(trim(upper(status), ' '), 'UNK') AS status
  FROM (SELECT * FROM crime_reports UNION ALL SELECT * FROM crime_reports_late)
),
starts AS (
  SELECT * FROM versions
  QUALIFY status IS DISTINCT FROM lag(status) OVER (PARTITION BY dr_no ORDER BY ingested_at)
)
SELECT dr_no, status, ingested_at AS valid_from,
       lead(ingested_at) OVER (PARTITION BY dr_no ORDER BY ingested_at) AS valid_to,
       lead(ingested_at) OVER (PARTITION BY dr_no ORDER BY ingested_at) IS NULL AS is_current
FROM starts
