SELECT dr_no, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT ingested_at) AS BIGINT) AS versions,
       min(ingested_at) AS first_ingested, max(ingested_at) AS last_ingested
FROM crime_reports GROUP BY dr_no HAVING count(*) >= 2
