-- uses: star_schema
SELECT r.raw_status, r.code, s.status_key, r.rows FROM (
  SELECT status AS raw_status, coalesce(trim(upper(status), ' '), 'UNK') AS code, CAST(count(*) AS BIGINT) AS rows
  FROM crime_reports GROUP BY status) r LEFT JOIN dim_status s ON s.status = r.code
