WITH versions AS (SELECT DISTINCT * FROM (FROM crime_reports UNION ALL FROM crime_reports_late)),
texts AS (SELECT dr_no, ingested_at, CAST(COLUMNS(* EXCLUDE (dr_no, ingested_at)) AS VARCHAR) FROM versions),
cells AS (FROM texts UNPIVOT INCLUDE NULLS (new_value FOR column_name IN (COLUMNS(* EXCLUDE (dr_no, ingested_at))))),
steps AS (SELECT *, lag(new_value) OVER w AS old_value, row_number() OVER w AS step FROM cells
          WINDOW w AS (PARTITION BY dr_no, column_name ORDER BY ingested_at))
SELECT dr_no, ingested_at AS changed_at, column_name, old_value, new_value
FROM steps WHERE step > 1 AND old_value IS DISTINCT FROM new_value
