-- uses: star_schema
SELECT CAST((SELECT count(*) FROM crime_reports) AS BIGINT) AS raw_rows, CAST(count(*) AS BIGINT) AS fact_rows,
       CAST((SELECT count(*) FROM crime_reports) - count(*) AS BIGINT) AS difference
FROM fact_crime
