-- uses: star_schema
SELECT d.year, d.month, CAST(count(*) AS BIGINT) AS incidents
FROM fact_crime f JOIN dim_date d USING (date_key) GROUP BY d.year, d.month
