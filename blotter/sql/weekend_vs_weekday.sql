-- uses: star_schema
SELECT CASE WHEN d.day_of_week IN (0, 6) THEN 'weekend' ELSE 'weekday' END AS day_type,
       CAST(count(*) AS BIGINT) AS incidents, CAST(count(DISTINCT f.date_key) AS BIGINT) AS days,
       round(count(*) / count(DISTINCT f.date_key), 6) AS per_day
FROM fact_crime f JOIN dim_date d USING (date_key) GROUP BY 1
