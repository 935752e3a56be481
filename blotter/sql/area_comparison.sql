-- uses: star_schema
SELECT division, incidents, share, CAST(rank() OVER (ORDER BY incidents DESC) AS INT) AS rank
FROM (SELECT a.area_name AS division, CAST(count(*) AS BIGINT) AS incidents,
             count(*) / (SELECT count(*) FROM fact_crime WHERE area_key IS NOT NULL) AS share
      FROM fact_crime f JOIN dim_area a USING (area_key) GROUP BY a.area_name)
