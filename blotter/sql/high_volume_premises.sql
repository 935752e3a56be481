-- uses: star_schema
SELECT p.premis_cd, p.premis_desc, CAST(count(*) AS BIGINT) AS incidents
FROM fact_crime f JOIN dim_premis p USING (premis_key) GROUP BY p.premis_key, p.premis_cd, p.premis_desc HAVING count(*) > 1000
