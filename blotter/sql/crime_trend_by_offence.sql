-- uses: star_schema
SELECT d.year, d.month, c.crm_cd, c.crm_cd_desc, CAST(count(*) AS BIGINT) AS incidents
FROM fact_crime f JOIN dim_date d USING (date_key) JOIN dim_crime c USING (crime_key)
GROUP BY d.year, d.month, c.crm_cd, c.crm_cd_desc
