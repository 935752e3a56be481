-- uses: star_schema
SELECT crm_cd, crm_cd_desc, incidents, share, CAST(rank() OVER (ORDER BY incidents DESC) AS INT) AS rank
FROM (SELECT c.crm_cd, c.crm_cd_desc, CAST(count(*) AS BIGINT) AS incidents,
             count(*) / (SELECT count(*) FROM fact_crime) AS share
      FROM fact_crime f JOIN dim_crime c USING (crime_key) GROUP BY c.crime_key, c.crm_cd, c.crm_cd_desc)
