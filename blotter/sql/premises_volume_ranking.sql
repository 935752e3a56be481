-- uses: star_schema
SELECT premis_cd, premis_desc, incidents, share, CAST(rank() OVER (ORDER BY incidents DESC) AS INT) AS rank
FROM (SELECT p.premis_cd, p.premis_desc, CAST(count(*) AS BIGINT) AS incidents,
             count(*) / (SELECT count(*) FROM fact_crime) AS share
      FROM fact_crime f JOIN dim_premis p USING (premis_key) GROUP BY p.premis_key, p.premis_cd, p.premis_desc)
