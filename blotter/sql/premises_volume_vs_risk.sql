-- uses: star_schema
, rates AS (
  SELECT premis_cd, premis_desc, incidents, weapon_rate,
         CAST(rank() OVER (ORDER BY weapon_rate DESC NULLS LAST) AS INT) AS risk_rank
  FROM (SELECT p.premis_cd, p.premis_desc, CAST(count(*) AS BIGINT) AS incidents,
               round(sum(w.flag_description) / count(*), 6) AS weapon_rate
        FROM fact_crime f JOIN dim_premis p USING (premis_key) LEFT JOIN weapon_flag w USING (weapon_key)
        GROUP BY p.premis_key, p.premis_cd, p.premis_desc HAVING count(*) > 1000)
),
overall AS (
  SELECT round(sum(coalesce(w.flag_description, 0)) / count(*), 6) AS citywide_rate
  FROM fact_crime f LEFT JOIN weapon_flag w USING (weapon_key)
)
SELECT premis_cd, premis_desc, incidents, CAST(rank() OVER (ORDER BY incidents DESC) AS INT) AS volume_rank,
       weapon_rate, risk_rank, citywide_rate,
       concat_ws(', ', CASE WHEN incidents > (SELECT avg(incidents) FROM rates) THEN 'busy' ELSE 'quiet' END,
                 CASE WHEN weapon_rate > citywide_rate THEN 'risky' ELSE 'safer' END) AS profile
FROM rates CROSS JOIN overall
