-- uses: star_schema
SELECT w.weapon_used_cd, w.weapon_desc, CAST(count(*) AS BIGINT) AS incidents,
       count(*) / (SELECT count(*) FROM fact_crime) AS share
FROM fact_crime f JOIN dim_weapon w USING (weapon_key) GROUP BY w.weapon_key, w.weapon_used_cd, w.weapon_desc
