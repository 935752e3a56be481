-- uses: star_schema
SELECT g.age_group_label, f.vict_sex, f.vict_descent, CAST(count(*) AS BIGINT) AS incidents,
       count(*) / (SELECT count(*) FROM fact_crime) AS share
FROM fact_crime f LEFT JOIN dim_age_group g USING (age_group_key) GROUP BY ALL
