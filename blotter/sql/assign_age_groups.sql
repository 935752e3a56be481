-- uses: star_schema
SELECT r.vict_age, g.age_group_key, g.age_group_label, r.rows FROM (
  SELECT vict_age, CAST(count(*) AS BIGINT) AS rows FROM crime_reports GROUP BY vict_age) r
LEFT JOIN dim_age_group g
  ON CASE WHEN r.vict_age BETWEEN 0 AND 200 THEN r.vict_age ELSE -1 END BETWEEN g.age_min AND g.age_max
