-- uses: star_schema
SELECT concat_ws(',', CASE WHEN grouping(d.year) = 0 THEN 'year' END, CASE WHEN grouping(a.area_name) = 0 THEN 'division' END,
                 CASE WHEN grouping(c.crm_cd) = 0 THEN 'crm_cd' END,
                 CASE WHEN grouping(g.age_group_label) = 0 THEN 'age_group_label' END) AS grouped_by,
       d.year, a.area_name AS division, c.crm_cd, g.age_group_label, count(*) AS incidents,
       CAST(sum(coalesce(w.flag_code, 0)) AS BIGINT) AS armed, count(DISTINCT d.date_occ) AS active_days
FROM fact_crime f LEFT JOIN dim_date d USING (date_key) LEFT JOIN dim_area a USING (area_key)
LEFT JOIN dim_crime c USING (crime_key) LEFT JOIN dim_age_group g USING (age_group_key) LEFT JOIN weapon_flag w USING (weapon_key)
GROUP BY CUBE (d.year, a.area_name, c.crm_cd, g.age_group_label)
