-- uses: star_schema
SELECT f.dr_no, d.date_occ, d.year, d.month, d.day, d.day_of_week, a.area, a.area_name, a.rpt_dist_no,
       c.crm_cd, c.crm_cd_desc, p.premis_cd, p.premis_desc, w.weapon_used_cd, w.weapon_desc, s.status, s.status_desc,
       g.age_group_label, f.time_occ, f.vict_age, f.vict_sex, f.vict_descent, f.lat, f.lon, f.crm_cd_1, f.crm_cd_2, f.crm_cd_3, f.crm_cd_4
FROM fact_crime f LEFT JOIN dim_date d USING (date_key) LEFT JOIN dim_area a USING (area_key)
LEFT JOIN dim_crime c USING (crime_key) LEFT JOIN dim_premis p USING (premis_key) LEFT JOIN dim_weapon w USING (weapon_key)
LEFT JOIN dim_status s USING (status_key) LEFT JOIN dim_age_group g USING (age_group_key)
