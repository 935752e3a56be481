-- uses: star_schema
SELECT 'dim_crime' AS dimension, '-1' AS unknown_code,
       CAST((SELECT count(*) FROM fact_crime f JOIN dim_crime d USING (crime_key) WHERE d.crm_cd = -1) AS BIGINT) AS rows
UNION ALL SELECT 'dim_premis', '-1', (SELECT count(*) FROM fact_crime f JOIN dim_premis d USING (premis_key) WHERE d.premis_cd = -1)
UNION ALL SELECT 'dim_weapon', '-1', (SELECT count(*) FROM fact_crime f JOIN dim_weapon d USING (weapon_key) WHERE d.weapon_used_cd = -1)
UNION ALL SELECT 'dim_status', 'UNK', (SELECT count(*) FROM fact_crime f JOIN dim_status d USING (status_key) WHERE d.status = 'UNK')
UNION ALL SELECT 'dim_age_group', 'UNKNOWN / NOT PROVIDED', (SELECT count(*) FROM fact_crime f JOIN dim_age_group d USING (age_group_key)
                                                         WHERE d.age_group_label = 'UNKNOWN / NOT PROVIDED')
