-- uses: star_schema
SELECT weapon_used_cd, weapon_desc, CAST(flag_description AS INT) AS flag_description, CAST(flag_code AS INT) AS flag_code FROM weapon_flag
