-- uses: star_schema
, missing AS (SELECT dr_no, 'offence' AS attribute, crm_cd_desc AS description FROM firsts WHERE crm_cd IS NULL
              UNION ALL SELECT dr_no, 'premises', premis_desc FROM firsts WHERE premis_cd IS NULL
              UNION ALL SELECT dr_no, 'weapon', weapon_desc FROM firsts WHERE weapon_used_cd IS NULL),
members AS (SELECT 'offence' AS attribute, crm_cd AS code, upper(trim(crm_cd_desc, ' ')) AS start FROM dim_crime
            UNION ALL SELECT 'premises', premis_cd, upper(trim(premis_desc, ' ')) FROM dim_premis
            UNION ALL SELECT 'weapon', weapon_used_cd, upper(trim(weapon_desc, ' ')) FROM dim_weapon),
fitting AS (SELECT m.dr_no, m.attribute, c.code, rank() OVER (PARTITION BY m.dr_no, m.attribute ORDER BY length(c.start) DESC) AS place
            FROM missing m JOIN members c ON c.attribute = m.attribute AND c.code <> -1 AND c.start <> ''
             AND starts_with(upper(trim(m.description, ' ')), c.start)
             AND NOT regexp_matches(substr(upper(trim(m.description, ' ')), length(c.start) + 1, 1), '[\p{L}\p{N}]')),
found AS (SELECT dr_no, attribute, CASE WHEN count(*) = 1 THEN min(code) END AS code FROM fitting WHERE place = 1 GROUP BY ALL)
SELECT dr_no, attribute, description, code FROM missing LEFT JOIN found USING (dr_no, attribute)
WHERE trim(description, ' ') <> ''
