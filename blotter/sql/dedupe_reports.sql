-- uses: star_schema
SELECT * EXCLUDE (occ_date, status_code) FROM firsts
