-- uses: star_schema
SELECT DISTINCT dr_no, ingested_at, date_occ FROM parsed WHERE date_occ IS NOT NULL AND occ_date IS NULL
