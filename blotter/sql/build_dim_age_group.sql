-- uses: star_schema
SELECT * FROM dim_age_group
