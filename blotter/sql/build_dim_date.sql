-- uses: star_schema
SELECT * FROM dim_date
