-- uses: star_schema
SELECT * FROM monthly
