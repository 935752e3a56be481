-- uses: star_schema
SELECT * FROM fact_crime
