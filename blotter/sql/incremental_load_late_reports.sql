-- uses: star_schema, late_load
SELECT * FROM fact_crime2
