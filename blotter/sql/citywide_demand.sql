-- uses: star_schema
SELECT year, month, CAST(sum(n) AS BIGINT) AS demand FROM monthly GROUP BY year, month
