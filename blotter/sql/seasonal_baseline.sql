-- uses: star_schema
, demand AS (SELECT year, month, CAST(sum(n) AS BIGINT) AS demand FROM monthly GROUP BY year, month)
SELECT year, month, demand, round(demand / (SELECT avg(demand) FROM demand), 6) AS baseline FROM demand
