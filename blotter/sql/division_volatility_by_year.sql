-- uses: star_schema
SELECT division, year, months, mean_n, volatility, volatility_index,
       CAST(rank() OVER (PARTITION BY year ORDER BY volatility_index DESC NULLS LAST) AS INT) AS rank
FROM (SELECT division, year, CAST(count(*) AS BIGINT) AS months, round(avg(n), 6) AS mean_n,
             round(stddev_samp(n), 6) AS volatility, round(stddev_samp(n) / avg(n), 6) AS volatility_index
      FROM monthly GROUP BY division, year)
