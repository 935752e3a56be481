-- uses: star_schema
SELECT division,
       CAST(coalesce(sum(n) FILTER (WHERE month = 1), 0) AS BIGINT) AS m01,
       CAST(coalesce(sum(n) FILTER (WHERE month = 2), 0) AS BIGINT) AS m02,
       CAST(coalesce(sum(n) FILTER (WHERE month = 3), 0) AS BIGINT) AS m03,
       CAST(coalesce(sum(n) FILTER (WHERE month = 4), 0) AS BIGINT) AS m04,
       CAST(coalesce(sum(n) FILTER (WHERE month = 5), 0) AS BIGINT) AS m05,
       CAST(coalesce(sum(n) FILTER (WHERE month = 6), 0) AS BIGINT) AS m06,
       CAST(coalesce(sum(n) FILTER (WHERE month = 7), 0) AS BIGINT) AS m07,
       CAST(coalesce(sum(n) FILTER (WHERE month = 8), 0) AS BIGINT) AS m08,
       CAST(coalesce(sum(n) FILTER (WHERE month = 9), 0) AS BIGINT) AS m09,
       CAST(coalesce(sum(n) FILTER (WHERE month = 10), 0) AS BIGINT) AS m10,
       CAST(coalesce(sum(n) FILTER (WHERE month = 11), 0) AS BIGINT) AS m11,
       CAST(coalesce(sum(n) FILTER (WHERE month = 12), 0) AS BIGINT) AS m12,
       CAST(sum(n) AS BIGINT) AS total
FROM monthly GROUP BY division
