-- uses: star_schema, late_load
SELECT division, year, month, CAST(coalesce(b.n, 0) AS BIGINT) AS n_before, CAST(coalesce(a.n, 0) AS BIGINT) AS n_after,
       CAST(coalesce(a.n, 0) - coalesce(b.n, 0) AS BIGINT) AS added
FROM monthly b FULL OUTER JOIN monthly2 a USING (division, year, month)
