-- uses: star_schema
, incidents AS (SELECT a.area, c.crm_cd, d.date_occ AS day, max(d.date_occ) OVER () AS last
                FROM fact_crime f JOIN dim_date d USING (date_key) JOIN dim_area a USING (area_key)
                JOIN dim_crime c USING (crime_key)),
counts AS (SELECT area, crm_cd, count(*) FILTER (day > last - 28) AS last_28,
                  count(*) FILTER (day > last - 56 AND day <= last - 28) AS prior_28,
                  count(*) FILTER (year(day) = year(last)) AS ytd,
                  count(*) FILTER (year(day) = year(last) - 1 AND day <= last - INTERVAL 1 YEAR) AS last_ytd
           FROM incidents GROUP BY ALL)
SELECT *, (last_28 - prior_28) / nullif(prior_28, 0) AS change_28, (ytd - last_ytd) / nullif(last_ytd, 0) AS change_ytd
FROM counts WHERE greatest(last_28, prior_28, ytd, last_ytd) > 0
