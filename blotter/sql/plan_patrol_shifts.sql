-- uses: star_schema
, slots AS (SELECT a.area, d.day_of_week, CAST(f.time_occ // 800 AS INT) AS shift, count(*) AS incidents
            FROM fact_crime f JOIN dim_date d USING (date_key) JOIN dim_area a USING (area_key)
            WHERE f.time_occ BETWEEN 0 AND 2359 AND f.time_occ % 100 < 60 GROUP BY ALL),
places AS (SELECT *, unnest(range(2000)) AS there FROM slots),
taken AS (SELECT area, day_of_week, shift, count(*) AS crews
          FROM (FROM places ORDER BY there > 0, incidents / greatest(there, 1) DESC, area, day_of_week, shift LIMIT 2000)
          GROUP BY ALL)
SELECT area, day_of_week, shift, incidents, coalesce(crews, 0) AS crews, round(incidents / crews, 6) AS load
FROM slots LEFT JOIN taken USING (area, day_of_week, shift)
