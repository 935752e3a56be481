-- uses: star_schema
, spots AS (SELECT f.dr_no, c.crm_cd, d.date_occ AS day, CAST(floor(CAST(CAST(f.lat AS VARCHAR) AS DECIMAL(38, 20)) * 10000) AS INT) AS y,
                   CAST(floor(CAST(CAST(f.lon AS VARCHAR) AS DECIMAL(38, 20)) * 10000) AS INT) AS x
            FROM fact_crime f JOIN dim_date d USING (date_key) JOIN dim_crime c USING (crime_key)
            WHERE abs(f.lat) <= 90 AND abs(f.lon) <= 180 AND (f.lat <> 0 OR f.lon <> 0)),
near AS (SELECT a.crm_cd, abs(a.y - b.y) <= 20 AND abs(a.x - b.x) <= 20 AS place, abs(a.day - b.day) <= 14 AS time
         FROM spots a JOIN spots b ON a.crm_cd = b.crm_cd AND a.dr_no < b.dr_no),
pairs AS (SELECT crm_cd, count(*) FILTER (place) AS place_pairs, count(*) FILTER (time) AS time_pairs,
                 count(*) FILTER (place AND time) AS both_pairs, count(*) AS all_pairs
          FROM near GROUP BY crm_cd)
SELECT crm_cd, count(*) AS incidents, coalesce(any_value(place_pairs), 0) AS place_pairs,
       coalesce(any_value(time_pairs), 0) AS time_pairs, coalesce(any_value(both_pairs), 0) AS both_pairs,
       any_value(place_pairs * time_pairs / all_pairs) AS expected,
       round(any_value(both_pairs / nullif(place_pairs * time_pairs / all_pairs, 0)), 6) AS ratio
FROM spots LEFT JOIN pairs USING (crm_cd) GROUP BY crm_cd
