-- uses: star_schema
SELECT area, area_name, rpt_dist_no, incidents,
       incidents / sum(incidents) OVER (PARTITION BY area_name) AS division_share
FROM (SELECT a.area, a.area_name, a.rpt_dist_no, CAST(count(*) AS BIGINT) AS incidents
      FROM fact_crime f JOIN dim_area a USING (area_key) GROUP BY a.area_key, a.area, a.area_name, a.rpt_dist_no)
