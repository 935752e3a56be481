WITH newest AS (
  SELECT dr_no, arg_max({'crm_cd': coalesce(crm_cd, -1), 'status': coalesce(trim(upper(status), ' '), 'UNK')}, ingested_at) AS v
  FROM (SELECT * FROM crime_reports UNION ALL SELECT * FROM crime_reports_late) GROUP BY dr_no
)
SELECT v.crm_cd AS crm_cd, v.status AS status, count(*) AS reports,
       count(*) / sum(count(*)) OVER (PARTITION BY v.crm_cd) AS share
FROM newest GROUP BY 1, 2
