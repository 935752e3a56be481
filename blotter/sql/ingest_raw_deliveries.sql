SELECT DISTINCT * FROM (SELECT * FROM crime_reports UNION ALL SELECT * FROM crime_reports_late)
