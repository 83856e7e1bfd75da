-- samples of each lab series in the trailing two days, ties included
SELECT pie_id, lower(lab) AS lab, lab_datetime,
       count(*) OVER (PARTITION BY pie_id, lower(lab) ORDER BY lab_datetime
                      RANGE BETWEEN INTERVAL 2 DAYS PRECEDING AND CURRENT ROW) AS rowsback
FROM lab_results WHERE lab_datetime IS NOT NULL
