-- hemoglobin samples at least 2 below the highest value of the trailing two days
WITH x AS (
  SELECT pie_id, lab_datetime,
         CASE WHEN regexp_matches(lab_result, '^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$')
              THEN CAST(trim(lab_result) AS DOUBLE) END AS lab_result
  FROM lab_results WHERE lower(lab) = 'hgb' AND lab_datetime IS NOT NULL),
y AS (
  SELECT *, count(*) OVER w AS rowsback, max(lab_result) OVER w AS running
  FROM x WINDOW w AS (PARTITION BY pie_id ORDER BY lab_datetime RANGE BETWEEN INTERVAL 2 DAYS PRECEDING AND CURRENT ROW))
SELECT pie_id, lab_datetime, lab_result, rowsback, running, lab_result - running AS change
FROM y WHERE abs(lab_result - running) >= 2
