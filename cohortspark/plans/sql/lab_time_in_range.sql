-- fraction of each hemoglobin series' time with a result below 10
WITH x AS (
  SELECT pie_id, lower(lab) AS lab, lab_datetime,
         CASE WHEN regexp_matches(lab_result, '^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$')
              THEN CAST(trim(lab_result) AS DOUBLE) END AS v
  FROM lab_results WHERE lab_datetime IS NOT NULL AND lower(lab) = 'hgb'),
s AS (
  SELECT *, (epoch_us(lab_datetime) - epoch_us(min(lab_datetime) OVER (PARTITION BY pie_id, lab))) / 3600000000.0 AS rt,
         coalesce((epoch_us(lab_datetime) - epoch_us(lag(lab_datetime) OVER (PARTITION BY pie_id, lab ORDER BY lab_datetime, v NULLS FIRST)))
                  / 3600000000.0, 0.0) AS duration
  FROM x),
g AS (
  SELECT pie_id, lab, max(rt) AS total_dur, coalesce(sum(duration) FILTER (WHERE v < 10), 0.0) AS time_goal
  FROM s GROUP BY pie_id, lab)
SELECT pie_id, lab, total_dur, time_goal, time_goal / NULLIF(total_dur, 0) AS perc_time FROM g
