-- time-weighted lab summaries of samples taken during intensive-care unit stays
WITH t AS (
  SELECT pie_id, NULLIF(unit_to, '') AS unit, arrive_datetime, depart_datetime
  FROM unit_transfers WHERE arrive_datetime IS NOT NULL),
f AS (
  SELECT *, CASE WHEN lag(arrive_datetime) OVER w IS NULL OR unit IS NULL OR lag(unit) OVER w IS NULL
                      OR unit <> lag(unit) OVER w THEN 1 ELSE 0 END AS new
  FROM t WINDOW w AS (PARTITION BY pie_id ORDER BY arrive_datetime, depart_datetime NULLS FIRST, unit NULLS FIRST)),
r AS (
  SELECT *, sum(new) OVER (PARTITION BY pie_id ORDER BY arrive_datetime, depart_datetime NULLS FIRST, unit NULLS FIRST
                           ROWS UNBOUNDED PRECEDING) AS stay
  FROM f),
stays AS (
  SELECT pie_id, stay, first(unit) AS location, min(arrive_datetime) AS arrive,
         last(depart_datetime ORDER BY arrive_datetime, depart_datetime NULLS FIRST, unit NULLS FIRST) AS recorded
  FROM r GROUP BY pie_id, stay),
n AS (
  SELECT *, coalesce(lead(arrive) OVER (PARTITION BY pie_id ORDER BY arrive, stay), recorded) AS depart FROM stays),
icu AS (SELECT pie_id, arrive, depart FROM n WHERE location IN ('MICU', 'CVICU') AND depart IS NOT NULL),
kept AS (
  SELECT l.* FROM lab_results l
  WHERE l.lab_datetime IS NOT NULL
    AND EXISTS (SELECT 1 FROM icu i WHERE i.pie_id = l.pie_id AND l.lab_datetime BETWEEN i.arrive AND i.depart)),
x AS (
  SELECT pie_id, lower(lab) AS lab, lab_datetime,
         CASE WHEN regexp_matches(lab_result, '^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$')
              THEN CAST(trim(lab_result) AS DOUBLE) END AS v
  FROM kept),
s AS (
  SELECT *, (epoch_us(lab_datetime) - epoch_us(min(lab_datetime) OVER (PARTITION BY pie_id, lab))) / 3600000000.0 AS rt
  FROM x),
pts AS (SELECT pie_id, lab, rt, avg(v) AS y FROM s GROUP BY pie_id, lab, rt),
ends AS (SELECT pie_id, lab, first(y ORDER BY rt) AS y0, last(y ORDER BY rt) AS yn, count(*) AS nx FROM pts GROUP BY pie_id, lab),
seg AS (
  SELECT pie_id, lab, rt, y, lag(rt) OVER w AS prt, lag(y) OVER w AS py
  FROM pts WHERE y IS NOT NULL WINDOW w AS (PARTITION BY pie_id, lab ORDER BY rt)),
area AS (SELECT pie_id, lab, sum((rt - prt) * (y + py) / 2) AS a FROM seg GROUP BY pie_id, lab),
auc AS (
  SELECT e.pie_id, e.lab, CASE WHEN y0 IS NOT NULL AND yn IS NOT NULL AND nx >= 2 THEN coalesce(a, 0.0) END AS auc
  FROM ends e LEFT JOIN area a ON e.pie_id = a.pie_id AND e.lab = a.lab),
st AS (
  SELECT pie_id, lab, min(lab_datetime) AS first_datetime, max(lab_datetime) AS last_datetime,
         first(v ORDER BY lab_datetime) AS first_result, last(v ORDER BY lab_datetime) AS last_result,
         median(v) AS median_result, max(v) AS max_result, min(v) AS min_result, max(rt) AS duration
  FROM s GROUP BY pie_id, lab)
SELECT st.pie_id, st.lab, first_datetime, last_datetime, first_result, last_result, median_result, max_result,
       min_result, auc.auc, duration, auc.auc / NULLIF(duration, 0) AS time_wt_avg
FROM st JOIN auc ON st.pie_id = auc.pie_id AND st.lab = auc.lab
