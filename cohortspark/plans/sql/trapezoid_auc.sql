-- area under each lab series over hours since its first sample
WITH x AS (
  SELECT pie_id, lower(lab) AS lab, lab_datetime,
         CASE WHEN regexp_matches(lab_result, '^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$')
              THEN CAST(trim(lab_result) AS DOUBLE) END AS v
  FROM lab_results WHERE lab_datetime IS NOT NULL),
s AS (
  SELECT *, (epoch_us(lab_datetime) - epoch_us(min(lab_datetime) OVER (PARTITION BY pie_id, lab))) / 3600000000.0 AS rt
  FROM x),
pts AS (SELECT pie_id, lab, rt, avg(v) AS y FROM s GROUP BY pie_id, lab, rt),
ends AS (SELECT pie_id, lab, first(y ORDER BY rt) AS y0, last(y ORDER BY rt) AS yn, count(*) AS nx FROM pts GROUP BY pie_id, lab),
seg AS (
  SELECT pie_id, lab, rt, y, lag(rt) OVER w AS prt, lag(y) OVER w AS py
  FROM pts WHERE y IS NOT NULL WINDOW w AS (PARTITION BY pie_id, lab ORDER BY rt)),
area AS (SELECT pie_id, lab, sum((rt - prt) * (y + py) / 2) AS a FROM seg GROUP BY pie_id, lab)
SELECT e.pie_id, e.lab, CASE WHEN y0 IS NOT NULL AND yn IS NOT NULL AND nx >= 2 THEN coalesce(a, 0.0) END AS auc
FROM ends e LEFT JOIN area a ON e.pie_id = a.pie_id AND e.lab = a.lab
