-- per-infusion exposure to anticoagulants, vasopressors and propofol, from rate rows charted
-- during intensive-care unit stays
WITH ut AS (
  SELECT pie_id, NULLIF(unit_to, '') AS unit, arrive_datetime, depart_datetime
  FROM unit_transfers WHERE arrive_datetime IS NOT NULL),
uf AS (
  SELECT *, CASE WHEN lag(arrive_datetime) OVER w IS NULL OR unit IS NULL OR lag(unit) OVER w IS NULL
                      OR unit <> lag(unit) OVER w THEN 1 ELSE 0 END AS new
  FROM ut WINDOW w AS (PARTITION BY pie_id ORDER BY arrive_datetime, depart_datetime NULLS FIRST, unit NULLS FIRST)),
ur AS (
  SELECT *, sum(new) OVER (PARTITION BY pie_id ORDER BY arrive_datetime, depart_datetime NULLS FIRST, unit NULLS FIRST
                           ROWS UNBOUNDED PRECEDING) AS stay
  FROM uf),
ustays AS (
  SELECT pie_id, stay, first(unit) AS location, min(arrive_datetime) AS arrive,
         last(depart_datetime ORDER BY arrive_datetime, depart_datetime NULLS FIRST, unit NULLS FIRST) AS recorded
  FROM ur GROUP BY pie_id, stay),
un AS (
  SELECT *, coalesce(lead(arrive) OVER (PARTITION BY pie_id ORDER BY arrive, stay), recorded) AS depart FROM ustays),
icu AS (SELECT pie_id, arrive, depart FROM un WHERE location IN ('MICU', 'CVICU') AND depart IS NOT NULL),
drugs AS (
  SELECT lower(med_name) AS d FROM drug_classes WHERE med_class IN ('anticoagulants', 'vasopressors')
  UNION SELECT 'propofol'),
selected AS (
  SELECT * FROM infusion_rates x
  WHERE lower(med) IN (SELECT d FROM drugs)
    AND NOT EXISTS (SELECT 1 FROM scheduled_doses s WHERE s.event_id = x.event_id)
    AND EXISTS (SELECT 1 FROM icu i WHERE i.pie_id = x.pie_id AND x.med_datetime BETWEEN i.arrive AND i.depart)),
r AS (
  SELECT pie_id, lower(med) AS med, med_datetime AS t, med_rate, event_id,
         CASE WHEN NULLIF(med_rate_units, '') IS NOT NULL THEN med_rate END AS known
  FROM selected WHERE med_datetime IS NOT NULL),
f AS (
  SELECT *, coalesce(last(known IGNORE NULLS) OVER (w ROWS UNBOUNDED PRECEDING),
                     first(med_rate) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS rate
  FROM r WINDOW w AS (PARTITION BY pie_id, med ORDER BY t, event_id, med_rate NULLS FIRST)),
g AS (SELECT * FROM f WHERE rate IS NOT NULL),
n AS (
  SELECT *, CASE WHEN lag(rate) OVER w IS NULL OR rate <> lag(rate) OVER w THEN 1 ELSE 0 END AS new
  FROM g WINDOW w AS (PARTITION BY pie_id, med ORDER BY t, event_id, med_rate NULLS FIRST)),
k AS (
  SELECT *, sum(new) OVER (PARTITION BY pie_id, med ORDER BY t, event_id, med_rate NULLS FIRST
                           ROWS UNBOUNDED PRECEDING) AS run
  FROM n),
seg AS (SELECT pie_id, med, run, first(rate) AS med_rate, min(t) AS rate_start, max(t) AS rate_stop FROM k GROUP BY pie_id, med, run),
s2 AS (
  SELECT *, (epoch_us(lead(rate_start) OVER (PARTITION BY pie_id, med ORDER BY rate_start, run)) - epoch_us(rate_stop))
              / 3600000000.0 AS gap,
            (epoch_us(rate_stop) - epoch_us(rate_start)) / 3600000000.0 AS span
  FROM seg),
s3 AS (SELECT *, CASE WHEN gap < 12 THEN span + gap ELSE span END AS duration FROM s2),
s4 AS (SELECT *, CASE WHEN gap IS NULL OR gap > 24 OR (med_rate = 0 AND duration > 12) THEN 1 ELSE 0 END AS ends FROM s3),
s5 AS (SELECT *, CASE WHEN ends = 1 AND med_rate > 0 THEN 1 ELSE 0 END AS closes FROM s4),
s6 AS (
  SELECT *, sum(ends) OVER w - ends + 1 AS drip_count, run + sum(closes) OVER w - closes AS seq
  FROM s5 WINDOW w AS (PARTITION BY pie_id, med ORDER BY rate_start, run ROWS UNBOUNDED PRECEDING)),
s7 AS (
  SELECT *, (epoch_us(rate_start) - epoch_us(min(rate_start) OVER (PARTITION BY pie_id, med, drip_count)))
              / 3600000000.0 AS run_time
  FROM s6),
segments AS (
  SELECT pie_id, med, med_rate, rate_start, rate_stop, duration, CAST(drip_count AS INTEGER) AS drip_count,
         run_time, CAST(seq AS INTEGER) AS segment_seq FROM s7
  UNION ALL
  SELECT pie_id, med, med_rate, rate_stop, rate_stop, 0.0, CAST(drip_count AS INTEGER), run_time + duration,
         CAST(seq + 1 AS INTEGER) FROM s7 WHERE closes = 1),
pts AS (SELECT pie_id, med, drip_count, run_time AS rt, avg(med_rate) AS y FROM segments GROUP BY pie_id, med, drip_count, run_time),
ends AS (SELECT pie_id, med, drip_count, first(y ORDER BY rt) AS y0, last(y ORDER BY rt) AS yn, count(*) AS nx
         FROM pts GROUP BY pie_id, med, drip_count),
lagged AS (
  SELECT pie_id, med, drip_count, rt, y, lag(rt) OVER w AS prt, lag(y) OVER w AS py
  FROM pts WHERE y IS NOT NULL WINDOW w AS (PARTITION BY pie_id, med, drip_count ORDER BY rt)),
area AS (SELECT pie_id, med, drip_count, sum((rt - prt) * (y + py) / 2) AS a FROM lagged GROUP BY pie_id, med, drip_count),
auc AS (
  SELECT e.pie_id, e.med, e.drip_count,
         CASE WHEN y0 IS NOT NULL AND yn IS NOT NULL AND nx >= 2 THEN coalesce(a, 0.0) END AS auc
  FROM ends e LEFT JOIN area a ON e.pie_id = a.pie_id AND e.med = a.med AND e.drip_count = a.drip_count),
st AS (
  SELECT pie_id, med, drip_count,
         first(rate_start ORDER BY segment_seq) AS start_datetime, last(rate_stop ORDER BY segment_seq) AS stop_datetime,
         sum(med_rate * duration) AS cum_dose, first(med_rate ORDER BY segment_seq) AS first_rate,
         last(med_rate ORDER BY segment_seq) FILTER (WHERE med_rate > 0) AS last_rate,
         min(med_rate) FILTER (WHERE med_rate > 0) AS min_rate, max(med_rate) AS max_rate,
         last(run_time ORDER BY segment_seq) AS duration,
         sum(duration) FILTER (WHERE med_rate > 0) AS run_time,
         count(*) FILTER (WHERE med_rate > 0) AS npos
  FROM segments GROUP BY pie_id, med, drip_count)
SELECT st.pie_id, st.med, st.drip_count, start_datetime, stop_datetime, cum_dose, first_rate, last_rate, min_rate,
       max_rate, auc.auc, duration, run_time, auc.auc / NULLIF(duration, 0) AS time_wt_avg
FROM st JOIN auc ON st.pie_id = auc.pie_id AND st.med = auc.med AND st.drip_count = auc.drip_count
WHERE npos > 0
