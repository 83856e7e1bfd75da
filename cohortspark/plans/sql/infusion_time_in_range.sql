-- fraction of each heparin infusion's running time at or above 1000 units/h
WITH r AS (
  SELECT pie_id, lower(med) AS med, med_datetime AS t, med_rate, event_id,
         CASE WHEN NULLIF(med_rate_units, '') IS NOT NULL THEN med_rate END AS known
  FROM (SELECT * FROM infusion_rates WHERE lower(med) = 'heparin') WHERE med_datetime IS NOT NULL),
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
         CAST(seq + 1 AS INTEGER) FROM s7 WHERE closes = 1)
SELECT pie_id, med, drip_count, last(run_time ORDER BY segment_seq) AS total_dur,
       coalesce(sum(duration) FILTER (WHERE med_rate >= 1000), 0.0) AS time_goal,
       coalesce(sum(duration) FILTER (WHERE med_rate >= 1000), 0.0) / NULLIF(last(run_time ORDER BY segment_seq), 0) AS perc_time
FROM segments GROUP BY pie_id, med, drip_count
