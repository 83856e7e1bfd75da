-- ventilation episodes: each run of starts until the last time of the following stop run, else discharge
WITH e AS (
  SELECT pie_id, lower(vent_event) AS ev, vent_datetime AS t FROM vent_events
  WHERE vent_datetime IS NOT NULL AND lower(vent_event) IN ('vent start time', 'vent stop time')),
f AS (
  SELECT *, CASE WHEN lag(ev) OVER w IS NULL OR ev <> lag(ev) OVER w THEN 1 ELSE 0 END AS new
  FROM e WINDOW w AS (PARTITION BY pie_id ORDER BY t, ev)),
r AS (SELECT *, sum(new) OVER (PARTITION BY pie_id ORDER BY t, ev ROWS UNBOUNDED PRECEDING) AS run FROM f),
g AS (SELECT pie_id, run, first(ev) AS ev, min(t) AS t0, max(t) AS t1 FROM r GROUP BY pie_id, run),
n AS (SELECT *, lead(t1) OVER (PARTITION BY pie_id ORDER BY t0, run) AS next_t1 FROM g),
d AS (SELECT pie_id, max(discharge_datetime) AS dis FROM visits GROUP BY pie_id)
SELECT n.pie_id, t0 AS start_datetime, coalesce(next_t1, dis) AS stop_datetime,
       (epoch_us(coalesce(next_t1, dis)) - epoch_us(t0)) / 3600000000.0 AS vent_duration
FROM n LEFT JOIN d ON n.pie_id = d.pie_id
WHERE ev = 'vent start time'
