-- days alive and off the ventilator in the 28 days after a person's first ventilation
WITH e AS (
  SELECT pie_id, lower(vent_event) AS ev, vent_datetime AS t FROM vent_events
  WHERE vent_datetime IS NOT NULL AND lower(vent_event) IN ('vent start time', 'vent stop time')),
f AS (
  SELECT *, CASE WHEN lag(ev) OVER w IS NULL OR ev <> lag(ev) OVER w THEN 1 ELSE 0 END AS new
  FROM e WINDOW w AS (PARTITION BY pie_id ORDER BY t, ev)),
r AS (SELECT *, sum(new) OVER (PARTITION BY pie_id ORDER BY t, ev ROWS UNBOUNDED PRECEDING) AS run FROM f),
g AS (SELECT pie_id, run, first(ev) AS ev, min(t) AS t0, max(t) AS t1 FROM r GROUP BY pie_id, run),
n AS (SELECT *, lead(t1) OVER (PARTITION BY pie_id ORDER BY t0, run) AS next_t1 FROM g),
d AS (SELECT pie_id, max(discharge_datetime) AS dis FROM visits GROUP BY pie_id),
episodes AS (SELECT n.pie_id, t0 AS start_datetime, coalesce(next_t1, dis) AS stop_datetime
  FROM n LEFT JOIN d ON n.pie_id = d.pie_id WHERE ev = 'vent start time'),
p AS (SELECT v.person_id, x.start_datetime, x.stop_datetime
      FROM episodes x JOIN (SELECT DISTINCT pie_id, person_id FROM visits) v USING (pie_id)),
s AS (SELECT person_id, min(start_datetime) AS first_start FROM p GROUP BY person_id),
c AS (
  SELECT person_id, start_datetime AS a,
         least(coalesce(stop_datetime, first_start + INTERVAL 28 DAY), first_start + INTERVAL 28 DAY) AS b
  FROM p JOIN s USING (person_id)),
-- what each episode adds to those that start before it
m AS (
  SELECT person_id, a, b, max(b) OVER (PARTITION BY person_id ORDER BY a, b ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen
  FROM c WHERE b > a),
v AS (
  SELECT person_id, sum(greatest(epoch_us(b) - greatest(epoch_us(a), coalesce(epoch_us(seen), epoch_us(a))), 0)) / 86400e6 AS days
  FROM m GROUP BY person_id),
k AS (SELECT person_id, min(death_datetime) AS death FROM deaths GROUP BY person_id)
SELECT person_id, first_start, coalesce(days, 0.0) AS vent_days,
       coalesce(death <= first_start + INTERVAL 28 DAY, false) AS died,
       CASE WHEN death <= first_start + INTERVAL 28 DAY THEN 0.0 ELSE 28 - coalesce(days, 0.0) END AS free_days
FROM s LEFT JOIN v USING (person_id) LEFT JOIN k USING (person_id)
