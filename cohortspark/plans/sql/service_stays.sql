-- medical-service stays: consecutive rows of one service merged, NULL services never merged
WITH t AS (
  SELECT pie_id, NULLIF(service, '') AS svc, start_datetime, end_datetime
  FROM service_transfers WHERE start_datetime IS NOT NULL),
f AS (
  SELECT *, CASE WHEN lag(start_datetime) OVER w IS NULL OR svc IS NULL OR lag(svc) OVER w IS NULL
                      OR svc <> lag(svc) OVER w THEN 1 ELSE 0 END AS new
  FROM t WINDOW w AS (PARTITION BY pie_id ORDER BY start_datetime, end_datetime NULLS FIRST, svc NULLS FIRST)),
r AS (
  SELECT *, sum(new) OVER (PARTITION BY pie_id ORDER BY start_datetime, end_datetime NULLS FIRST, svc NULLS FIRST
                           ROWS UNBOUNDED PRECEDING) AS stay
  FROM f),
s AS (
  SELECT pie_id, stay, first(svc) AS service, min(start_datetime) AS start_at,
         last(end_datetime ORDER BY start_datetime, end_datetime NULLS FIRST, svc NULLS FIRST) AS recorded
  FROM r GROUP BY pie_id, stay),
n AS (
  SELECT *, coalesce(lead(start_at) OVER (PARTITION BY pie_id ORDER BY start_at, stay), recorded) AS end_at FROM s)
SELECT pie_id, CAST(stay AS INTEGER) AS service_count, service, start_at AS start_datetime, end_at AS end_datetime,
       (epoch_us(end_at) - epoch_us(start_at)) / 86400000000.0 AS service_duration
FROM n
