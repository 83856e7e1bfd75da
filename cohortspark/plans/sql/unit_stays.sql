-- nurse-unit stays: consecutive rows of one unit merged, NULL units never merged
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
s AS (
  SELECT pie_id, stay, first(unit) AS location, min(arrive_datetime) AS arrive,
         last(depart_datetime ORDER BY arrive_datetime, depart_datetime NULLS FIRST, unit NULLS FIRST) AS recorded
  FROM r GROUP BY pie_id, stay),
n AS (
  SELECT *, coalesce(lead(arrive) OVER (PARTITION BY pie_id ORDER BY arrive, stay), recorded) AS depart FROM s)
SELECT pie_id, CAST(stay AS INTEGER) AS unit_count, location, arrive AS arrive_datetime, depart AS depart_datetime,
       (epoch_us(depart) - epoch_us(arrive)) / 86400000000.0 AS unit_length_stay
FROM n
