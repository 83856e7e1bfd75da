-- nurse-unit transfers whose recorded departure lies after the next arrival, with the overlap in hours
WITH t AS (
  SELECT pie_id, unit_to, arrive_datetime, depart_datetime,
         lead(arrive_datetime) OVER (PARTITION BY pie_id ORDER BY arrive_datetime, depart_datetime NULLS FIRST,
                                     unit_to NULLS FIRST) AS next_start_datetime
  FROM unit_transfers WHERE arrive_datetime IS NOT NULL)
SELECT pie_id, unit_to, arrive_datetime, depart_datetime, next_start_datetime,
       (epoch_us(depart_datetime) - epoch_us(next_start_datetime)) / 3600000000.0 AS overlap
FROM t
WHERE depart_datetime > next_start_datetime
