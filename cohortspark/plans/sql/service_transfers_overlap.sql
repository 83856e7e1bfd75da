-- service transfers whose recorded end lies after the next transfer's start, with the overlap in hours
WITH t AS (
  SELECT pie_id, service, start_datetime, end_datetime,
         lead(start_datetime) OVER (PARTITION BY pie_id ORDER BY start_datetime, end_datetime NULLS FIRST,
                                    service NULLS FIRST) AS next_start_datetime
  FROM service_transfers WHERE start_datetime IS NOT NULL)
SELECT pie_id, service, start_datetime, end_datetime, next_start_datetime,
       (epoch_us(end_datetime) - epoch_us(next_start_datetime)) / 3600000000.0 AS overlap
FROM t
WHERE end_datetime > next_start_datetime
