-- hours since the previous sample and since the series start, per lab sample
SELECT pie_id, lower(lab) AS lab, lab_datetime, lab_result,
       min(lab_datetime) OVER p AS lab_start,
       coalesce((epoch_us(lab_datetime) - epoch_us(lag(lab_datetime) OVER w)) / 3600000000.0, 0.0) AS duration,
       (epoch_us(lab_datetime) - epoch_us(min(lab_datetime) OVER p)) / 3600000000.0 AS run_time
FROM lab_results
WHERE lab_datetime IS NOT NULL
WINDOW p AS (PARTITION BY pie_id, lower(lab)), w AS (PARTITION BY pie_id, lower(lab) ORDER BY lab_datetime, lab_result NULLS FIRST)
