-- every red-cell unit with the nearest hemoglobin of the day before and after it
WITH units AS (
  SELECT event_id, pie_id, blood_datetime, blood_prod FROM blood_products WHERE contains(blood_prod, 'RBC')
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY pie_id NULLS FIRST, blood_datetime NULLS FIRST, blood_prod) = 1),
samples AS (
  SELECT pie_id, lab_datetime, CAST(trim(lab_result) AS DOUBLE) AS result FROM lab_results
  WHERE lower(lab) = 'hgb' AND lab_datetime IS NOT NULL
    AND regexp_matches(lab_result, '^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$')),
earlier AS (
  SELECT u.event_id, s.result FROM units u JOIN samples s ON s.pie_id = u.pie_id
    AND s.lab_datetime BETWEEN u.blood_datetime - INTERVAL 24 HOUR AND u.blood_datetime
  QUALIFY row_number() OVER (PARTITION BY u.event_id ORDER BY s.lab_datetime DESC, s.result) = 1),
later AS (
  SELECT u.event_id, s.result FROM units u JOIN samples s ON s.pie_id = u.pie_id
    AND s.lab_datetime > u.blood_datetime AND s.lab_datetime <= u.blood_datetime + INTERVAL 24 HOUR
  QUALIFY row_number() OVER (PARTITION BY u.event_id ORDER BY s.lab_datetime, s.result) = 1)
SELECT u.event_id, u.pie_id, u.blood_datetime, u.blood_prod, e.result AS hgb_before, l.result AS hgb_after
FROM units u
LEFT JOIN earlier e ON e.event_id IS NOT DISTINCT FROM u.event_id
LEFT JOIN later l ON l.event_id IS NOT DISTINCT FROM u.event_id
