-- APACHE II points of the first 24 hours in intensive care, one band after the other.
WITH icu AS (
  SELECT pie_id, min(arrive_datetime) AS icu_start FROM unit_transfers WHERE unit_to IN ('MICU', 'CVICU') GROUP BY pie_id
), raw AS (
  SELECT pie_id, vital_datetime AS t, lower(vital) AS name, try_cast(trim(vital_result) AS DOUBLE) AS v FROM vital_signs
  UNION ALL
  SELECT pie_id, lab_datetime, lower(lab), try_cast(trim(lab_result) AS DOUBLE) FROM lab_results
  WHERE lower(lab) IN ('sodium lvl', 'potassium lvl', 'creatinine lvl', 'wbc')
), x AS (
  SELECT DISTINCT raw.* FROM raw JOIN icu USING (pie_id) WHERE v IS NOT NULL AND t BETWEEN icu_start AND icu_start + INTERVAL 24 HOUR
), oxygen AS (
  SELECT a.pie_id, CASE
    WHEN f.v < 0.5 THEN CASE WHEN a.v > 70 THEN 0 WHEN a.v >= 61 THEN 1 WHEN a.v >= 55 THEN 3 ELSE 4 END
    WHEN c.v IS NULL THEN 0
    WHEN 713 * f.v - c.v / 0.8 - a.v >= 500 THEN 4 WHEN 713 * f.v - c.v / 0.8 - a.v >= 350 THEN 3
    WHEN 713 * f.v - c.v / 0.8 - a.v >= 200 THEN 2 ELSE 0 END AS points
  FROM x a JOIN x f ON f.pie_id = a.pie_id AND f.t = a.t AND f.name = 'fio2'
  LEFT JOIN x c ON c.pie_id = a.pie_id AND c.t = a.t AND c.name = 'paco2' WHERE a.name = 'pao2'
), points AS (
  SELECT pie_id, 'oxygen' AS name, points FROM oxygen
  UNION ALL
  SELECT pie_id, name, CASE name
    WHEN 'temperature' THEN CASE WHEN v >= 41 THEN 4 WHEN v >= 39 THEN 3 WHEN v >= 38.5 THEN 1 WHEN v >= 36 THEN 0 WHEN v >= 34 THEN 1 WHEN v >= 32 THEN 2 WHEN v >= 30 THEN 3 ELSE 4 END
    WHEN 'mean arterial pressure' THEN CASE WHEN v >= 160 THEN 4 WHEN v >= 130 THEN 3 WHEN v >= 110 THEN 2 WHEN v >= 70 THEN 0 WHEN v >= 50 THEN 2 ELSE 4 END
    WHEN 'heart rate' THEN CASE WHEN v >= 180 THEN 4 WHEN v >= 140 THEN 3 WHEN v >= 110 THEN 2 WHEN v >= 70 THEN 0 WHEN v >= 55 THEN 2 WHEN v >= 40 THEN 3 ELSE 4 END
    WHEN 'respiratory rate' THEN CASE WHEN v >= 50 THEN 4 WHEN v >= 35 THEN 3 WHEN v >= 25 THEN 1 WHEN v >= 12 THEN 0 WHEN v >= 10 THEN 1 WHEN v >= 6 THEN 2 ELSE 4 END
    WHEN 'ph art' THEN CASE WHEN v >= 7.7 THEN 4 WHEN v >= 7.6 THEN 3 WHEN v >= 7.5 THEN 1 WHEN v >= 7.33 THEN 0 WHEN v >= 7.25 THEN 2 WHEN v >= 7.15 THEN 3 ELSE 4 END
    WHEN 'sodium lvl' THEN CASE WHEN v >= 180 THEN 4 WHEN v >= 160 THEN 3 WHEN v >= 155 THEN 2 WHEN v >= 150 THEN 1 WHEN v >= 130 THEN 0 WHEN v >= 120 THEN 2 WHEN v >= 111 THEN 3 ELSE 4 END
    WHEN 'potassium lvl' THEN CASE WHEN v >= 7 THEN 4 WHEN v >= 6 THEN 3 WHEN v >= 5.5 THEN 1 WHEN v >= 3.5 THEN 0 WHEN v >= 3 THEN 1 WHEN v >= 2.5 THEN 2 ELSE 4 END
    WHEN 'creatinine lvl' THEN CASE WHEN v >= 3.5 THEN 4 WHEN v >= 2 THEN 3 WHEN v >= 1.5 THEN 2 WHEN v >= 0.6 THEN 0 ELSE 2 END
    WHEN 'hematocrit' THEN CASE WHEN v >= 60 THEN 4 WHEN v >= 50 THEN 2 WHEN v >= 46 THEN 1 WHEN v >= 30 THEN 0 WHEN v >= 20 THEN 2 ELSE 4 END
    WHEN 'wbc' THEN CASE WHEN v >= 40 THEN 4 WHEN v >= 20 THEN 2 WHEN v >= 15 THEN 1 WHEN v >= 3 THEN 0 WHEN v >= 1 THEN 2 ELSE 4 END
    WHEN 'glasgow coma score' THEN (15 - v)::INTEGER END FROM x
), physiology AS (
  SELECT pie_id, sum(points)::INTEGER AS points FROM (SELECT pie_id, name, max(points) AS points FROM points GROUP BY ALL) GROUP BY pie_id
), age AS (
  SELECT pie_id, CASE WHEN age >= 75 THEN 6 WHEN age >= 65 THEN 5 WHEN age >= 55 THEN 3 WHEN age >= 45 THEN 2 ELSE 0 END AS points FROM visits
)
SELECT icu.pie_id, icu_start, coalesce(p.points, 0)::INTEGER AS physiology, coalesce(a.points, 0)::INTEGER AS age_points,
       (coalesce(p.points, 0) + coalesce(a.points, 0))::INTEGER AS apache_ii
FROM icu LEFT JOIN physiology p USING (pie_id) LEFT JOIN age a USING (pie_id)
