-- numeric visit characteristics by facility
WITH a AS (
  SELECT facility AS grp, CAST(age AS DOUBLE) AS age, weight_kg, height_cm,
         (epoch_us(discharge_datetime) - epoch_us(admit_datetime)) / 86400000000.0 AS los_days
  FROM visits WHERE facility IS NOT NULL),
l AS (
  SELECT grp, 'age' AS variable, age AS value FROM a
  UNION ALL SELECT grp, 'weight_kg', weight_kg FROM a
  UNION ALL SELECT grp, 'height_cm', height_cm FROM a
  UNION ALL SELECT grp, 'los_days', los_days FROM a)
SELECT variable, grp AS "group", count(*) AS n, count(value) AS valid_n, avg(value) AS mean,
       stddev_samp(value) AS sd, min(value) AS min, quantile_cont(value, 0.25) AS q1,
       quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3, max(value) AS max,
       100.0 * count(*) FILTER (WHERE value = 0) / NULLIF(count(value), 0) AS perc_zero
FROM l GROUP BY variable, grp
