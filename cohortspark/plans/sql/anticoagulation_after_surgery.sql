-- every operation with the first anticoagulant given at or after its end
WITH operations AS (
  SELECT DISTINCT * FROM surgeries WHERE primary_proc = '1' AND surg_stop_datetime IS NOT NULL),
given AS (
  SELECT pie_id, med, med_datetime FROM scheduled_doses
  UNION ALL
  SELECT pie_id, med, med_datetime FROM infusion_rates WHERE med_rate > 0),
anticoagulants AS (
  SELECT pie_id, med_datetime FROM given
  WHERE lower(med) IN (SELECT med_name FROM drug_classes WHERE med_class = 'anticoagulants'))
SELECT pie_id, surgery, surg_start_datetime, surg_stop_datetime, first_datetime,
       (epoch_us(first_datetime) - epoch_us(surg_stop_datetime)) / 3600e6 AS hours
FROM (SELECT o.*, (SELECT min(g.med_datetime) FROM anticoagulants g
                   WHERE g.pie_id = o.pie_id AND g.med_datetime >= o.surg_stop_datetime) AS first_datetime
      FROM operations o)
