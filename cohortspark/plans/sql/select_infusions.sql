-- anticoagulant, vasopressor and propofol infusion rows not charted also as scheduled doses
WITH drugs AS (
  SELECT lower(med_name) AS d FROM drug_classes WHERE med_class IN ('anticoagulants', 'vasopressors')
  UNION SELECT 'propofol')
SELECT pie_id, med_datetime, lower(med) AS med, med_rate, NULLIF(med_rate_units, '') AS med_rate_units, event_id
FROM infusion_rates r
WHERE lower(med) IN (SELECT d FROM drugs)
  AND NOT EXISTS (SELECT 1 FROM scheduled_doses s WHERE s.event_id = r.event_id)
