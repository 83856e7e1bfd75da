-- scheduled doses of anticoagulants and metoprolol
WITH drugs AS (SELECT lower(med_name) AS d FROM drug_classes WHERE med_class = 'anticoagulants' UNION SELECT 'metoprolol')
SELECT pie_id, med_datetime, lower(med) AS med, med_dose, med_dose_units, med_route, event_id
FROM scheduled_doses WHERE lower(med) IN (SELECT d FROM drugs)
