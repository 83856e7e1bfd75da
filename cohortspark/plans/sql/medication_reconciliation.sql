-- every drug of an encounter at home, in hospital and at discharge
WITH rows AS (
  SELECT pie_id, lower(med) AS med, med_type, NULL::TIMESTAMP AS t FROM home_medications
  WHERE med_type IN ('Recorded / Home Meds', 'Prescription / Discharge Order')
  UNION ALL SELECT pie_id, lower(med), 'given', med_datetime FROM scheduled_doses
  UNION ALL SELECT pie_id, lower(med), 'given', med_datetime FROM infusion_rates WHERE med_rate > 0),
g AS (
  SELECT pie_id, med, bool_or(med_type = 'Recorded / Home Meds') AS home, min(t) AS first_given, max(t) AS last_given,
         bool_or(med_type = 'Prescription / Discharge Order') AS discharge
  FROM rows GROUP BY pie_id, med)
SELECT *, CASE WHEN home AND discharge THEN 'continued' WHEN home THEN 'stopped'
               WHEN discharge THEN 'new' ELSE 'hospital_only' END AS status
FROM g
