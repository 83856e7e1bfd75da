-- home anticoagulant, antiplatelet, metoprolol and warfarin use for every visit
WITH members AS (
  SELECT med_name, med_class AS label FROM drug_classes
  WHERE med_class IN ('anticoagulants', 'platelet aggregation inhibitors')),
single AS (
  SELECT name AS med_name, name AS label FROM (VALUES ('metoprolol'), ('warfarin')) t(name)
  WHERE name NOT IN (SELECT med_name FROM members)),
labels AS (SELECT * FROM members UNION ALL SELECT * FROM single),
kept AS (SELECT pie_id, lower(med) AS med_name FROM home_medications WHERE med_type = 'Recorded / Home Meds'),
tagged AS (SELECT k.pie_id, l.label FROM kept k LEFT JOIN labels l USING (med_name)),
ids AS (SELECT pie_id FROM kept UNION SELECT pie_id FROM visits)
SELECT i.pie_id,
       coalesce(bool_or(t.label = 'anticoagulants'), false) AS anticoagulants,
       coalesce(bool_or(t.label = 'platelet aggregation inhibitors'), false) AS platelet_aggregation_inhibitors,
       coalesce(bool_or(t.label = 'metoprolol'), false) AS metoprolol,
       coalesce(bool_or(t.label = 'warfarin'), false) AS warfarin
FROM ids i LEFT JOIN tagged t USING (pie_id)
GROUP BY i.pie_id
