-- cardiac flags from final diagnoses of both ICD versions for every visit
WITH def AS (
  SELECT * FROM (VALUES ('heart_failure', '108'), ('afib', '106'), ('pneumonia', '122'), ('sepsis', '2')) t(disease_state, code)),
expanded AS (
  SELECT d.disease_state, x.icd_code, x.icd_version FROM def d
  JOIN code_dictionary x ON d.code = x.ccs_code AND NOT x.is_procedure),
hits AS (
  SELECT g.pie_id, e.disease_state FROM diagnoses g
  JOIN expanded e ON g.diag_code = e.icd_code AND g.icd_version = e.icd_version
  WHERE g.diag_type IS NOT NULL AND g.diag_type NOT IN ('Admitting', 'Working')),
ids AS (SELECT pie_id FROM hits UNION SELECT pie_id FROM visits)
SELECT i.pie_id,
       coalesce(bool_or(h.disease_state = 'heart_failure'), false) AS heart_failure,
       coalesce(bool_or(h.disease_state = 'afib'), false) AS afib,
       coalesce(bool_or(h.disease_state = 'pneumonia'), false) AS pneumonia,
       coalesce(bool_or(h.disease_state = 'sepsis'), false) AS sepsis
FROM ids i LEFT JOIN hits h USING (pie_id)
GROUP BY i.pie_id
