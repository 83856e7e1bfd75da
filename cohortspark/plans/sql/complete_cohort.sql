-- cardiac flags completed with the inpatient visits
WITH dx AS (SELECT * FROM code_dictionary WHERE icd_version = 9 AND NOT is_procedure),
def AS (
  SELECT * FROM (VALUES ('heart_failure', 'CCS', '108'), ('afib', 'CCS', '106'), ('pneumonia', 'CCS', '122'),
                        ('sepsis', 'CCS', '2'), ('missing', 'ICD', 'ZZZ.99')) t(disease_state, type, code)
  UNION ALL SELECT 'first_code', 'ICD', min(icd_code) FROM dx),
expanded AS (
  SELECT d.disease_state, x.icd_code FROM def d JOIN dx x ON d.type = 'CCS' AND d.code = x.ccs_code
  UNION ALL
  SELECT d.disease_state, d.code FROM def d WHERE d.type = 'ICD' AND d.code IN (SELECT icd_code FROM dx)),
hits AS (
  SELECT g.pie_id, e.disease_state FROM diagnoses g JOIN expanded e ON g.diag_code = e.icd_code
  WHERE g.icd_version = 9 AND g.diag_type IS NOT NULL AND g.diag_type NOT IN ('Admitting', 'Working')),
ids AS (SELECT pie_id FROM hits UNION SELECT pie_id FROM visits WHERE visit_type = 'Inpatient')
SELECT i.pie_id,
       coalesce(bool_or(h.disease_state = 'heart_failure'), false) AS heart_failure,
       coalesce(bool_or(h.disease_state = 'afib'), false) AS afib,
       coalesce(bool_or(h.disease_state = 'pneumonia'), false) AS pneumonia,
       coalesce(bool_or(h.disease_state = 'sepsis'), false) AS sepsis,
       coalesce(bool_or(h.disease_state = 'first_code'), false) AS first_code
FROM ids i LEFT JOIN hits h USING (pie_id)
GROUP BY i.pie_id
