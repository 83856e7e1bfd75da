-- ICD-9 codes of the cardiac study states
WITH dx AS (SELECT * FROM code_dictionary WHERE icd_version = 9 AND NOT is_procedure),
def AS (
  SELECT * FROM (VALUES ('heart_failure', 'CCS', '108'), ('afib', 'CCS', '106'), ('pneumonia', 'CCS', '122'),
                        ('sepsis', 'CCS', '2'), ('missing', 'ICD', 'ZZZ.99')) t(disease_state, type, code)
  UNION ALL SELECT 'first_code', 'ICD', min(icd_code) FROM dx)
SELECT d.disease_state, x.icd_code FROM def d JOIN dx x ON d.type = 'CCS' AND d.code = x.ccs_code
UNION ALL
SELECT d.disease_state, d.code FROM def d WHERE d.type = 'ICD' AND d.code IN (SELECT icd_code FROM dx)
