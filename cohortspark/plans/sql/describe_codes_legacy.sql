-- ICD-9 diagnosis codes charted in the diagnoses, older column names
SELECT icd_code AS icd9_code, icd_description AS icd9_description
FROM code_dictionary
WHERE icd_version = 9 AND NOT is_procedure
  AND icd_code IN (SELECT diag_code FROM diagnoses WHERE icd_version = 9)
