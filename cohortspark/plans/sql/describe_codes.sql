-- ICD-9 diagnosis codes charted in the diagnoses, with their descriptions
SELECT icd_code, icd_description
FROM code_dictionary
WHERE icd_version = 9 AND NOT is_procedure
  AND icd_code IN (SELECT diag_code FROM diagnoses WHERE icd_version = 9)
