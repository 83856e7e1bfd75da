-- ICD-10 diagnosis codes whose description mentions emboli or thrombosis
SELECT icd_code, icd_description, ccs_code, ccs_description
FROM code_dictionary
WHERE icd_version = 10 AND NOT is_procedure AND regexp_matches(icd_description, 'emboli|thrombo', 'i')
