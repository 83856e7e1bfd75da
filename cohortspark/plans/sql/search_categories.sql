-- ICD-9 diagnosis codes in heart or kidney categories
SELECT icd_code, icd_description, ccs_code, ccs_description
FROM code_dictionary
WHERE icd_version = 9 AND NOT is_procedure AND regexp_matches(ccs_description, 'heart|kidney', 'i')
