-- visits without any coded or positive-lab evidence of pregnancy
SELECT pie_id FROM visits
WHERE pie_id NOT IN (
  SELECT g.pie_id FROM diagnoses g
  JOIN code_dictionary d ON g.diag_code = d.icd_code AND d.icd_version = g.icd_version AND NOT d.is_procedure
  WHERE g.diag_type IS NOT NULL AND g.diag_type NOT IN ('Admitting', 'Working')
    AND (TRY_CAST(d.ccs_code AS INTEGER) BETWEEN 177 AND 188 OR TRY_CAST(d.ccs_code AS INTEGER) BETWEEN 190 AND 196)
  UNION ALL
  SELECT pie_id FROM lab_results WHERE lab_result = 'Positive')
