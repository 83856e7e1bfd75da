-- encounters and persons left after each step of selecting anticoagulated inpatients
WITH not_pregnant AS (
SELECT pie_id FROM visits
WHERE pie_id NOT IN (
  SELECT g.pie_id FROM diagnoses g
  JOIN code_dictionary d ON g.diag_code = d.icd_code AND d.icd_version = g.icd_version AND NOT d.is_procedure
  WHERE g.diag_type IS NOT NULL AND g.diag_type NOT IN ('Admitting', 'Working')
    AND (TRY_CAST(d.ccs_code AS INTEGER) BETWEEN 177 AND 188 OR TRY_CAST(d.ccs_code AS INTEGER) BETWEEN 190 AND 196)
  UNION ALL
  SELECT pie_id FROM lab_results WHERE lab_result = 'Positive')),
given AS (
  SELECT pie_id, med FROM scheduled_doses UNION ALL SELECT pie_id, med FROM infusion_rates WHERE med_rate > 0),
s1 AS (SELECT DISTINCT pie_id, person_id, visit_type, admit_datetime, discharge_datetime FROM visits),
s2 AS (SELECT * FROM s1 WHERE visit_type = 'Inpatient'),
s3 AS (SELECT * FROM s2 WHERE discharge_datetime IS NOT NULL),
s4 AS (SELECT * FROM s3 WHERE pie_id IN (SELECT pie_id FROM not_pregnant)),
s5 AS (SELECT * FROM s4 WHERE pie_id IN (
  SELECT pie_id FROM given WHERE lower(med) IN (SELECT med_name FROM drug_classes WHERE med_class = 'anticoagulants'))),
s6 AS (SELECT * FROM s5 QUALIFY row_number() OVER (PARTITION BY person_id ORDER BY admit_datetime NULLS LAST, pie_id) = 1),
n AS (
  SELECT 1 AS step, 'all' AS name, count(*) AS encounters, count(DISTINCT person_id) AS persons FROM s1
  UNION ALL SELECT 2, 'inpatient', count(*), count(DISTINCT person_id) FROM s2
  UNION ALL SELECT 3, 'discharged', count(*), count(DISTINCT person_id) FROM s3
  UNION ALL SELECT 4, 'not_pregnant', count(*), count(DISTINCT person_id) FROM s4
  UNION ALL SELECT 5, 'anticoagulated', count(*), count(DISTINCT person_id) FROM s5
  UNION ALL SELECT 6, 'first_encounter', count(*), count(DISTINCT person_id) FROM s6)
SELECT step, name, encounters, coalesce(lag(encounters) OVER (ORDER BY step) - encounters, 0) AS removed, persons FROM n
