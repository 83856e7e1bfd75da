-- pairs of disease categories in the same persons, against chance
WITH has AS (
  SELECT DISTINCT v.person_id, d.ccs_code AS ccs FROM diagnoses g
  JOIN code_dictionary d ON g.diag_code = d.icd_code AND g.icd_version = d.icd_version AND NOT d.is_procedure
  JOIN visits v ON g.pie_id = v.pie_id
  WHERE g.diag_type IS NOT NULL AND g.diag_type NOT IN ('Admitting', 'Working')),
alone AS (SELECT ccs, count(*) AS n FROM has GROUP BY ccs),
pairs AS (
  SELECT a.ccs AS ccs_a, b.ccs AS ccs_b, count(*) AS persons
  FROM has a JOIN has b ON a.person_id = b.person_id AND a.ccs < b.ccs GROUP BY a.ccs, b.ccs)
SELECT ccs_a, ccs_b, persons, x.n AS persons_a, y.n AS persons_b,
       persons * (SELECT count(DISTINCT person_id)::DOUBLE FROM has) / (x.n * y.n) AS lift
FROM pairs JOIN alone x ON ccs_a = x.ccs JOIN alone y ON ccs_b = y.ccs
