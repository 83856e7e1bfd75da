-- heart-failure encounter ids in batches of 500
WITH def AS (SELECT '108' AS code),
hf AS (
  SELECT DISTINCT g.pie_id FROM diagnoses g
  JOIN code_dictionary x ON g.diag_code = x.icd_code AND g.icd_version = x.icd_version AND NOT x.is_procedure
  WHERE x.ccs_code IN (SELECT code FROM def) AND g.diag_type IS NOT NULL AND g.diag_type NOT IN ('Admitting', 'Working')),
s AS (SELECT pie_id, row_number() OVER (ORDER BY pie_id) AS i FROM hf)
SELECT CAST(ceil(i / 500.0) AS INTEGER) AS batch, string_agg(pie_id, ';' ORDER BY pie_id) AS ids
FROM s GROUP BY 1
