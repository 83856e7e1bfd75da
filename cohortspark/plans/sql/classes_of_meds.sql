-- drug classes of every drug named on a home medication list
SELECT DISTINCT c.med_class, c.med_name
FROM drug_classes c
JOIN (SELECT DISTINCT med FROM home_medications WHERE med IS NOT NULL) h
  ON regexp_matches(c.med_name, h.med, 'i')
