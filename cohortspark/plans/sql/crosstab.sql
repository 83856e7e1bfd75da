-- level-by-visit-type counts of sex, race and disposition with percents within the visit type
WITH a AS (SELECT visit_type AS grp, sex, race, disposition FROM visits WHERE visit_type IS NOT NULL),
l AS (
  SELECT grp, 'sex' AS variable, sex AS level FROM a
  UNION ALL SELECT grp, 'race', race FROM a
  UNION ALL SELECT grp, 'disposition', disposition FROM a),
vg AS (SELECT DISTINCT variable, grp FROM l),
lv AS (SELECT DISTINCT variable, level FROM l WHERE level IS NOT NULL),
c AS (SELECT variable, level, grp, count(*) AS cnt FROM l WHERE level IS NOT NULL GROUP BY variable, level, grp),
t AS (SELECT variable, grp, count(*) AS tot FROM l WHERE level IS NOT NULL GROUP BY variable, grp)
SELECT lv.variable, lv.level, vg.grp AS "group", CAST(coalesce(c.cnt, 0) AS BIGINT) AS count,
       100.0 * coalesce(c.cnt, 0) / t.tot AS percent
FROM lv JOIN vg ON lv.variable = vg.variable
LEFT JOIN c ON c.variable = lv.variable AND c.level = lv.level AND c.grp = vg.grp
LEFT JOIN t ON t.variable = vg.variable AND t.grp = vg.grp
