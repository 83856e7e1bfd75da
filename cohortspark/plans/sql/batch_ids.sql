-- every visit id in batches of 1000
WITH s AS (SELECT pie_id, row_number() OVER (ORDER BY pie_id) AS i FROM visits)
SELECT CAST(ceil(i / 1000.0) AS INTEGER) AS batch, string_agg(pie_id, ';' ORDER BY pie_id) AS ids
FROM s GROUP BY 1
