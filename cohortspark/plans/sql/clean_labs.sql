-- every lab row with a numeric result and the censored flag
SELECT pie_id, lab_datetime, lower(lab) AS lab,
       CASE WHEN regexp_matches(lab_result, '^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$')
            THEN CAST(trim(lab_result) AS DOUBLE) END AS lab_result,
       regexp_matches(lab_result, '[<>]') AS censored,
       event_id
FROM lab_results
