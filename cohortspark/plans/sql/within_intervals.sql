-- labs charted from a day before to the end of an intensive-care transfer, once per interval
SELECT l.pie_id, l.lab_datetime, l.lab, l.lab_result, l.event_id
FROM lab_results l
JOIN unit_transfers u
  ON l.pie_id = u.pie_id AND u.unit_to IN ('MICU', 'CVICU')
 AND l.lab_datetime BETWEEN u.arrive_datetime - INTERVAL 1 DAY AND u.depart_datetime
