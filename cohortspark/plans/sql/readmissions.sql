-- every inpatient discharge alive with the person's next inpatient admission
WITH inpatient AS (SELECT * FROM visits WHERE visit_type = 'Inpatient'),
discharges AS (
  SELECT DISTINCT pie_id, person_id, discharge_datetime FROM inpatient
  WHERE discharge_datetime IS NOT NULL AND disposition IS DISTINCT FROM 'Expired'),
found AS (
  SELECT d.pie_id, d.person_id, d.discharge_datetime, min(a.admit_datetime) AS next_admit_datetime
  FROM discharges d LEFT JOIN inpatient a
    ON a.person_id = d.person_id AND a.pie_id <> d.pie_id AND a.admit_datetime >= d.discharge_datetime
  GROUP BY ALL)
SELECT *, (epoch_us(next_admit_datetime) - epoch_us(discharge_datetime)) / 86400e6 AS days_to_readmit,
       coalesce((epoch_us(next_admit_datetime) - epoch_us(discharge_datetime)) / 86400e6 <= 30, false) AS readmitted
FROM found
