-- indication flags of warfarin indication notes
WITH x AS (
  SELECT pie_id, warfarin_datetime,
         lower(replace(replace(warfarin_result, 'Deep vein thrombosis', 'D-V-T'), 'Pulmonary embolism', 'P-E')) AS t
  FROM warfarin_notes
  WHERE lower(warfarin_event) = 'warfarin indication' AND warfarin_result IS NOT NULL AND warfarin_result <> ''),
f AS (
  SELECT pie_id, warfarin_datetime,
         regexp_matches(t, '(?s)a.*(fib|flutter)') AS afib,
         regexp_matches(t, 'd-v-t|vte') OR regexp_matches(replace(t, 'dvt prophylaxis', ''), 'dvt') AS dvt,
         regexp_matches(t, 'p-e|pe') AS pe,
         regexp_matches(t, 'valve|avr|mvr') AS valve,
         regexp_matches(t, 'stroke|storke|cva|ica|mca') AS stroke,
         regexp_matches(t, 'vad|hmii|hm ii|heartmate|heart mate|heartware|syncardia|total artificial heart|tah') AS vad,
         regexp_matches(t, 'throm|clot|emboli|occl') AS thrombus,
         regexp_matches(t, '(?s)malig|anti.?phos|lupus|apla|hypercoag|deficien|leiden|fvl|factor v') AS hypercoag,
         regexp_matches(t, 'prophylax') AS prophylaxis
  FROM x)
SELECT *, NOT (afib OR dvt OR pe OR valve OR stroke OR vad OR thrombus OR hypercoag OR prophylaxis) AS other FROM f
