-- members of the named drug classes, class names matched exactly
SELECT med_class, med_name FROM drug_classes
WHERE med_class IN ('anticoagulants', 'thrombin inhibitors', 'Vasopressors')
