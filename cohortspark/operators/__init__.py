"""Table-in, table-out operators.

- ``series``: ordered scans, trailing frames, interval joins and the
  trapezoid area, all partitioned so one long series spreads over many tasks.
- ``codes``: code dictionaries and drug classes.
- ``cohort``: cohort selection and flag tables.
- ``episodes``: unit and service stays, ventilation episodes, infusions.
- ``measures``: lab and infusion measures, renal function.
- ``batching``: numbered batches of ids.
- ``notes``: structured values from free-text anticoagulation notes.
- ``stats``: group comparisons.
"""
