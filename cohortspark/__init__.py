"""Spark jobs for retrospective hospital studies.

The package turns raw hospital extracts (visits, coded diagnoses, labs, infusion
charting, unit and service transfers, ventilator events, anticoagulation notes,
home medication lists) into study tables: cohort flags, episodes, time-weighted
drug and lab measures, and statistical comparisons of patient groups.

Every operator is a plain function that takes and returns Spark DataFrames, so
it composes with ``df.transform`` and runs unchanged from a laptop to a cluster.

Subpackages:

- ``sources``: CSV extract layouts, dictionary builders, snapshots.
- ``operators``: table-in, table-out operators (codes, cohorts, episodes,
  measures, free text, statistics).
- ``functions``: column expressions shared by the operators.
- ``plans``: whole study jobs over a folder of tables.
- ``streaming``: incremental ingestion of arriving extract files.
"""

__version__ = "0.1.0"
