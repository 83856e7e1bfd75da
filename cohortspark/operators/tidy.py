"""One entry point that routes a raw extract table to its tidying job."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cohortspark.operators import cohort, episodes, measures


def tidy(df: DataFrame, kind: str, **kw) -> DataFrame:
    """Tidy a raw extract by kind.

    Kinds: ``icd9`` / ``icd10`` / ``diagnosis`` (``expanded`` and optional
    ``study_ids`` and ``states``: diagnosis flags), ``labs`` (numeric results),
    ``locations`` (unit stays), ``services`` (service stays), ``meds_cont``
    (``doses``, ``drug_classes``, ``definition``: selected infusions),
    ``meds_sched`` (``drug_classes``, ``definition``), ``meds_outpt``
    (``drug_classes``, ``definition``, optional ``study_ids`` and ``home``:
    home medication flags) and ``vent_times`` (``visits``: ventilation
    episodes). An unknown kind is an error.
    """
    routes = {
        "icd9": lambda: cohort.diagnosis_flags(df, kw["expanded"], kw.get("study_ids"), kw.get("states")),
        "icd10": lambda: cohort.diagnosis_flags(df, kw["expanded"], kw.get("study_ids"), kw.get("states")),
        "diagnosis": lambda: cohort.diagnosis_flags(df, kw["expanded"], kw.get("study_ids"), kw.get("states"),
                                                    code_col=kw.get("code_col", "icd9_code")),
        "labs": lambda: measures.clean_labs(df, kw.get("censor", True)),
        "locations": lambda: episodes.unit_stays(df),
        "services": lambda: episodes.service_stays(df),
        "meds_cont": lambda: cohort.select_infusions(df, kw["doses"], kw["drug_classes"], kw["definition"]),
        "meds_sched": lambda: cohort.select_scheduled_meds(df, kw["drug_classes"], kw["definition"]),
        "meds_outpt": lambda: cohort.outpatient_med_flags(df, kw["drug_classes"], kw["definition"],
                                                          kw.get("study_ids"), kw.get("home", True)),
        "vent_times": lambda: episodes.vent_episodes(df, kw["visits"]),
    }
    if kind not in routes:
        raise ValueError(f"unknown kind {kind!r}; use one of {sorted(routes)}")
    return routes[kind]()
