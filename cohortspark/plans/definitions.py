"""Study definitions used by the study jobs, as small DataFrames."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Disease states by CCS category: (state, category).
CARDIAC_STATES = [("heart_failure", "108"), ("afib", "106"), ("pneumonia", "122"), ("sepsis", "2")]

#: A code that no dictionary holds, to show that unresolved states get no column.
MISSING_CODE = "ZZZ.99"

#: Drug definition for home medication flags: (name, type).
HOME_MED_DEFINITION = [("anticoagulants", "class"), ("platelet aggregation inhibitors", "class"),
                       ("metoprolol", "med"), ("warfarin", "med")]

#: Drug definition for scheduled doses: (name, type, group).
SCHEDULED_DEFINITION = [("anticoagulants", "class", "sched"), ("metoprolol", "med", "sched"),
                        ("insulin", "med", "cont")]

#: Drug definition for infusions: (name, type, group).
INFUSION_DEFINITION = [("anticoagulants", "class", "cont"), ("vasopressors", "class", "cont"),
                       ("propofol", "med", "cont"), ("metoprolol", "med", "sched")]

#: Labs summarised by the lab exposure job, lower case.
EXPOSURE_LABS = ["creatinine lvl", "hgb", "platelet", "inr"]

#: Intensive-care units.
ICU_UNITS = ["MICU", "CVICU"]

#: Range of the activated partial thromboplastin time (seconds) that heparin aims at.
HEPARIN_TARGET = (60.0, 100.0)

#: Encounter extracts and their time column, if they have one.
EVENT_TIMES = {
    "diagnoses": None, "lab_results": "lab_datetime", "infusion_rates": "med_datetime", "scheduled_doses": "med_datetime",
    "unit_transfers": "arrive_datetime", "service_transfers": "start_datetime", "vent_events": "vent_datetime",
    "warfarin_notes": "warfarin_datetime", "home_medications": None, "blood_products": "blood_datetime",
    "surgeries": "surg_start_datetime", "vital_signs": "vital_datetime",
}

#: When follow-up after a first admission ends for everyone.
FOLLOW_UP_END = datetime(2018, 12, 31)


def diagnosis_definition(spark: SparkSession, dictionary: DataFrame, single_tag: str = "ICD") -> DataFrame:
    """The cardiac states by category, plus the dictionary's smallest code and
    a missing code as single-code rows (``disease_state, type, code``)."""
    ccs = spark.createDataFrame([(s, "CCS", c) for s, c in CARDIAC_STATES],
                                "disease_state string, type string, code string")
    first = dictionary.agg(F.min("icd_code").alias("code")).select(
        F.lit("first_code").alias("disease_state"), F.lit(single_tag).alias("type"), "code")
    missing = spark.createDataFrame([("missing", single_tag, MISSING_CODE)],
                                    "disease_state string, type string, code string")
    return ccs.unionByName(first).unionByName(missing)


def cardiac_definition(spark: SparkSession) -> DataFrame:
    """The cardiac states by category only."""
    return spark.createDataFrame([(s, "CCS", c) for s, c in CARDIAC_STATES],
                                 "disease_state string, type string, code string")


def drug_definition(spark: SparkSession, rows) -> DataFrame:
    if len(rows[0]) == 2:
        return spark.createDataFrame(rows, "name string, type string")
    return spark.createDataFrame(rows, "name string, type string, group string")


def state_order(with_singles: bool = True) -> list[str]:
    names = [s for s, _ in CARDIAC_STATES]
    return [*names, "first_code", "missing"] if with_singles else names
