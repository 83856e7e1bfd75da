"""The fixed extract layouts: CSV headers bound by name to typed columns.

Each layout lists ``(column, CSV header, type)`` in order; types are ``str``,
``ts`` (``yyyy/MM/dd HH:mm:ss``, unpadded fields accepted), ``int`` and
``dbl``. A closed layout drops other columns; an open one keeps them as
text under their header names. Cleaning steps run after deduplication.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Headers shared by many layouts.
ID = "PowerInsight Encounter Id"
DT = "Clinical Event End Date/Time"
EV = "Clinical Event"
RES = "Clinical Event Result"


@dataclass(frozen=True)
class Layout:
    name: str
    columns: list[tuple[str, str, str]]
    open: bool = False
    clean: Callable[[DataFrame], DataFrame] = field(default=lambda df: df)

    @property
    def headers(self) -> list[str]:
        return [h for _, h, _ in self.columns]


def _lower(*cols: str) -> Callable[[DataFrame], DataFrame]:
    return lambda df: df.withColumns({c: F.lower(c) for c in cols})


def _blank_null(*cols: str) -> Callable[[DataFrame], DataFrame]:
    return lambda df: df.withColumns({c: F.when(F.col(c) != "", F.col(c)) for c in cols})


#: Blood products by the word that starts their name in the raw text.
BLOOD_PRODUCTS = {"Cryo": "cryo", "FFP": "ffp", "PRBC": "prbc", "RBC": "prbc", "Platelet": "platelet"}


def _clean_blood(df: DataFrame) -> DataFrame:
    """Name each product by its kind; text before the name stays."""
    name: Column = F.col("blood_prod")
    for word, kind in BLOOD_PRODUCTS.items():
        name = F.when(name.contains(word), F.concat(F.substring_index(name, word, 1), F.lit(kind))).otherwise(name)
    return df.withColumn("blood_prod", name)


def _clean_cost(df: DataFrame) -> DataFrame:
    yearmo = F.try_make_timestamp(F.col("calendar_year"), F.col("calendar_month"), F.lit(1),
                                  F.lit(0), F.lit(0), F.lit(0))
    return df.withColumn("yearmo", yearmo)


def _clean_surgeries(df: DataFrame) -> DataFrame:
    return df.withColumns({c: F.col(c) == "1" for c in ("add_on", "primary_proc")})


def _event(prefix: str) -> list[tuple[str, str, str]]:
    """The id and time columns that open an event layout."""
    return [("pie_id", ID, "str"), (f"{prefix}_datetime", DT, "ts")]

LAYOUTS: dict[str, Layout] = {lay.name: lay for lay in [
    Layout("blood", [*_event("blood"), ("blood_prod", EV, "str"), ("blood_type", RES, "str")],
           clean=_clean_blood),
    Layout("charges", [("pie_id", ID, "str"), ("cdm_code", "Cdm Code", "str"),
                       ("service_date", "Service Date", "ts"), ("institution", "Institution Desc", "str")]),
    Layout("cost", [("cdm_code", "Cdm Code", "str"), ("cdm_desc", "Cdm Desc", "str"),
                    ("institution", "Pavillion Desc", "str"), ("calendar_year", "Calendar Year", "int"),
                    ("calendar_month", "Calendar Month", "int"),
                    ("direct_fixed_cost", "Direct Fixed Cost", "dbl"),
                    ("indirect_fixed_cost", "Indirect Fixed Cost", "dbl"),
                    ("direct_variable_cost", "Direct Variable Cost", "dbl"),
                    ("indirect_variable_cost", "Indirect Variable Cost", "dbl"),
                    ("total_cost", "Total Cost", "dbl"), ("tmc_cost", "Medical Center Pharmacy Cost", "dbl"),
                    ("community_cost", "Community Pharmacy Cost", "dbl")], open=True, clean=_clean_cost),
    Layout("demographics", [("pie_id", ID, "str"), ("age", "Age- Years (Visit)", "int"), ("sex", "Sex", "str"),
                            ("race", "Race", "str"), ("disposition", "Discharge Disposition", "str"),
                            ("length_stay", "LOS (Actual)", "dbl"), ("visit_type", "Encounter Type", "str"),
                            ("person_id", "Person ID", "str"),
                            ("facility", "Person Location- Facility (Curr)", "str")], open=True),
    Layout("diagnosis", [("pie_id", ID, "str"), ("diag_code", "ICD9 Diagnosis Code", "str"),
                         ("diag_type", "Diagnosis Type", "str"), ("diag_seq", "Diagnosis Code Sequence", "str")],
           open=True),
    Layout("encounters", [("person_id", "Person ID", "str"), ("admit_datetime", "Admit Date & Time", "ts"),
                          ("pie_id", ID, "str"), ("visit_type", "Encounter Type", "str"),
                          ("facility", "Person Location- Facility (Curr)", "str"),
                          ("disposition", "Discharge Disposition", "str")], open=True),
    Layout("events", [*_event("event"), ("event", EV, "str"), ("event_result", RES, "str")],
           clean=_lower("event")),
    Layout("home_meds", [("pie_id", ID, "str"), ("med", "Order Catalog Short Description", "str"),
                         ("order_name", "Order Catalog Mnemonic", "str"),
                         ("med_type", "Orig Orderable Type-Flag Desc", "str")], open=True, clean=_lower("med")),
    Layout("icd9", [("pie_id", ID, "str"), ("diag_code", "ICD9 Diagnosis Code", "str"),
                    ("diag_type", "Diagnosis Type", "str"), ("diag_seq", "Diagnosis Code Sequence", "str")],
           open=True),
    Layout("icd10", [("pie_id", ID, "str"), ("diag_code", "ICD10 Diagnosis Code", "str"),
                     ("diag_type", "Diagnosis Type", "str"), ("diag_seq", "Diagnosis Code Sequence", "str")],
           open=True),
    Layout("icu_assess", [*_event("assess"), ("assessment", EV, "str"), ("assess_result", RES, "str")],
           clean=_lower("assessment")),
    Layout("id", [("pie_id", ID, "str"), ("fin", "Formatted Financial Nbr", "str"),
                  ("person_id", "Person ID", "str")], open=True),
    Layout("labs", [*_event("lab"), ("lab", EV, "str"), ("lab_result", RES, "str")], clean=_lower("lab")),
    Layout("locations", [("pie_id", ID, "str"), ("arrive_datetime", "Location Arrival Date & Time", "ts"),
                         ("depart_datetime", "Location Depart Date & Time", "ts"),
                         ("unit_to", "Person Location - Nurse Unit (To)", "str"),
                         ("unit_from", "Person Location - Nurse Unit (From)", "str")],
           open=True, clean=_blank_null("unit_to", "unit_from")),
    Layout("measures", [*_event("measure"), ("measure", EV, "str"), ("measure_result", RES, "dbl"),
                        ("measure_units", "Clinical Event Result Units", "str")], open=True),
    Layout("meds_continuous", [*_event("med"), ("med", EV, "str"), ("med_rate", "Infusion Rate", "dbl"),
                               ("med_rate_units", "Infusion Rate Unit", "str"), ("event_id", "Event ID", "str")],
           open=True, clean=lambda df: _blank_null("med_rate_units")(_lower("med")(df))),
    Layout("meds_sched", [*_event("med"), ("med", EV, "str"), ("med_dose", "Dosage Amount", "dbl"),
                          ("med_dose_units", "Dosage Unit", "str"),
                          ("med_route", "Route of Administration - Short", "str"),
                          ("event_id", "Event ID", "str")], clean=_lower("med")),
    Layout("meds_sched_freq", [*_event("med"), ("med", EV, "str"), ("med_dose", "Dosage Amount", "dbl"),
                               ("med_dose_units", "Dosage Unit", "str"),
                               ("med_route", "Route of Administration - Short", "str"),
                               ("freq", "Parent Order Frequency Description", "str"),
                               ("event_id", "Event ID", "str")], clean=_lower("med")),
    Layout("mpp", [("pie_id", ID, "str"), ("mpp", "MPP (which generated order)", "str")], open=True),
    Layout("mrn", [("mrn", "MRN- Organization", "str"), ("person_id", "Person ID", "str")], open=True),
    Layout("orders", [("pie_id", ID, "str"), ("order_datetime", "Order Date & Time", "ts"),
                      ("order", "Order Catalog Mnemonic", "str"),
                      ("order_unit", "Person Location- Nurse Unit (Order)", "str"),
                      ("provider", "Personnel - Order", "str"), ("provider_role", "Personnel Position  Order", "str"),
                      ("order_stop_datetime", "Order Discontinue Date & Time", "ts")], open=True),
    Layout("patients", [("pie_id", ID, "str"), ("discharge_datetime", "Discharge Date & Time", "ts"),
                        ("age", "Age- Years (Visit)", "int"), ("facility", "Person Location- Facility (Curr)", "str"),
                        ("visit_type", "Encounter Type", "str")], open=True),
    Layout("problems", [("pie_id", ID, "str"), ("problem", "Problem - Description", "str"),
                        ("classification", "Problem Classification", "str"),
                        ("confirm", "Problem Confirmation Status", "str"),
                        ("free_text", "Problem Free Text", "str"), ("severity", "Problem Severity", "str"),
                        ("active", "Problem Source Active Indicator", "str"),
                        ("onset_datetime", "Problem Onset Date & Time", "ts"),
                        ("life_cycle_datetime", "Problem Life Cycle Date & Time", "ts"),
                        ("life_cycle", "Problem Life Cycle", "str")], open=True),
    Layout("procedures", [("pie_id", ID, "str"), ("proc_date", "Procedure Date and Time", "ts"),
                          ("proc_code", "ICD9 Procedure Code", "str")], open=True),
    Layout("procedures_icd9", [("pie_id", ID, "str"), ("proc_date", "Procedure Date and Time", "ts"),
                               ("proc_code", "ICD9 Procedure Code", "str")], open=True),
    Layout("procedures_icd10", [("pie_id", ID, "str"), ("proc_date", "Procedure Date and Time", "ts"),
                                ("proc_code", "ICD10 Procedure Code", "str")], open=True),
    Layout("radiology", [*_event("rad"), ("rad_type", EV, "str")], open=True),
    Layout("services", [("pie_id", ID, "str"), ("start_datetime", "Medical Service Begin Date & Time", "ts"),
                        ("end_datetime", "Medical Service End Date & Time", "ts"),
                        ("service", "Medical Service", "str"), ("service_from", "Previous Medical Service", "str")],
           open=True, clean=_blank_null("service", "service_from")),
    Layout("surgeries", [("pie_id", ID, "str"), ("priority", "Priority", "str"),
                         ("asa_class", "ASA Class Description", "str"), ("add_on", "Add On Indicator", "str"),
                         ("surgery", "Procedure", "str"), ("primary_proc", "Primary Procedure Indicator", "str"),
                         ("surg_start_datetime", "Start Date/Time", "ts"),
                         ("surg_stop_datetime", "Stop Date/Time", "ts")], clean=_clean_surgeries),
    Layout("uop", [*_event("uop"), ("uop_event", EV, "str"), ("uop_result", RES, "str")],
           clean=_lower("uop_event")),
    Layout("vent_settings", [*_event("vent"), ("vent_event", EV, "str"), ("vent_result", RES, "str")],
           clean=_lower("vent_event")),
    Layout("vent_start", [("pie_id", ID, "str"), ("vent_datetime", "Clinical Event Date Result", "ts"),
                          ("vent_event", EV, "str")], open=True, clean=_lower("vent_event")),
    Layout("visits", [("pie_id", ID, "str"), ("arrival_datetime", "Arrival Date & Time", "ts"),
                      ("admit_datetime", "Admit Date & Time", "ts"),
                      ("discharge_datetime", "Discharge Date & Time", "ts"),
                      ("visit_type", "Encounter Type", "str"), ("admit_source", "Admit Source", "str"),
                      ("admit_type", "Admit Type", "str"),
                      ("facility", "Person Location- Facility (Curr)", "str"),
                      ("nurse_unit_admit", "Person Location- Nurse Unit (Admit)", "str")], open=True),
    Layout("vitals", [*_event("vital"), ("vital", EV, "str"), ("vital_result", RES, "str")],
           clean=_lower("vital")),
    Layout("warfarin", [*_event("warfarin"), ("warfarin_event", EV, "str"), ("warfarin_result", RES, "str")],
           clean=_lower("warfarin_event")),
]}


def layout(name: str) -> Layout:
    """The layout of that name; an unknown name is an error."""
    if name not in LAYOUTS:
        raise ValueError(f"unknown extract layout {name!r}; use one of {sorted(LAYOUTS)}")
    return LAYOUTS[name]
