"""Study questions over a folder of typed hospital tables.

Each function takes a session and the folder holding the tables
(``visits``, ``diagnoses``, ``lab_results``, ``infusion_rates``,
``scheduled_doses``, ``unit_transfers``, ``service_transfers``,
``vent_events``, ``warfarin_notes``, ``home_medications``,
``code_dictionary``, ``drug_classes``) and returns a lazy DataFrame over the
whole tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortspark.functions.time import elapsed
from cohortspark.operators import batching, codes, cohort, episodes, followup, measures, notes, reports
from cohortspark.operators import stats as S
from cohortspark.operators.tidy import tidy
from cohortspark.plans import definitions as defs
from cohortspark.session import materialize
from cohortspark.sources.tables import read_table

NUMERIC_VARIABLES = ["age", "weight_kg", "height_cm", "los_days"]
CATEGORICAL_VARIABLES = ["sex", "race", "disposition"]


# ------------------------------------------------------------------ inputs

def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


def icd9_dictionary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return codes.dictionary_for(_t(spark, tables_dir, "code_dictionary"), 9, False)


def icd10_dictionary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return codes.dictionary_for(_t(spark, tables_dir, "code_dictionary"), 10, False)


def diagnoses_of_version(spark: SparkSession, tables_dir: str, version: int) -> DataFrame:
    return _t(spark, tables_dir, "diagnoses").filter(F.col("icd_version") == version)


def lab_series(spark: SparkSession, tables_dir: str, labs: list[str] | None = None) -> DataFrame:
    """Lab rows with lower-cased names and numeric results, NULL times dropped."""
    x = measures.clean_labs(_t(spark, tables_dir, "lab_results"))
    if labs is not None:
        x = x.filter(F.col("lab").isin(labs))
    return x.filter(F.col("lab_datetime").isNotNull())


def visit_analysis_table(visits: DataFrame, group_col: str) -> DataFrame:
    """One row per visit with a group: ``pie_id, group``, the numeric
    variables (``los_days`` is discharge minus admission in days) and the
    categorical ones."""
    return (visits.filter(F.col(group_col).isNotNull())
                  .select("pie_id", F.col(group_col).alias("group"), "age", "weight_kg", "height_cm",
                          elapsed("admit_datetime", "discharge_datetime", "days").alias("los_days"),
                          *CATEGORICAL_VARIABLES))


def _analysis(spark: SparkSession, tables_dir: str, group_col: str) -> DataFrame:
    return visit_analysis_table(_t(spark, tables_dir, "visits"), group_col)


# ------------------------------------------------------------------- codes

def describe_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Descriptions of the ICD-9 diagnosis codes charted in the diagnoses."""
    return codes.describe_codes(icd9_dictionary(spark, tables_dir),
                                diagnoses_of_version(spark, tables_dir, 9), "diag_code")


def describe_codes_legacy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As :func:`describe_codes` with the older column names."""
    return codes.describe_codes_legacy(icd9_dictionary(spark, tables_dir),
                                       diagnoses_of_version(spark, tables_dir, 9), "diag_code")


def search_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ICD-10 diagnosis codes described as emboli or thrombosis."""
    return codes.search_codes(icd10_dictionary(spark, tables_dir), "emboli|thrombo")


def search_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ICD-9 diagnosis codes in heart or kidney categories."""
    return codes.search_categories(icd9_dictionary(spark, tables_dir), "heart|kidney")


def meds_in_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Members of the anticoagulant and thrombin-inhibitor classes."""
    return codes.meds_in_classes(_t(spark, tables_dir, "drug_classes"),
                                 ["anticoagulants", "thrombin inhibitors", "Vasopressors"])


def classes_of_meds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drug classes of every drug on a home medication list."""
    return codes.classes_of_meds(_t(spark, tables_dir, "drug_classes"),
                                 _t(spark, tables_dir, "home_medications"), "med")


def expand_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ICD-9 codes of the cardiac study states."""
    dx = icd9_dictionary(spark, tables_dir)
    return codes.expand_codes(dx, defs.diagnosis_definition(spark, dx))


def expand_codes_legacy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As :func:`expand_codes` with the older tag and column name."""
    dx = icd9_dictionary(spark, tables_dir)
    return codes.expand_codes_legacy(dx, defs.diagnosis_definition(spark, dx, "ICD9"))


# ------------------------------------------------------------------ cohort

def _icd9_flags(spark: SparkSession, tables_dir: str, legacy: bool, study: bool) -> DataFrame:
    dx = icd9_dictionary(spark, tables_dir)
    if legacy:
        expanded = codes.expand_codes_legacy(dx, defs.diagnosis_definition(spark, dx, "ICD9"))
        code_col = "icd9_code"
    else:
        expanded = codes.expand_codes(dx, defs.diagnosis_definition(spark, dx))
        code_col = "icd_code"
    ids = _t(spark, tables_dir, "visits").select("pie_id") if study else None
    return cohort.diagnosis_flags(diagnoses_of_version(spark, tables_dir, 9), expanded, ids,
                                  defs.state_order(), code_col)


def diagnosis_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cardiac flags from final ICD-9 diagnoses for every visit."""
    return _icd9_flags(spark, tables_dir, legacy=False, study=True)


def diagnosis_flags_legacy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As :func:`diagnosis_flags` through the older ICD-9 definition tag."""
    return _icd9_flags(spark, tables_dir, legacy=True, study=True)


def complete_cohort(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cardiac flags completed with the inpatient visits."""
    flags = _icd9_flags(spark, tables_dir, legacy=False, study=False)
    ids = _t(spark, tables_dir, "visits").filter(F.col("visit_type") == "Inpatient").select("pie_id")
    return cohort.complete_cohort(flags, ids)


def outpatient_med_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Home anticoagulant, antiplatelet, metoprolol and warfarin use per visit."""
    return cohort.outpatient_med_flags(
        _t(spark, tables_dir, "home_medications"), _t(spark, tables_dir, "drug_classes"),
        defs.drug_definition(spark, defs.HOME_MED_DEFINITION), _t(spark, tables_dir, "visits").select("pie_id"))


def pregnancy_screen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encounters with coded or lab evidence of pregnancy, as a bag."""
    return cohort.pregnancy_screen(
        _t(spark, tables_dir, "lab_results"),
        [(diagnoses_of_version(spark, tables_dir, 9), icd9_dictionary(spark, tables_dir)),
         (diagnoses_of_version(spark, tables_dir, 10), icd10_dictionary(spark, tables_dir))])


def select_scheduled_meds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scheduled anticoagulant and metoprolol doses."""
    return cohort.select_scheduled_meds(_t(spark, tables_dir, "scheduled_doses"),
                                        _t(spark, tables_dir, "drug_classes"),
                                        defs.drug_definition(spark, defs.SCHEDULED_DEFINITION))


def select_infusions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Anticoagulant, vasopressor and propofol infusion charting."""
    return cohort.select_infusions(_t(spark, tables_dir, "infusion_rates"),
                                   _t(spark, tables_dir, "scheduled_doses"),
                                   _t(spark, tables_dir, "drug_classes"),
                                   defs.drug_definition(spark, defs.INFUSION_DEFINITION))


def icu_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return (_t(spark, tables_dir, "unit_transfers").filter(F.col("unit_to").isin(defs.ICU_UNITS))
            .select("pie_id", F.col("arrive_datetime").alias("start_datetime"),
                    F.col("depart_datetime").alias("stop_datetime")))


def within_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labs charted from a day before to the end of an intensive-care transfer."""
    return cohort.within_intervals(_t(spark, tables_dir, "lab_results"), icu_intervals(spark, tables_dir),
                                   prior_days=1, after_days=0)


def tidy_dispatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run every tidying route over its raw table; rows out per kind."""
    def t(name: str) -> DataFrame:
        return _t(spark, tables_dir, name)

    dx9 = icd9_dictionary(spark, tables_dir)
    dx10 = icd10_dictionary(spark, tables_dir)
    ids = t("visits").select("pie_id")
    classes = t("drug_classes")
    outs = {
        "icd9": tidy(diagnoses_of_version(spark, tables_dir, 9), "icd9",
                     expanded=codes.expand_codes(dx9, defs.cardiac_definition(spark)), study_ids=ids),
        "icd10": tidy(diagnoses_of_version(spark, tables_dir, 10), "icd10",
                      expanded=codes.expand_codes(dx10, defs.cardiac_definition(spark)), study_ids=ids),
        "labs": tidy(t("lab_results"), "labs"),
        "locations": tidy(t("unit_transfers"), "locations"),
        "services": tidy(t("service_transfers"), "services"),
        "meds_cont": tidy(t("infusion_rates"), "meds_cont", doses=t("scheduled_doses"), drug_classes=classes,
                          definition=defs.drug_definition(spark, defs.INFUSION_DEFINITION)),
        "meds_sched": tidy(t("scheduled_doses"), "meds_sched", drug_classes=classes,
                           definition=defs.drug_definition(spark, defs.SCHEDULED_DEFINITION)),
        "meds_outpt": tidy(t("home_medications"), "meds_outpt", drug_classes=classes,
                           definition=defs.drug_definition(spark, defs.HOME_MED_DEFINITION), study_ids=ids),
        "vent_times": tidy(t("vent_events"), "vent_times", visits=t("visits")),
    }
    parts = [df.groupBy().agg(F.count(F.lit(1)).alias("rows")).select(F.lit(k).alias("kind"), "rows")
             for k, df in outs.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def batch_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All visit ids in batches of 1000."""
    return batching.batch_ids(_t(spark, tables_dir, "visits"), "pie_id", 1000)


# ---------------------------------------------------------------- episodes

def unit_stays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nurse-unit stays of every encounter."""
    return episodes.unit_stays(_t(spark, tables_dir, "unit_transfers"))


def service_stays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Medical-service stays of every encounter."""
    return episodes.service_stays(_t(spark, tables_dir, "service_transfers"))


def service_transfers_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data-quality report: service transfers recorded as ending after the
    next transfer of the encounter started, with the overlap in hours."""
    return episodes.overlapping_transfers(_t(spark, tables_dir, "service_transfers"))


def unit_transfers_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data-quality report: nurse-unit transfers recorded as departing after
    the next arrival of the encounter, with the overlap in hours."""
    return episodes.overlapping_transfers(_t(spark, tables_dir, "unit_transfers"), label="unit_to",
                                          start="arrive_datetime", end="depart_datetime")


def vent_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ventilation episodes of every encounter."""
    return episodes.vent_episodes(_t(spark, tables_dir, "vent_events"), _t(spark, tables_dir, "visits"))


def infusion_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Constant-rate segments and infusions of all infusion charting."""
    return episodes.infusion_segments(_t(spark, tables_dir, "infusion_rates"))


# ---------------------------------------------------------------- measures

def clean_labs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every lab row with a numeric result and the censored flag."""
    return measures.clean_labs(_t(spark, tables_dir, "lab_results"))


def lab_runtime(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Elapsed times of every lab sample within its series."""
    labs = _t(spark, tables_dir, "lab_results").withColumn("lab", F.lower("lab"))
    out = measures.lab_runtime(labs.filter(F.col("lab_datetime").isNotNull()))
    return out.select("pie_id", "lab", "lab_datetime", "lab_result", "lab_start", "duration", "run_time")


def trailing_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Samples of each lab series within the trailing two days."""
    labs = _t(spark, tables_dir, "lab_results").withColumn("lab", F.lower("lab"))
    return measures.trailing_count(labs).select("pie_id", "lab", "lab_datetime", "rowsback")


def _changes(spark: SparkSession, tables_dir: str, lab: str, agg, threshold: float) -> DataFrame:
    x = lab_series(spark, tables_dir, [lab])
    out = measures.lab_changes(x, threshold, agg)
    return out.select("pie_id", "lab_datetime", "lab_result", "rowsback", "running", "change")


def lab_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Creatinine rises of at least 0.3 over the lowest value of two days."""
    return _changes(spark, tables_dir, "creatinine lvl", F.min, 0.3)


def hemoglobin_drops(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hemoglobin falls of at least 2 below the highest value of two days."""
    return _changes(spark, tables_dir, "hgb", F.max, -2)


def _lab_runtime_rows(spark: SparkSession, tables_dir: str, labs: list[str] | None = None) -> DataFrame:
    return measures.lab_runtime(lab_series(spark, tables_dir, labs))


def trapezoid_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Area under each lab series over time in hours."""
    from cohortspark.operators.series import trapezoid
    return trapezoid(_lab_runtime_rows(spark, tables_dir), ["pie_id", "lab"], "run_time", "lab_result")


def lab_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Time-weighted summaries of every lab series.

    The per-sample rows are written once to the shared folder: the summary
    reads them twice (statistics and area), and a written table keeps the
    plan short and survives lost executors. It holds only what the summary reads.
    """
    labs = lab_series(spark, tables_dir).select("pie_id", "lab", "lab_datetime", "lab_result")
    rows = measures.lab_runtime(labs).drop("lab_start", "duration")
    return measures.lab_summary(materialize(rows, "lab_runtime"))


def lab_time_in_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fraction of each hemoglobin series' time below 10."""
    rows = _lab_runtime_rows(spark, tables_dir, ["hgb"])
    return measures.time_in_range(rows, ["lab_result < 10"], ["pie_id", "lab"], "lab_datetime")


def infusion_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-infusion exposure of all infusion charting (segments written once)."""
    return measures.infusion_summary(materialize(infusion_segments(spark, tables_dir), "infusion_segments"))


def infusion_time_in_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fraction of each heparin infusion's running time at or above 1000 units/h."""
    rates = _t(spark, tables_dir, "infusion_rates").filter(F.lower("med") == "heparin")
    seg = episodes.infusion_segments(rates)
    return measures.time_in_range(seg, ["med_rate >= 1000"], ["pie_id", "med", "drip_count"], "segment_seq")


def renal_function(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Creatinine clearance at every creatinine sample."""
    labs = lab_series(spark, tables_dir, ["creatinine lvl"]).filter(F.col("lab_result").isNotNull())
    visits = _t(spark, tables_dir, "visits").select("pie_id", "age", "sex", "weight_kg", "height_cm")
    rows = labs.select("pie_id", "lab_datetime", F.col("lab_result").alias("scr")).join(visits, "pie_id", "left")
    return measures.renal_function(rows).select("pie_id", "lab_datetime", "scr", "lean_bw", "crcl")


# ------------------------------------------------------------------- notes

def inr_goals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numeric INR goal ranges of anticoagulation notes."""
    return notes.inr_goals(_t(spark, tables_dir, "warfarin_notes"))


def indication_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Indication flags of anticoagulation notes."""
    return notes.indication_flags(_t(spark, tables_dir, "warfarin_notes"))


# ------------------------------------------------------------------- stats

def numeric_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numeric visit characteristics by facility."""
    return S.numeric_summary(_analysis(spark, tables_dir, "facility"), NUMERIC_VARIABLES)


def crosstab(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Categorical visit characteristics by visit type."""
    return S.crosstab(_analysis(spark, tables_dir, "visit_type"), CATEGORICAL_VARIABLES)


def chi_square(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Independence of sex, race and disposition from visit type."""
    return S.chi_square(_analysis(spark, tables_dir, "visit_type"), CATEGORICAL_VARIABLES)


def normality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normality of the numeric visit characteristics."""
    return S.normality(_analysis(spark, tables_dir, "facility"), NUMERIC_VARIABLES)


def variance_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Equal variances of the numeric characteristics between facilities."""
    return S.variance_test(_analysis(spark, tables_dir, "facility"), NUMERIC_VARIABLES)


def t_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean differences between facilities."""
    return S.t_test(_analysis(spark, tables_dir, "facility"), NUMERIC_VARIABLES)


def rank_sum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank-sum tests between facilities."""
    return S.rank_sum(_analysis(spark, tables_dir, "facility"), NUMERIC_VARIABLES)


def anova(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean differences across visit types."""
    return S.anova(_analysis(spark, tables_dir, "visit_type"), NUMERIC_VARIABLES)


def kruskal_wallis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank tests across visit types."""
    return S.kruskal_wallis(_analysis(spark, tables_dir, "visit_type"), NUMERIC_VARIABLES)


def compare_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Facilities compared on every characteristic with a chosen test."""
    return S.compare_groups(_analysis(spark, tables_dir, "facility"), NUMERIC_VARIABLES, CATEGORICAL_VARIABLES)


def numeric_detail(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detailed numeric characteristics by facility."""
    return S.numeric_detail(_analysis(spark, tables_dir, "facility"), NUMERIC_VARIABLES)


def categorical_detail(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detailed categorical characteristics by facility."""
    return S.categorical_detail(_analysis(spark, tables_dir, "facility"), CATEGORICAL_VARIABLES)


def table_one(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Baseline characteristics of visits by facility."""
    a = _analysis(spark, tables_dir, "facility").withColumnRenamed("group", "facility")
    return reports.table_one(a, strata="facility", ident="pie_id")


def summary_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report rows comparing facilities."""
    return reports.summary_table(_analysis(spark, tables_dir, "facility"), NUMERIC_VARIABLES,
                                 CATEGORICAL_VARIABLES)


def summary_table_by(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report rows comparing facilities within each visit type."""
    v = _t(spark, tables_dir, "visits")
    a = visit_analysis_table(v, "facility").join(v.select("pie_id", "visit_type"), "pie_id")
    return reports.summary_table_by(a, "visit_type", NUMERIC_VARIABLES, CATEGORICAL_VARIABLES)


def readmissions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every inpatient discharge with the person's next inpatient admission."""
    return followup.readmissions(_t(spark, tables_dir, "visits"))


def transfusion_hemoglobin(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hemoglobin before and after every red-cell unit."""
    return followup.transfusion_hemoglobin(_t(spark, tables_dir, "blood_products"), _t(spark, tables_dir, "lab_results"))


def anticoagulation_after_surgery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours from the end of every operation to the first anticoagulant."""
    drugs = codes.meds_in_classes(_t(spark, tables_dir, "drug_classes"), ["anticoagulants"])
    return followup.first_drug_after_surgery(_t(spark, tables_dir, "surgeries"), _t(spark, tables_dir, "scheduled_doses"),
                                             _t(spark, tables_dir, "infusion_rates"), drugs)
