"""Whole study jobs: read the extracts, build the study tables, and write
them to the shared folder (``spark.checkpoint.dir``), returning the written
result read back."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortspark.functions.time import elapsed
from cohortspark.operators import audit, batching, codes, cohort, episodes, followup, measures, models, notes, severity, survival
from cohortspark.operators import stats as S
from cohortspark.operators.series import interval_join
from cohortspark.plans import definitions as defs
from cohortspark.plans import studies
from cohortspark.session import materialize, new_output_dir
from cohortspark.sources import extracts, snapshots
from cohortspark.sources.tables import read_table


def write_table(df: DataFrame, job: str, name: str) -> DataFrame:
    """Write ``df`` as parquet in a fresh folder of ``job`` and read it back."""
    path = f"{new_output_dir(df.sparkSession, job)}/{name}"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def write_tables(job: str, tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Write the tables of one run of ``job`` side by side, each under its name
    in one fresh folder, and read them back."""
    spark = next(iter(tables.values())).sparkSession
    folder = new_output_dir(spark, job)
    for name, df in tables.items():
        df.write.parquet(f"{folder}/{name}")
    return {name: spark.read.parquet(f"{folder}/{name}") for name in tables}


def _exposure_infusions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Infusion rows of anticoagulants, vasopressors and propofol that were not
    also charted as scheduled doses."""
    return cohort.select_infusions(read_table(spark, tables_dir, "infusion_rates"),
                                   read_table(spark, tables_dir, "scheduled_doses"),
                                   read_table(spark, tables_dir, "drug_classes"),
                                   defs.drug_definition(spark, defs.INFUSION_DEFINITION))


def infusion_exposure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-infusion exposure to anticoagulants, vasopressors and propofol.

    Reads the infusion and scheduled-dose extracts, keeps infusion rows of the
    defined drugs that were not also charted as scheduled doses, writes the
    segment table, and writes and returns the per-infusion summary.
    """
    segments = write_table(episodes.infusion_segments(_exposure_infusions(spark, tables_dir)),
                           "infusion_exposure", "segments")
    return write_table(measures.infusion_summary(segments), "infusion_exposure", "summary")


def lab_exposure(spark: SparkSession, tables_dir: str, labs: list[str] | None = None) -> DataFrame:
    """Time-weighted summaries of creatinine, hemoglobin, platelets and INR.

    Writes the cleaned lab table (numeric results and the censored flag) for
    those labs, then writes and returns the per-series summaries.
    """
    labs = labs or defs.EXPOSURE_LABS
    cleaned = measures.clean_labs(read_table(spark, tables_dir, "lab_results")).filter(F.col("lab").isin(labs))
    cleaned = write_table(cleaned, "lab_exposure", "labs")
    rows = measures.lab_runtime(cleaned.filter(F.col("lab_datetime").isNotNull()))
    rows = write_table(rows, "lab_exposure", "runtime")
    return write_table(measures.lab_summary(rows), "lab_exposure", "summary")


def cohort_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cardiac flags from final diagnoses of both ICD versions, every visit included."""
    definition = defs.cardiac_definition(spark)
    matched = []
    for version in (9, 10):
        dx = codes.dictionary_for(read_table(spark, tables_dir, "code_dictionary"), version, False)
        expanded = codes.expand_codes(dx, definition).select("disease_state", F.col("icd_code").alias("diag_code"))
        diag = cohort.final_diagnoses(studies.diagnoses_of_version(spark, tables_dir, version))
        matched.append(diag.join(expanded, "diag_code").select("pie_id", "disease_state"))
    hits = matched[0].unionByName(matched[1])
    flags = hits.groupBy("pie_id").agg(
        *[F.bool_or(F.col("disease_state") == s).alias(s) for s in defs.state_order(with_singles=False)])
    ids = read_table(spark, tables_dir, "visits").select("pie_id")
    return cohort.complete_cohort(flags, ids)


def diagnosis_cohort(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write and return the cardiac cohort flag table."""
    return write_table(cohort_flags(spark, tables_dir), "diagnosis_cohort", "cohort")


def pregnancy_exclusion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits left after removing every encounter with evidence of pregnancy."""
    screen = studies.pregnancy_screen(spark, tables_dir)
    visits = read_table(spark, tables_dir, "visits").select("pie_id")
    return visits.join(screen, "pie_id", "left_anti")


def icu_stays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Intensive-care unit stays with a known end, written once:
    ``pie_id, arrive_datetime, depart_datetime``."""
    stays = episodes.unit_stays(read_table(spark, tables_dir, "unit_transfers"))
    icu = stays.filter(F.col("location").isin(defs.ICU_UNITS) & F.col("depart_datetime").isNotNull())
    return materialize(icu.select("pie_id", "arrive_datetime", "depart_datetime"), "icu_stays")


def icu_infusion_exposure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-infusion exposure to anticoagulants, vasopressors and propofol
    while in intensive care.

    The infusion rows of :func:`infusion_exposure` are kept only when charted
    within an intensive-care stay (ends included), then segmented and
    summarised the same way; segment and summary tables are written.
    """
    kept = interval_join(_exposure_infusions(spark, tables_dir), icu_stays(spark, tables_dir), ["pie_id"],
                         "med_datetime", "arrive_datetime", "depart_datetime", how="left_semi")
    segments = write_table(episodes.infusion_segments(kept), "icu_infusion_exposure", "segments")
    return write_table(measures.infusion_summary(segments), "icu_infusion_exposure", "summary")


def icu_lab_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Time-weighted lab summaries of samples taken during intensive-care stays."""
    icu = icu_stays(spark, tables_dir)
    labs = studies.lab_series(spark, tables_dir)
    kept = interval_join(labs, icu, ["pie_id"], "lab_datetime", "arrive_datetime", "depart_datetime",
                         how="left_semi")
    rows = materialize(measures.lab_runtime(kept), "icu_lab_runtime")
    return measures.lab_summary(rows)


def cohort_outcome_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Heart failure against no heart failure on demographics and length of stay."""
    flags = cohort_flags(spark, tables_dir).select(
        "pie_id", F.when(F.col("heart_failure"), "hf").otherwise("no_hf").alias("_hf"))
    visits = read_table(spark, tables_dir, "visits").join(flags, "pie_id", "left").fillna("no_hf", ["_hf"])
    table = studies.visit_analysis_table(visits, "_hf")
    return S.compare_groups(table, studies.NUMERIC_VARIABLES, studies.CATEGORICAL_VARIABLES)


def _transfused(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encounters that were given red cells."""
    blood = read_table(spark, tables_dir, "blood_products")
    return blood.filter(F.col("blood_prod").contains("RBC")).select("pie_id").distinct()


def transfusion_outcome_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encounters with a red-cell transfusion against the others on demographics
    and length of stay, with named tests for age, weight and length of stay."""
    given = _transfused(spark, tables_dir)
    visits = (read_table(spark, tables_dir, "visits").join(given.withColumn("_given", F.lit("transfused")), "pie_id", "left")
              .fillna("not_transfused", ["_given"]))
    return S.compare_groups(studies.visit_analysis_table(visits, "_given"), studies.NUMERIC_VARIABLES, studies.CATEGORICAL_VARIABLES,
                            tests={"age": "welch_t", "weight_kg": "pooled_t", "los_days": "rank_sum"})


def transfusion_weighted_mortality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """In-hospital death with and without red cells after weighting both groups to
    alike patients, with the balance of every covariate before and after."""
    given = _transfused(spark, tables_dir).withColumn("_given", F.lit(True))
    visits = read_table(spark, tables_dir, "visits").join(given, "pie_id", "left").select(
        F.coalesce("_given", F.lit(False)).alias("transfused"), (F.col("disposition") == "Expired").alias("died"),
        "age", "weight_kg", "sex", "facility")
    rows = materialize(visits, "transfusion_weighted_mortality")
    return models.weighted_comparison(rows, "transfused", "died", ["age", "weight_kg"], ["sex", "facility"]).withColumnsRenamed(
        {"outcome_treated": "death_transfused", "outcome_others": "death_others"})


def heparin_time_to_target(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every heparin infusion, the hours to the first clotting time in the
    target range and the rate then. Writes segments, infusions and the result."""
    job = "heparin_time_to_target"
    rates = _exposure_infusions(spark, tables_dir).filter(F.col("med") == "heparin")
    segments = write_table(episodes.infusion_segments(rates), job, "segments")
    infusions = write_table(measures.infusion_summary(segments), job, "infusions")
    samples = studies.lab_series(spark, tables_dir, ["aptt"])
    return write_table(measures.time_to_target(infusions, segments, samples, *defs.HEPARIN_TARGET), job, "targets")


def ventilator_free_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days alive and off the ventilator in the 28 days after each person's first
    ventilation, over all of their encounters."""
    persons = read_table(spark, tables_dir, "visits").select("pie_id", "person_id").distinct()
    ventilated = materialize(studies.vent_episodes(spark, tables_dir).join(persons, "pie_id"), "ventilated")
    out = followup.event_free_days(ventilated, read_table(spark, tables_dir, "deaths"))
    return write_table(out.withColumnRenamed("covered", "vent_days"), "ventilator_free_days", "days")


def medication_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every drug of every encounter at home, in hospital and at discharge,
    written as one table."""
    tables = (read_table(spark, tables_dir, t) for t in ("home_medications", "scheduled_doses", "infusion_rates"))
    return write_table(cohort.reconcile_medications(*tables), "medication_reconciliation", "drugs")


def cohort_attrition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Select first inpatient encounters with an anticoagulant and report what each
    step leaves. Writes the table ``cohort`` and, beside it, the report ``steps``."""
    def t(name: str) -> DataFrame:
        return read_table(spark, tables_dir, name)

    drugs = codes.meds_in_classes(t("drug_classes"), ["anticoagulants"]).select(F.col("med_name").alias("med"))
    given = cohort.drugs_given(t("scheduled_doses"), t("infusion_rates")).join(drugs, "med", "left_semi").select("pie_id").distinct()
    marked = (t("visits").select("pie_id", "person_id", "visit_type", "admit_datetime", "discharge_datetime").distinct()
              .join(studies.pregnancy_screen(spark, tables_dir).distinct().withColumn("_pregnant", F.lit(True)), "pie_id", "left")
              .join(given.withColumn("_given", F.lit(True)), "pie_id", "left"))
    passed = materialize(cohort.steps_passed(marked, [
        F.lit(True), F.col("visit_type") == "Inpatient", F.col("discharge_datetime").isNotNull(), F.col("_pregnant").isNull(),
        F.col("_given")]), "cohort_attrition")
    by_time = F.struct(F.col("admit_datetime").isNull(), "admit_datetime", "pie_id")
    first = (passed.filter("passed = 5").groupBy("person_id").agg(F.min_by("pie_id", by_time).alias("pie_id"))
             .select("pie_id", F.lit(6).alias("_first")))
    passed = passed.join(first, "pie_id", "left").withColumn("passed", F.coalesce("_first", "passed"))
    names = ["all", "inpatient", "discharged", "not_pregnant", "anticoagulated", "first_encounter"]
    selected = passed.filter("passed = 6").select("pie_id", "person_id", "admit_datetime", "discharge_datetime")
    return write_tables("cohort_attrition", {"cohort": selected, "steps": cohort.attrition(passed, names)})["steps"]


def comorbidity_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Disease categories found in the same persons, against chance, for every
    pair; written as one table."""
    dictionary = read_table(spark, tables_dir, "code_dictionary").filter(~F.col("is_procedure"))
    persons = materialize(cohort.categories_of_persons(read_table(spark, tables_dir, "diagnoses"), dictionary,
                                                       read_table(spark, tables_dir, "visits")), "comorbidity_pairs")
    return write_table(cohort.category_pairs(persons), "comorbidity_pairs", "pairs")


def extract_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit every encounter extract before a study: repeated rows, unknown
    encounters, missing times and rows charted outside the stay."""
    visits = read_table(spark, tables_dir, "visits")
    rows = [audit.audit_events(read_table(spark, tables_dir, name), visits, time).select(F.lit(name).alias("table_name"), "*")
            for name, time in defs.EVENT_TIMES.items()]
    return write_table(reduce(DataFrame.unionByName, rows), "extract_audit", "tables")


def survival_subjects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every person followed from their first admission to death or the end of
    2018: ``group`` (``hf`` if that encounter is flagged with heart failure, else
    ``no_hf``), ``age``, ``sex``, ``died`` and ``day``."""
    visits = read_table(spark, tables_dir, "visits", ["person_id", "admit_datetime", "pie_id", "age", "sex"])
    persons = survival.follow_up(visits, read_table(spark, tables_dir, "deaths"), defs.FOLLOW_UP_END)
    failing = cohort_flags(spark, tables_dir).filter("heart_failure").select("pie_id", F.lit("hf").alias("group"))
    return persons.join(failing, "pie_id", "left").select(
        "person_id", F.coalesce("group", F.lit("no_hf")).alias("group"), "age", "sex", "died", "day")


def survival_curves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Survival after first admission with and without heart failure, with a
    log-rank test, written as one table."""
    subjects = materialize(survival_subjects(spark, tables_dir), "survival_subjects")
    return write_table(survival.survival_curves(subjects), "survival_curves", "curves")


def mortality_hazards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hazard ratios of death after first admission by age, heart failure and
    sex. Writes the terms and, beside them, the table ``fit`` of fit statistics."""
    subjects = survival_subjects(spark, tables_dir).withColumn("heart_failure", (F.col("group") == "hf").cast("int"))
    terms, fit = survival.proportional_hazards(subjects, ["age", "heart_failure"], ["sex"])
    return write_tables("mortality_hazards", {"terms": terms, "fit": fit})["terms"]


def apache_ii_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Severity score of every intensive-care encounter from its first day there,
    written as one table."""
    scores = severity.apache_ii(*(read_table(spark, tables_dir, t) for t in ("unit_transfers", "vital_signs", "lab_results", "visits")),
                                units=defs.ICU_UNITS)
    return write_table(scores, "apache_ii_scores", "scores")


def regression_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Odds ratios of in-hospital death by age, length of stay and sex. Writes the
    terms and, beside them, the table ``fit`` of fit statistics."""
    visits = read_table(spark, tables_dir, "visits").filter(F.col("disposition").isNotNull())
    data = visits.select((F.col("disposition") == "Expired").cast("double").alias("expired"), "age",
                         elapsed("admit_datetime", "discharge_datetime", "days").alias("los_days"), "sex")
    terms, fit = models.linear_model(data, "expired", ["age", "los_days"], ["sex"])
    return write_tables("regression_table", {"terms": terms, "fit": fit})["terms"]


def regression_families(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Length of stay (gaussian and gamma models) and the number of unit transfers
    (poisson) by age and sex, a row per family and term. Writes the terms and,
    beside them, the table ``fit`` of fit statistics per family."""
    moves = read_table(spark, tables_dir, "unit_transfers").distinct().groupBy("pie_id").agg(F.count("*").alias("moves"))
    stay = elapsed("admit_datetime", "discharge_datetime", "days")
    data = materialize(
        read_table(spark, tables_dir, "visits").select("pie_id", "age", "sex", stay.alias("los_days"))
        .filter("los_days > 0 AND age IS NOT NULL AND sex IS NOT NULL")
        .join(moves, "pie_id", "left").fillna(0, ["moves"]), "regression_rows")
    terms, fits = [], []
    for family, outcome in (("gaussian", "los_days"), ("gamma", "los_days"), ("poisson", "moves")):
        found, fit = models.linear_model(data, outcome, ["age"], ["sex"], family)
        terms.append(found.select(F.lit(family).alias("family"), "*"))
        fits.append(fit.select(F.lit(family).alias("family"), "*"))
    return write_tables("regression_families", {"terms": reduce(DataFrame.unionByName, terms),
                                                "fit": reduce(DataFrame.unionByName, fits)})["terms"]


def cohort_extract_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Heart-failure encounter ids in batches of 500 for the next extract."""
    ids = cohort_flags(spark, tables_dir).filter(F.col("heart_failure")).select("pie_id").distinct()
    return batching.batch_ids(ids, "pie_id", 500)


def anticoagulation_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per anticoagulation note (encounter and time): INR goal bounds and
    indication flags, written as one table."""
    raw = read_table(spark, tables_dir, "warfarin_notes")
    keys = ["pie_id", "warfarin_datetime"]
    goals = notes.inr_goals(raw).groupBy(*keys).agg(
        F.min("goal_low").alias("goal_low"), F.max("goal_high").alias("goal_high"))
    flags = notes.indication_flags(raw)
    names = [c for c in flags.columns if c not in keys]
    flags = flags.groupBy(*keys).agg(*[F.bool_or(c).alias(c) for c in names])
    return write_table(goals.join(flags, keys, "full"), "anticoagulation_profile", "profile")


def inr_time_in_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fraction of each encounter's INR series time spent inside its goal range.

    The goal range of an encounter is the widest one its anticoagulation notes
    document (lowest ``goal_low``, highest ``goal_high``); encounters without
    both bounds are left out. Each INR sample carries the time since the
    previous sample, and that time counts as in range when the sample lies in
    ``[goal_low, goal_high]``. Returns ``pie_id, goal_low, goal_high,
    total_dur, time_goal, perc_time`` (hours and a fraction).
    """
    goals = (notes.inr_goals(read_table(spark, tables_dir, "warfarin_notes"))
                  .groupBy("pie_id").agg(F.min("goal_low").alias("goal_low"),
                                         F.max("goal_high").alias("goal_high"))
                  .filter(F.col("goal_low").isNotNull() & F.col("goal_high").isNotNull()))
    inr = studies.lab_series(spark, tables_dir, ["inr"]).join(goals, "pie_id")
    rows = measures.lab_runtime(inr)
    in_range = [F.col("lab_result") >= F.col("goal_low"), F.col("lab_result") <= F.col("goal_high")]
    out = measures.time_in_range(rows, in_range, ["pie_id", "goal_low", "goal_high"], "lab_datetime")
    return out.select("pie_id", "goal_low", "goal_high", "total_dur", "time_goal", "perc_time")


def read_extract_all_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read every extract layout found in a folder of CSV files into typed,
    deduplicated, cleaned tables, write each as a table, and return one row
    per layout with the rows written."""
    out = new_output_dir(spark, "extracts")
    parts = []
    for name, df in extracts.read_extract_all(spark, data_dir).items():
        df.write.parquet(f"{out}/{name}")
        parts.append(spark.read.parquet(f"{out}/{name}").groupBy().agg(F.count(F.lit(1)).alias("rows"))
                     .select(F.lit(name).alias("layout"), "rows"))
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


SNAPSHOT_TABLES = ["visits", "diagnoses", "lab_results", "infusion_rates", "scheduled_doses", "unit_transfers",
                   "service_transfers", "vent_events", "warfarin_notes", "home_medications", "code_dictionary",
                   "drug_classes"]


def save_and_load_tables(spark: SparkSession, tables_dir: str, pattern: str = "visits|diagnoses|transfers",
                         target_dir: str | None = None) -> DataFrame:
    """Snapshot the tables whose names match ``pattern`` to a folder (each
    replacing an earlier snapshot of its name), load every snapshot back by
    name, and return ``table_name, rows`` per loaded table."""
    target = target_dir or new_output_dir(spark, "snapshots")
    tables = {n: spark.read.parquet(f"{tables_dir}/{n}.parquet") for n in SNAPSHOT_TABLES}
    snapshots.save_tables(tables, target, pattern)
    loaded = snapshots.load_tables(spark, target)
    parts = [df.groupBy().agg(F.count(F.lit(1)).alias("rows")).select(F.lit(n).alias("table_name"), "rows")
             for n, df in sorted(loaded.items())]
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result
