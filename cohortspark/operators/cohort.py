"""Cohort selection: flag tables from diagnoses and medication lists, study
list completion, drug selection from a definition, interval filters and the
pregnancy screen."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortspark.functions.numeric import blank_to_null
from cohortspark.functions.time import DAY_MICROS
from cohortspark.operators.series import interval_join

#: Diagnosis types that are not final and are left out of flags.
UNCONFIRMED_TYPES = ("Admitting", "Working")

#: Types of medication list rows: taken at home, and ordered at discharge.
HOME_TYPE, DISCHARGE_TYPE = "Recorded / Home Meds", "Prescription / Discharge Order"

#: CCS categories that indicate pregnancy (177-188 and 190-196).
PREGNANCY_CCS = [*range(177, 189), *range(190, 197)]


def flag_name(label: str) -> str:
    """Column name for a definition label: spaces become underscores."""
    return label.replace(" ", "_")


def final_diagnoses(diagnoses: DataFrame) -> DataFrame:
    """Diagnoses whose type is known and neither admitting nor working."""
    return diagnoses.filter(F.col("diag_type").isNotNull()
                            & ~F.col("diag_type").isin(*UNCONFIRMED_TYPES))


def complete_cohort(flags: DataFrame, study_ids: DataFrame, key: str = "pie_id") -> DataFrame:
    """Add study encounters missing from a flag table as all-false rows.

    Flagged encounters outside the study list stay; no flag is NULL.
    """
    ids = study_ids.select(key).distinct()
    flag_cols = [c for c in flags.columns if c != key]
    return flags.join(ids, key, "full").fillna(False, subset=flag_cols)


def diagnosis_flags(diagnoses: DataFrame, expanded: DataFrame, study_ids: DataFrame | None = None,
                    states: Sequence[str] | None = None, code_col: str = "icd_code") -> DataFrame:
    """One row per encounter, one boolean per disease state.

    ``expanded`` is the output of :func:`~cohortspark.operators.codes.expand_codes`.
    Only final diagnoses count; a state is true when a diagnosis code equals
    one of its codes. Every state that resolves to a code gets a column, in
    the order of ``states`` when given. With ``study_ids``, unflagged study
    encounters are added as all-false rows.
    """
    resolved = [r[0] for r in expanded.select("disease_state").distinct().collect()]
    order = [s for s in states if s in resolved] if states else sorted(resolved)
    matched = final_diagnoses(diagnoses).join(
        expanded.select("disease_state", F.col(code_col).alias("diag_code")), "diag_code", "inner")
    flags = matched.groupBy("pie_id").agg(
        *[F.bool_or(F.col("disease_state") == s).alias(flag_name(s)) for s in order])
    return complete_cohort(flags, study_ids) if study_ids is not None else flags


def outpatient_med_flags(home_meds: DataFrame, drug_classes: DataFrame, definition: DataFrame,
                         study_ids: DataFrame | None = None, home: bool = True) -> DataFrame:
    """One row per encounter flagging requested drug classes and drugs.

    Keeps rows typed exactly ``Recorded / Home Meds`` (or ``Prescription /
    Discharge Order`` when not ``home``). A drug takes the label of each
    requested class it belongs to, else its own name if requested as a drug;
    a drug requested both ways counts only under its class. ``definition`` has
    ``name`` and ``type`` (``class`` or ``med``); every name gets a column.
    """
    med_type = HOME_TYPE if home else DISCHARGE_TYPE
    names = [(r["name"], r["type"]) for r in definition.select("name", "type").collect()]
    order = list(dict.fromkeys(n for n, _ in names))
    classes = [n for n, t in names if t == "class"]
    members = drug_classes.filter(F.col("med_class").isin(classes)).select(
        "med_name", F.col("med_class").alias("_label"))
    single = definition.filter(F.col("type") == "med").select(
        F.col("name").alias("med_name"), F.col("name").alias("_label"))
    single = single.join(members.select("med_name"), "med_name", "left_anti")
    labels = members.unionByName(single)
    kept = (home_meds.filter(F.col("med_type") == med_type)
                     .select("pie_id", F.lower("med").alias("med_name")))
    tagged = kept.join(labels, "med_name", "left")
    flags = tagged.groupBy("pie_id").agg(
        *[F.coalesce(F.bool_or(F.col("_label") == n), F.lit(False)).alias(flag_name(n)) for n in order])
    return complete_cohort(flags, study_ids) if study_ids is not None else flags


def drugs_of_group(definition: DataFrame, drug_classes: DataFrame, group: str) -> DataFrame:
    """Drug names named in a drug definition's ``group`` rows,
    directly (type ``med``) or through a class (type ``class``)."""
    rows = definition.filter(F.col("group") == group)
    by_class = (rows.filter(F.col("type") == "class")
                    .join(drug_classes, F.col("name") == F.col("med_class"), "inner")
                    .select(F.col("med_name").alias("_drug")))
    direct = rows.filter(F.col("type") == "med").select(F.col("name").alias("_drug"))
    return by_class.unionByName(direct).distinct()


def select_scheduled_meds(doses: DataFrame, drug_classes: DataFrame, definition: DataFrame) -> DataFrame:
    """Scheduled doses of the drugs in the definition's ``sched`` rows.

    Drug names are lower-cased and must then equal a defined name exactly, case included; other
    columns are unchanged and repeated rows kept.
    """
    drugs = drugs_of_group(definition, drug_classes, "sched")
    x = doses.withColumn("med", F.lower("med"))
    return x.join(drugs, x["med"] == drugs["_drug"], "left_semi")


def select_infusions(rates: DataFrame, doses: DataFrame, drug_classes: DataFrame,
                     definition: DataFrame) -> DataFrame:
    """Infusion rows of the drugs in the definition's ``cont`` rows.

    Rows whose ``event_id`` is also a scheduled dose's are removed first (a
    bolus charted on both logs); NULL ids never match. Drug names are
    lower-cased and empty rate units become NULL.
    """
    dose_ids = doses.select("event_id").filter(F.col("event_id").isNotNull())
    x = rates.join(dose_ids, "event_id", "left_anti").select(*rates.columns)
    x = x.withColumns({"med": F.lower("med"), "med_rate_units": blank_to_null(F.col("med_rate_units"))})
    drugs = drugs_of_group(definition, drug_classes, "cont")
    return x.join(drugs, x["med"] == drugs["_drug"], "left_semi")


def within_intervals(events: DataFrame, intervals: DataFrame, prior_days: float = 0,
                     after_days: float = 0, time_col: str = "lab_datetime",
                     start_col: str = "start_datetime", stop_col: str = "stop_datetime",
                     keys: Sequence[str] = ("pie_id",)) -> DataFrame:
    """Events inside ``[start - prior_days, stop + after_days]`` of an interval
    of the same encounter, ends included, once per matching interval.

    Returns the event columns only; NULL times never match.
    """
    lo = F.col(start_col) - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0),
                                               F.lit(float(prior_days) * 86400.0))
    hi = F.col(stop_col) + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0),
                                              F.lit(float(after_days) * 86400.0))
    iv = intervals.select(*keys, lo.alias("_lo"), hi.alias("_hi"))
    joined = interval_join(events, iv, list(keys), time_col, "_lo", "_hi", "inner", DAY_MICROS)
    return joined.select(*events.columns)


def pregnancy_screen(labs: DataFrame, coded: Sequence[tuple[DataFrame, DataFrame]],
                     positive: str = "Positive") -> DataFrame:
    """Encounter ids with evidence of pregnancy, as a bag.

    For each ``(diagnoses, dictionary)`` code system, one row per encounter
    with a final diagnosis in a pregnancy CCS category; plus one row per lab
    row whose raw result equals ``positive`` exactly, whatever the lab.
    """
    parts = []
    for diagnoses, dictionary in coded:
        codes = dictionary.filter(F.col("ccs_code").try_cast("int").isin(PREGNANCY_CCS)).select(
            F.col("icd_code").alias("diag_code"))
        hits = final_diagnoses(diagnoses).join(codes, "diag_code", "left_semi")
        parts.append(hits.select("pie_id").distinct())
    parts.append(labs.filter(F.col("lab_result") == positive).select("pie_id"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def drugs_given(doses: DataFrame, rates: DataFrame) -> DataFrame:
    """``pie_id, med, med_datetime`` of every dose and every running infusion
    rate, drug names lower-cased."""
    given = doses.select("pie_id", "med", "med_datetime").unionByName(
        rates.filter(F.col("med_rate") > 0).select("pie_id", "med", "med_datetime"))
    return given.withColumn("med", F.lower("med"))


def reconcile_medications(home_meds: DataFrame, doses: DataFrame, rates: DataFrame) -> DataFrame:
    """What became of every drug of an encounter between home and discharge.

    One row per encounter and lower-cased drug: whether it was taken at ``home``,
    when it was first and last given in hospital, whether it was ordered at
    ``discharge``, and its ``status``: ``continued``, ``stopped``, ``new`` or
    ``hospital_only``. All sources are stacked and aggregated at once.
    """
    listed = home_meds.filter(F.col("med_type").isin(HOME_TYPE, DISCHARGE_TYPE)).select(
        "pie_id", F.lower("med").alias("med"), (F.col("med_type") == HOME_TYPE).alias("_home"))
    rows = listed.unionByName(drugs_given(doses, rates), allowMissingColumns=True)
    out = rows.groupBy("pie_id", "med").agg(
        F.coalesce(F.bool_or("_home"), F.lit(False)).alias("home"),
        F.min("med_datetime").alias("first_given"), F.max("med_datetime").alias("last_given"),
        F.coalesce(F.bool_or(~F.col("_home")), F.lit(False)).alias("discharge"))
    status = (F.when(F.col("home") & F.col("discharge"), "continued").when(F.col("home"), "stopped")
              .when(F.col("discharge"), "new").otherwise("hospital_only"))
    return out.withColumn("status", status)


def steps_passed(encounters: DataFrame, conditions: Sequence[Column], out: str = "passed") -> DataFrame:
    """Add how many conditions each encounter meets before the first that it
    fails; a NULL condition fails."""
    passed = F.lit(len(conditions))
    for before, condition in reversed(list(enumerate(conditions))):
        passed = F.when(condition, passed).otherwise(before)
    return encounters.withColumn(out, passed)


def attrition(encounters: DataFrame, names: Sequence[str], person: str = "person_id", passed: str = "passed") -> DataFrame:
    """Encounters and persons left after each selection step.

    Takes a row per encounter with the number of steps it passed. Returns
    ``step, name, encounters, removed, persons``, also for steps that leave nothing.
    """
    steps = range(1, len(names) + 1)
    of_person = encounters.groupBy(person).agg(*[F.count_if(F.col(passed) >= n).alias(f"_{n}") for n in steps])
    totals = of_person.agg(
        *[F.coalesce(F.sum(f"_{n}"), F.lit(0)).alias(f"_left{n}") for n in steps],
        *[F.count_if((F.col(f"_{n}") > 0) & F.col(person).isNotNull()).alias(f"_persons{n}") for n in steps])
    rows = [F.struct(F.lit(n).alias("step"), F.lit(name).alias("name"), F.col(f"_left{n}").alias("encounters"),
                     (F.col(f"_left{max(n - 1, 1)}") - F.col(f"_left{n}")).alias("removed"), F.col(f"_persons{n}").alias("persons"))
            for n, name in zip(steps, names)]
    return totals.select(F.inline(F.array(*rows)))


def categories_of_persons(diagnoses: DataFrame, dictionary: DataFrame, visits: DataFrame) -> DataFrame:
    """The sorted CCS categories of each person's final diagnoses, as ``categories``.
    ``dictionary`` holds the diagnosis codes of all versions, with ``icd_version``."""
    coded = dictionary.select(F.col("icd_code").alias("diag_code"), "icd_version", "ccs_code")
    found = final_diagnoses(diagnoses).join(coded, ["diag_code", "icd_version"]).select("pie_id", "ccs_code").distinct()
    return (found.join(visits.select("pie_id", "person_id").distinct(), "pie_id").groupBy("person_id")
            .agg(F.array_sort(F.collect_set("ccs_code")).alias("categories")))


def category_pairs(persons: DataFrame) -> DataFrame:
    """How many persons have both of two categories, and how much more often than chance.

    Takes :func:`categories_of_persons` rows, read three times. A person has at
    most as many categories as the dictionary, so the pairs of one are bounded;
    they are counted before they are shuffled. Returns ``ccs_a, ccs_b, persons,
    persons_a, persons_b, lift``.
    """
    held = persons.select("categories", F.posexplode("categories").alias("_at", "ccs_a"))
    later = F.slice("categories", F.col("_at") + 2, F.size("categories"))
    pairs = held.select("ccs_a", F.explode(later).alias("ccs_b")).groupBy("ccs_a", "ccs_b").agg(F.count(F.lit(1)).alias("persons"))
    alone = held.groupBy("ccs_a").agg(F.count(F.lit(1)).alias("persons_a"))
    lift = F.col("persons") * F.lit(float(persons.count())) / (F.col("persons_a") * F.col("persons_b"))
    return (pairs.join(alone, "ccs_a").join(alone.withColumnsRenamed({"ccs_a": "ccs_b", "persons_a": "persons_b"}), "ccs_b")
            .select("ccs_a", "ccs_b", "persons", "persons_a", "persons_b", lift.alias("lift")))
