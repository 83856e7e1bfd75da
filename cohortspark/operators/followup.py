"""What happened next: the first event after, or the last one before, each row.

Rows without such an event stay, with NULLs. Repeated input rows change nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortspark.functions.time import DAY_MICROS
from cohortspark.operators.cohort import drugs_given
from cohortspark.operators.episodes import covered_time
from cohortspark.operators.measures import clean_labs
from cohortspark.operators.series import Series, interval_join, scan

#: Span of time that one task scans at once, in a series of rows and events.
_SCAN_MICROS = 30 * DAY_MICROS


def _span(start: str, end: str, micros: float) -> Column:
    return (F.unix_micros(F.col(end)) - F.unix_micros(F.col(start))) / F.lit(float(micros))


def first_event_after(rows: DataFrame, events: DataFrame, key: str, time_col: str, event_time: str,
                      event: str, out: str) -> DataFrame:
    """Add ``out``: the ``event`` value of the first event of the row's key at or
    after the row's time.

    Rows and events are scanned together from the latest time back, so a key
    with many of them spreads over tasks. NULL keys and times find nothing.
    """
    known = events.filter(F.col(key).isNotNull() & F.col(event_time).isNotNull())
    marks = known.select(key, F.col(event).alias("_event"), F.lit(0).alias("_is_row"),
                         (-F.unix_micros(event_time)).alias("_back"))
    both = rows.withColumns({"_is_row": F.lit(1), "_back": -F.unix_micros(time_col)}).unionByName(
        marks, allowMissingColumns=True)
    series = Series([key], ["_back", "_is_row"], F.floor(F.col("_back") / F.lit(_SCAN_MICROS)))
    return (scan(both, series, ffill={out: "_event"}).filter(F.col("_is_row") == 1)
            .select(*rows.columns, out))


def readmissions(visits: DataFrame, within_days: float = 30) -> DataFrame:
    """The next inpatient admission of the same person after every inpatient
    discharge alive, and whether it came within ``within_days``.

    Only admissions of other visits at or after the discharge count, whatever
    became of them; an overlapping visit is no readmission.
    """
    inpatient = visits.filter(F.col("visit_type") == "Inpatient")
    discharges = inpatient.filter(
        F.col("discharge_datetime").isNotNull() & ~F.col("disposition").eqNullSafe("Expired")
    ).select("pie_id", "person_id", "discharge_datetime").distinct()
    # one row per person and time of admission; it knows the next such time, for a
    # visit that is the only one admitted as it is discharged
    admissions = (inpatient.filter(F.col("admit_datetime").isNotNull()).groupBy("person_id", "admit_datetime")
                  .agg(F.min("pie_id").alias("_from"), F.max("pie_id").alias("_to")))
    by_time = Series.by_time(["person_id"], "admit_datetime", [], _SCAN_MICROS)
    admissions = scan(admissions, by_time, next={"_after": "admit_datetime"}).withColumn(
        "_admission", F.struct("_from", "_to", "admit_datetime", "_after"))
    found = first_event_after(discharges, admissions, "person_id", "discharge_datetime", "admit_datetime",
                              "_admission", "_next")
    own = (F.col("_next._from") == F.col("pie_id")) & (F.col("_next._to") == F.col("pie_id"))
    days = _span("discharge_datetime", "next_admit_datetime", DAY_MICROS)
    return (found.withColumn("next_admit_datetime",
                             F.when(own, F.col("_next._after")).otherwise(F.col("_next.admit_datetime")))
            .withColumn("days_to_readmit", days)
            .select("pie_id", "person_id", "discharge_datetime", "next_admit_datetime", "days_to_readmit",
                    F.coalesce(F.col("days_to_readmit") <= within_days, F.lit(False)).alias("readmitted")))


def transfusion_hemoglobin(blood: DataFrame, labs: DataFrame, hours: float = 24) -> DataFrame:
    """The last hemoglobin before and the first after every red-cell unit, each
    at most ``hours`` away; of samples at one time the lowest result counts."""
    unit = ["event_id", "pie_id", "blood_datetime", "blood_prod"]
    reach = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(hours * 3600.0))
    units = (blood.filter(F.col("blood_prod").contains("RBC"))
             .groupBy("event_id").agg(F.min(F.struct(*unit[1:])).alias("_u")).select("event_id", "_u.*"))
    samples = clean_labs(labs.filter(F.lower("lab") == "hgb").select("pie_id", "lab_datetime", "lab", "lab_result"))
    samples = samples.filter(F.col("lab_result").isNotNull()).select("pie_id", "lab_datetime", "lab_result")
    near = interval_join(
        samples, units.withColumns({"_lo": F.col("blood_datetime") - reach, "_hi": F.col("blood_datetime") + reach}),
        ["pie_id"], "lab_datetime", "_lo", "_hi").select(*unit, "lab_datetime", "lab_result")
    earlier = F.col("lab_datetime") <= F.col("blood_datetime")
    before = F.max(F.when(earlier, F.struct("lab_datetime", (-F.col("lab_result")).alias("_low"))))
    after = F.min(F.when(~earlier, F.struct("lab_datetime", "lab_result")))
    return (units.unionByName(near, allowMissingColumns=True).groupBy(*unit)
            .agg(before.alias("_before"), after.alias("_after"))
            .select(*unit, (-F.col("_before._low")).alias("hgb_before"), F.col("_after.lab_result").alias("hgb_after")))


def first_drug_after_surgery(surgeries: DataFrame, doses: DataFrame, rates: DataFrame, drugs: DataFrame) -> DataFrame:
    """Time from the end of every operation to the first of ``drugs`` (column
    ``med_name``) given afterwards, as a dose or a running infusion."""
    operations = surgeries.filter((F.col("primary_proc") == "1") & F.col("surg_stop_datetime").isNotNull()).distinct()
    given = (drugs_given(doses, rates).join(drugs.select(F.col("med_name").alias("med")), "med", "left_semi")
             .select("pie_id", "med_datetime").distinct())
    found = first_event_after(operations, given, "pie_id", "surg_stop_datetime", "med_datetime", "med_datetime",
                              "first_datetime")
    return found.select("pie_id", "surgery", "surg_start_datetime", "surg_stop_datetime", "first_datetime",
                        _span("surg_stop_datetime", "first_datetime", 3.6e9).alias("hours"))


def event_free_days(episodes: DataFrame, deaths: DataFrame, days: int = 28, key: str = "person_id",
                    start: str = "start_datetime", stop: str = "stop_datetime") -> DataFrame:
    """Days alive and outside every episode in the ``days`` after a person's first.

    Overlapping episodes count once; one without an end lasts as long as the
    window. Who dies in the window has no free days. Returns ``key,
    first_start, covered, died, free_days``, a row per person with an episode.
    """
    known = episodes.filter(F.col(start).isNotNull()).select(key, start, stop)
    first = known.groupBy(key).agg(F.min(start).alias("first_start"))
    end = F.col("first_start") + F.make_dt_interval(F.lit(days))
    inside = (known.join(first, key).withColumn(stop, F.least(F.coalesce(stop, end), end))
              .filter(F.col(stop) > F.col(start)))
    death = deaths.groupBy(key).agg(F.min("death_datetime").alias("_death"))
    out = (first.join(covered_time(inside, [key], start, stop), key, "left").join(death, key, "left")
           .withColumns({"covered": F.coalesce("covered", F.lit(0.0)), "died": F.coalesce(F.col("_death") <= end, F.lit(False))}))
    return out.select(key, "first_start", "covered", "died",
                      F.when(F.col("died"), 0.0).otherwise(F.lit(float(days)) - F.col("covered")).alias("free_days"))
