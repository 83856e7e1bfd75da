"""Structured values from free-text anticoagulation documentation."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A lone goal stands for a range: (goals from, goals to, low, high), ends included.
LONE_GOALS = [(1.5, 1.9, 1.5, 2.0), (2.0, 2.0, 1.5, 2.5), (2.1, 2.4, 2.0, 2.5), (2.5, 2.5, 2.0, 3.0),
              (2.6, 2.9, 2.5, 3.0), (3.0, 3.0, 2.5, 3.5), (3.5, 3.5, 3.0, 4.0)]
#: The other end of a goal that is given as a bound only.
LOWEST_GOAL, HIGHEST_GOAL = 1.5, 3.5

#: Indication flags: each is true when the text, case ignored, matches.
INDICATION_PATTERNS = {
    "afib": r"a.*(fib|flutter)",
    "dvt": r"d-v-t|vte|dvt(?! prophylaxis)",
    "pe": r"p-e|pe",
    "valve": r"valve|avr|mvr",
    "stroke": r"stroke|storke|cva|ica|mca",
    "vad": r"vad|hmii|hm ii|heartmate|heart mate|heartware|syncardia|total artificial heart|tah",
    "thrombus": r"throm|clot|emboli|occl",
    "hypercoag": r"malig|anti.?phos|lupus|apla|hypercoag|deficien|leiden|fvl|factor v",
    "prophylaxis": r"prophylax",
}

#: Exact phrases rewritten before matching, so they do not count as thrombus.
INDICATION_PHRASES = {"Deep vein thrombosis": "D-V-T", "Pulmonary embolism": "P-E"}


def _kept(notes: DataFrame, event: str) -> DataFrame:
    return notes.filter((F.lower("warfarin_event") == event)
                        & F.col("warfarin_result").isNotNull() & (F.col("warfarin_result") != ""))


_NUMBER = r"(?<![\d.])(\d*\.?\d+)(?![\d.])"
#: Two numbers are a range only with a dash, slash, "to" or space between them.
_RANGE = rf"(?i){_NUMBER}\s*(?:-+|/|to|\s)\s*{_NUMBER}"


def _goal_numbers(text: Column) -> Column:
    """The two numbers of a goal range, or a goal's only number, as INR values;
    none if a text has several numbers but no range. Remarks in brackets are
    left out.

    Values typed without their point are scaled (``25`` is 2.5, ``300`` is 3),
    and a 0 typed for the dash parts two digits (``203`` is 2 and 3).
    """
    plain = F.replace(F.regexp_replace(text, r"\([^)]*\)", " "), F.lit(".."), F.lit("."))
    parted = F.regexp_replace(plain, r"\b([1-9])0([1-9])\b", "$1 $2")
    alone = F.regexp_extract_all(parted, F.lit(_NUMBER), F.lit(1))
    found = (F.when(parted.rlike(_RANGE), F.array(F.regexp_extract(parted, _RANGE, 1), F.regexp_extract(parted, _RANGE, 2)))
             .when(F.size(alone) == 1, alone).otherwise(F.array().cast("array<string>")))
    numbers = F.transform(found, lambda n: n.cast("double"))
    return F.transform(numbers, lambda n: F.when(n >= 100, n / 100).when(n >= 10, n / 10).otherwise(n))


def _goal_range(numbers: Column, text: Column) -> Column:
    """Low and high from a text's numbers: the first two, or one and its bound
    word, or the range that a lone goal stands for."""
    def pair(low: Column, high: Column) -> Column:
        return F.struct(low.cast("double").alias("low"), high.cast("double").alias("high"))

    first = F.get(numbers, F.lit(0))
    goal = (F.when(F.size(numbers) >= 2, pair(first, F.get(numbers, F.lit(1))))
            .when(F.size(numbers) == 0, None)
            .when(text.rlike("(?i)>|above|greater|over"), pair(first, F.lit(HIGHEST_GOAL)))
            .when(text.rlike("(?i)<|below|less|under"), pair(F.lit(LOWEST_GOAL), first)))
    for start, end, low, high in LONE_GOALS:
        goal = goal.when(first.between(start, end), pair(F.lit(low), F.lit(high)))
    return goal


def inr_goals(notes: DataFrame) -> DataFrame:
    """Numeric ``goal_low`` and ``goal_high`` from the free-text INR ranges.

    Keeps ``inr range`` rows (event compared lower-cased) with a non-empty
    result. Both bounds are NULL when the text gives no range. Event and text
    columns are dropped.
    """
    text = F.col("warfarin_result")
    # the one-element array binds the numbers, so each text is parsed once
    goal = F.transform(F.array(_goal_numbers(text)), lambda numbers: _goal_range(numbers, text))[0]
    rest = [c for c in notes.columns if c not in ("warfarin_event", "warfarin_result")]
    return (_kept(notes, "inr range").select(*rest, goal.alias("_goal"))
            .select(*rest, F.col("_goal.low").alias("goal_low"), F.col("_goal.high").alias("goal_high")))


def indication_flags(notes: DataFrame, patterns: Mapping[str, str] = INDICATION_PATTERNS) -> DataFrame:
    """Tag free-text warfarin indications with overlapping flags plus ``other``.

    Keeps ``warfarin indication`` rows with a non-empty result. The exact
    phrases in :data:`INDICATION_PHRASES` are rewritten first; each flag is a
    case-insensitive search without word boundaries; ``other`` is true when no
    flag is. Event and text columns are dropped.
    """
    x = _kept(notes, "warfarin indication")
    t = F.col("warfarin_result")
    for phrase, repl in INDICATION_PHRASES.items():
        t = F.replace(t, F.lit(phrase), F.lit(repl))
    flags = {name: t.rlike("(?is)" + pat) for name, pat in patterns.items()}
    other = ~F.greatest(*flags.values()) if len(flags) > 1 else ~list(flags.values())[0]
    rest = [c for c in notes.columns if c not in ("warfarin_event", "warfarin_result")]
    return x.select(*rest, *[v.alias(k) for k, v in flags.items()], other.alias("other"))
