"""Code dictionaries (ICD codes with their CCS categories) and drug classes.

Dictionaries are small fixed reference tables passed in as DataFrames; the
operators here look codes up, search descriptions and expand study
definitions into codes.
"""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


#: ASCII names without special characters, which as patterns match only themselves.
PLAIN_NAME = r"^[ -~&&[^\\.\[\](){}*+?^$|]]*$"

DICTIONARY_COLUMNS = ["icd_code", "icd_description", "ccs_code", "ccs_description"]


def dictionary_for(code_dictionary: DataFrame, icd_version: int = 9,
                   procedure: bool = False) -> DataFrame:
    """One of the four dictionaries (ICD-9 or -10, diagnoses or procedures)
    out of a combined table with ``icd_version`` and ``is_procedure`` columns."""
    return (code_dictionary
            .filter((F.col("icd_version") == icd_version) & (F.col("is_procedure") == procedure))
            .select(*DICTIONARY_COLUMNS))


def _codes_frame(codes: DataFrame | Sequence[str], code_col: str) -> DataFrame | list[str]:
    if isinstance(codes, DataFrame):
        return codes.select(F.col(code_col).alias("_code")).distinct()
    return [c for c in codes if c is not None]


def describe_codes(dictionary: DataFrame, codes: DataFrame | Sequence[str],
                   code_col: str = "code") -> DataFrame:
    """Code and description of every dictionary code equal to a given code.

    Codes match exactly; unknown and NULL codes vanish and a code given many
    times appears once. ``codes`` is a list or a DataFrame column.
    """
    given = _codes_frame(codes, code_col)
    if isinstance(given, list):
        found = dictionary.filter(F.col("icd_code").isin(given))
    else:
        found = dictionary.join(given, dictionary["icd_code"] == given["_code"], "left_semi")
    return found.select("icd_code", "icd_description")


def describe_codes_legacy(dictionary: DataFrame, codes: DataFrame | Sequence[str],
                          code_col: str = "code") -> DataFrame:
    """:func:`describe_codes` for ICD-9 with the older column names
    ``icd9_code`` and ``icd9_description``."""
    return describe_codes(dictionary, codes, code_col).withColumnsRenamed(
        {"icd_code": "icd9_code", "icd_description": "icd9_description"})


def search_codes(dictionary: DataFrame, pattern: str) -> DataFrame:
    """Dictionary rows whose ICD description matches a regular expression, ignoring case."""
    return dictionary.filter(F.col("icd_description").rlike("(?iu)" + pattern))


def search_categories(dictionary: DataFrame, pattern: str) -> DataFrame:
    """Dictionary rows whose CCS description matches a regular expression,
    ignoring case; one row per ICD code, not per category."""
    return dictionary.filter(F.col("ccs_description").rlike("(?iu)" + pattern))


def meds_in_classes(drug_classes: DataFrame, classes: Sequence[str]) -> DataFrame:
    """Drugs of the given classes; class names match exactly, case included."""
    return drug_classes.filter(F.col("med_class").isin(list(classes))).select("med_class", "med_name")


def _fold(name: Column) -> Column:
    """Lower-case A to Z only, as patterns that ignore case compare letters."""
    return F.translate(name, ascii_uppercase, ascii_lowercase)


def _substrings(text: Column) -> Column:
    """Every substring of a short text, the empty one included."""
    starts = F.sequence(F.lit(0), F.length(text))
    return F.array_distinct(F.flatten(F.transform(starts, lambda i: F.transform(
        F.sequence(F.lit(0), F.length(text) - i), lambda n: F.substring(text, i + 1, n)))))


def classes_of_meds(drug_classes: DataFrame, names: DataFrame | Sequence[str],
                    name_col: str = "med") -> DataFrame:
    """Drug-class rows whose drug name contains a match of any given name.

    Names are read as regular expressions and case is ignored; a row appears
    once however many names match it. Names without special characters are
    looked up among the substrings of the class table's drug names; only real
    patterns are compared with each of them.
    """
    if not isinstance(names, DataFrame):
        pats = [n for n in names if n is not None]
        if not pats:
            return drug_classes.limit(0).select("med_class", "med_name")
        return (drug_classes.filter(F.col("med_name").rlike("(?i)(" + "|".join(pats) + ")"))
                .select("med_class", "med_name").distinct())
    given = names.select(F.col(name_col).alias("_name")).filter(F.col("_name").isNotNull()).distinct()
    is_plain = F.col("_name").rlike(PLAIN_NAME)
    parts = drug_classes.select("med_class", "med_name", F.explode(_substrings(_fold(F.col("med_name")))).alias("_name"))
    plain = parts.join(given.filter(is_plain).select(_fold(F.col("_name")).alias("_name")), "_name", "left_semi")
    patterns = drug_classes.join(given.filter(~is_plain), F.expr("med_name rlike concat('(?i)', _name)"), "left_semi")
    return plain.unionByName(patterns, allowMissingColumns=True).select("med_class", "med_name").distinct()


def expand_codes(dictionary: DataFrame, definition: DataFrame, single_tag: str = "ICD",
                 code_out: str = "icd_code") -> DataFrame:
    """Expand a study definition ``(disease_state, type, code)`` into codes.

    A ``CCS`` row gives every dictionary code of that category; a single-code
    row (type ``single_tag``) gives its code if the dictionary has it. Returns
    ``disease_state`` and the code, duplicates kept.
    """
    ccs = (definition.filter(F.col("type") == "CCS")
           .join(dictionary, definition["code"] == dictionary["ccs_code"], "inner")
           .select("disease_state", F.col("icd_code").alias(code_out)))
    single = (definition.filter(F.col("type") == single_tag)
              .join(dictionary.select("icd_code"), definition["code"] == dictionary["icd_code"], "left_semi")
              .select("disease_state", F.col("code").alias(code_out)))
    return ccs.unionByName(single)


def expand_codes_legacy(dictionary: DataFrame, definition: DataFrame) -> DataFrame:
    """:func:`expand_codes` with the older ``ICD9`` tag and output ``icd9_code``."""
    return expand_codes(dictionary, definition, single_tag="ICD9", code_out="icd9_code")
