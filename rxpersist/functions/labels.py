"""Canonical demographic labels and stratum labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Canonical values of the demographic columns.
SEX_VALUES = ("Male", "Female")
AGE_GROUP_VALUES = ("45-64", "65+")

# Groupings a persistence fit can be stratified by, besides drug.
GROUPINGS = ("none", "sex", "age_group")
# Names of the three fits of the batch report, by grouping.
GROUPING_NAMES = {"none": "drug", "sex": "drug_sex", "age_group": "drug_age"}


def clean_sex(c: Column) -> Column:
    """'male' / 'female' in any case with surrounding spaces; anything else NULL."""
    folded = F.lower(F.trim(c))
    return F.when(folded == "male", F.lit("Male")).when(folded == "female", F.lit("Female"))


def clean_age_group(c: Column) -> Column:
    """'45-64' / '65+' once all white space is removed; anything else NULL."""
    squeezed = F.regexp_replace(c, r"\s+", "")
    return F.when(squeezed.isin(*AGE_GROUP_VALUES), squeezed)


def clean_drug(c: Column) -> Column:
    """Drug code trimmed of white space (spaces, tabs) and upper-cased."""
    return F.upper(F.regexp_replace(c, r"^\s+|\s+$", ""))


def normalize_grouping(c: Column) -> Column:
    """A grouping name as given in settings: trimmed and lower-cased."""
    return F.lower(F.trim(c))


def strata_label(group_by: str | Column, drug: Column, sex: Column, age_group: Column) -> Column:
    """'drug=A' or 'drug=A, sex=Male' / 'drug=A, age_group=65+'.

    ``group_by`` is a grouping name or a column holding one per row.  A NULL
    value of the grouping column gives a NULL label, so the row is left out of
    that fit.
    """
    base = F.concat(F.lit("drug="), drug)
    by_sex = F.concat(base, F.lit(", sex="), sex)
    by_age = F.concat(base, F.lit(", age_group="), age_group)
    if isinstance(group_by, str):
        if group_by not in GROUPINGS:
            raise ValueError(f"group_by must be one of {GROUPINGS}, got {group_by!r}")
        return {"none": base, "sex": by_sex, "age_group": by_age}[group_by]
    return (F.when(group_by == "none", base)
            .when(group_by == "sex", by_sex)
            .when(group_by == "age_group", by_age))
