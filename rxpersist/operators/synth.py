"""Synthetic persons and dispensings at any scale.

The generator mirrors the study's simulation: persons with a fair draw of
sex and age group; per person and drug Poisson(rate) + 1 fills, the rate
built from a base per drug and adjustments for sex and age; each fill with a
uniform date in the study period and uniform pack details.  Every draw is a
hash of the seed, the draw's name and the row's key, so the same keys and
seed give the same rows on any cluster and any partitioning.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxpersist.functions import draws
from rxpersist.operators.cohort import STUDY_END, STUDY_START
from rxpersist.operators.episodes import dealt_by

# Expected fills per person: base rate per drug plus sex and age adjustments.
BASE_RATE = {"A": 8, "B": 4}
SEX_ADJUSTMENT = {"Male": -1, "Female": 1}
AGE_ADJUSTMENT = {"45-64": 1, "65+": 2}

# Pack details drawn uniformly for each fill.
NUM_PACKS = [1, 2, 3]
UNITS_PER_PACK = [168, 60, 100]
DDD_PER_PACK = [42, 15, 50, 84]

SEXES = ["Male", "Female"]
AGE_GROUPS = ["45-64", "65+"]


def person_ids(keys: DataFrame, key: str) -> DataFrame:
    """'P' and the integer key zero-padded to at least four digits."""
    return keys.select(F.format_string("P%04d", F.col(key)).alias("person_id"))


def synth_persons(ids: DataFrame, seed: int = 123) -> DataFrame:
    """Persons with independent fair draws of sex and age group."""
    pid = F.col("person_id")
    return ids.select(
        "person_id",
        draws.choice(SEXES, draws.uniform(seed, "sex", pid)).alias("sex"),
        draws.choice(AGE_GROUPS, draws.uniform(seed, "age_group", pid)).alias("age_group"),
    )


def _lookup(mapping: dict, key: Column) -> Column:
    m = F.create_map(*[x for k, v in mapping.items() for x in (F.lit(k), F.lit(v))])
    return F.element_at(m, key)


def rate_lookup(persons: DataFrame) -> DataFrame:
    """Expected fill rate per person and drug; NULL when a demographic is missing."""
    drugs = F.explode(F.array(*[F.lit(d) for d in BASE_RATE]))
    per_drug = persons.select("person_id", "sex", "age_group", drugs.alias("drug"))
    rate = (_lookup(BASE_RATE, F.col("drug")) + _lookup(SEX_ADJUSTMENT, F.col("sex"))
            + _lookup(AGE_ADJUSTMENT, F.col("age_group")))
    return per_drug.withColumn("rate", rate.cast("double"))


def possible_rates() -> list[float]:
    """Every rate the lookup can give: base plus one sex and one age adjustment."""
    return sorted({float(b + s + a) for b in BASE_RATE.values() for s in SEX_ADJUSTMENT.values()
                   for a in AGE_ADJUSTMENT.values()})


def synth_fill_counts(persons: DataFrame, seed: int = 123) -> DataFrame:
    """Fills per person and drug: 1 + Poisson(rate)."""
    rates = rate_lookup(persons)
    u = draws.uniform(seed, "n_fills", F.col("person_id"), F.col("drug"))
    return rates.withColumn("n_fills", (draws.poisson(F.col("rate"), u, possible_rates()) + 1).cast("int"))


def synth_dispensings(persons: DataFrame, seed: int = 123, start=STUDY_START, end=STUDY_END) -> DataFrame:
    """One row per drawn fill, with date and pack details, and demographics.

    ``explode(sequence(1, n_fills))`` makes the rows inside each task.  A
    person gives many rows, so persons are dealt out first: their own table is
    small and would be read by a few tasks.
    """
    counts = synth_fill_counts(dealt_by(persons, "person_id"), seed)
    # explode of a NULL sequence gives no rows, so persons without a rate get no fills.
    fills = counts.select("person_id", "drug", "sex", "age_group",
                          F.explode(F.sequence(F.lit(1), F.col("n_fills"))).alias("fill_no"))
    days = (end - start).days + 1 if isinstance(start, dt.date) else None
    key = (F.col("person_id"), F.col("drug"), F.col("fill_no"))
    offset = F.floor(draws.uniform(seed, "disp_date", *key) * days).cast("int")
    return fills.select(
        "person_id",
        F.date_add(F.lit(start), offset).alias("disp_date"),
        "drug",
        draws.choice(NUM_PACKS, draws.uniform(seed, "num_pack", *key)).alias("num_pack"),
        draws.choice(UNITS_PER_PACK, draws.uniform(seed, "units_pack", *key)).alias("units_pack"),
        draws.choice(DDD_PER_PACK, draws.uniform(seed, "ddd_pack", *key)).alias("ddd_pack"),
        "sex", "age_group",
    )
