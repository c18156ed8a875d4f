"""How many registered patients use each drug, year by year."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxpersist.functions.labels import clean_age_group, clean_sex
from rxpersist.operators.cohort import FIRST_YEAR, LAST_YEAR
from rxpersist.operators.fills import VALID_DRUGS

GROUP = ["sex", "age_group"]


def yearly_use(fills: DataFrame, patients: DataFrame, first: int = FIRST_YEAR, last: int = LAST_YEAR) -> DataFrame:
    """Prevalence and incidence per 1,000 by year, drug, sex and age group.

    A year's population is everyone registered by its last day, with or without fills.  Persons are
    reduced to the year they were registered, the year of their first fill and the years with
    fills, and counted by those; only that small table is spread over the years.
    """
    years = F.sequence(F.lit(first), F.lit(last))
    people = patients.where("registered_on IS NOT NULL").select(
        "person_id", F.greatest(F.year("registered_on"), F.lit(first)).alias("since"),
        clean_sex(F.col("sex")).alias("sex"), clean_age_group(F.col("age_group")).alias("age_group"))
    bit = lambda year: F.pow(F.lit(2), year - first).cast("bigint")
    year = F.year("disp_date")
    taken = fills.groupBy("person_id", "drug").agg(
        F.min(year).alias("start"), F.bit_or(F.when(year.between(first, last), bit(year))).alias("years"))
    users = people.join(taken, "person_id").groupBy("since", *GROUP, "drug", "start", "years").agg(F.count("*").alias("n"))
    drugs = F.explode(F.array(*[F.lit(d) for d in VALID_DRUGS])).alias("drug")
    everyone = people.groupBy("since", *GROUP).agg(F.count("*").alias("n")).select("since", *GROUP, drugs, "n")
    rows = everyone.withColumn("start", F.lit(None).cast("int")).withColumn("years", F.lit(None).cast("bigint")).withColumn(
        "counts", F.lit(True)).unionByName(users.withColumn("counts", F.lit(False)))
    rows = rows.select("*", F.explode(years).alias("year")).where("since <= year")
    used = F.coalesce(F.col("years").bitwiseAND(bit(F.col("year"))) != 0, F.lit(False))
    total = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0))
    table = rows.groupBy("year", "drug", *GROUP).agg(
        total(F.col("counts")).alias("population"), total(used).alias("users"),
        (total(F.col("counts")) - total(F.col("start") < F.col("year"))).alias("at_risk"),
        total(F.col("start") == F.col("year")).alias("new_users"))
    return table.withColumn("prevalence", 1000.0 * F.col("users") / F.col("population")).withColumn(
        "incidence", F.try_divide(1000.0 * F.col("new_users"), F.col("at_risk")))
