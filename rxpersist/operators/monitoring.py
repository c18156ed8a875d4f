"""Load monitoring and descriptive tables over dispensings.

All of these are aggregations with map-side partial steps; a dominant key
(the mail-order pharmacy holds about a tenth of all fills) is combined inside
each task before the shuffle.  Distinct person counts are exact in the
reporting tables and sketch-based (HyperLogLog) in the monthly count that
must stay cheap at any scale.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rxpersist.functions.dates import month_start, utc_date
from rxpersist.functions.labels import clean_drug
from rxpersist.operators.cohort import STUDY_END, STUDY_START
from rxpersist.operators.fills import VALID_DRUGS

QUALITY_CHECKS = [
    "exact_repeat", "corrected_id", "bad_drug", "null_num_pack", "nonpositive_num_pack",
    "null_units_pack", "null_ddd_pack", "null_pharmacy", "unknown_pharmacy", "after_closing",
    "unknown_person", "before_study", "after_study", "late_30d",
]


def quality_report(raw: DataFrame, patients: DataFrame, pharmacies: DataFrame,
                   study_start=STUDY_START, study_end=STUDY_END, late_days: int = 30) -> DataFrame:
    """Number of raw rows failing each data check; one row per check.

    Identical rows are first collapsed with their multiplicity, so every
    later join and check runs once per distinct row and is weighted by the
    copy count.
    """
    distinct = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("copies"))
    per_id = (distinct.groupBy("dispensing_id")
              .agg(F.count(F.lit(1)).alias("versions"), F.sum("copies").alias("id_rows"))
              .where(F.col("versions") > 1)
              .agg(F.sum("id_rows").alias("corrected_id")))
    pharm = pharmacies.select(F.col("pharmacy_id").alias("_ph"), "closed_on", F.lit(True).alias("_known_ph"))
    persons = patients.select(F.col("person_id").alias("_pp"), F.lit(True).alias("_known_person"))
    joined = (distinct
              .join(pharm, F.col("pharmacy_id") == F.col("_ph"), "left")
              .join(persons, F.col("person_id") == F.col("_pp"), "left"))
    c = F.col("copies")

    def count_if(cond):
        return F.sum(F.when(cond, c).otherwise(0))

    drug = clean_drug(F.col("drug"))
    lag = F.datediff(utc_date(F.col("recorded_at")), F.col("disp_date"))
    sums = joined.agg(
        F.sum(c - 1).alias("exact_repeat"),
        count_if(drug.isNull() | ~drug.isin(*VALID_DRUGS)).alias("bad_drug"),
        count_if(F.col("num_pack").isNull()).alias("null_num_pack"),
        count_if(F.col("num_pack") < 1).alias("nonpositive_num_pack"),
        count_if(F.col("units_pack").isNull()).alias("null_units_pack"),
        count_if(F.col("ddd_pack").isNull()).alias("null_ddd_pack"),
        count_if(F.col("pharmacy_id").isNull()).alias("null_pharmacy"),
        count_if(F.col("pharmacy_id").isNotNull() & F.col("_known_ph").isNull()).alias("unknown_pharmacy"),
        count_if(F.col("disp_date") > F.col("closed_on")).alias("after_closing"),
        count_if(F.col("_known_person").isNull()).alias("unknown_person"),
        count_if(F.col("disp_date") < F.lit(study_start)).alias("before_study"),
        count_if(F.col("disp_date") > F.lit(study_end)).alias("after_study"),
        count_if(lag > late_days).alias("late_30d"),
    )
    wide = sums.crossJoin(per_id)
    values = [F.coalesce(F.col(k), F.lit(0)).cast("long").alias(k) for k in QUALITY_CHECKS]
    return wide.select(*values).unpivot([], QUALITY_CHECKS, "check", "failing_rows")


def fill_rate_estimates(fills: DataFrame, demographics: DataFrame) -> DataFrame:
    """Mean current fills per registered person by drug, sex and age group."""
    per_person = fills.groupBy("person_id", "drug").agg(F.count(F.lit(1)).alias("n_fills"))
    return (per_person.join(demographics, "person_id", "inner")
            .groupBy("drug", "sex", "age_group")
            .agg(F.count(F.lit(1)).cast("long").alias("persons"),
                 F.avg("n_fills").alias("mean_fills")))


def ddd_consumption(fills: DataFrame, patients: DataFrame) -> DataFrame:
    """DDDs, tablets and distinct persons per drug, year and region."""
    regions = patients.select("person_id", "region_code")
    return (fills.join(regions, "person_id", "left")
            .groupBy("drug", F.year("disp_date").alias("year"), "region_code")
            .agg(F.sum(F.col("ddd_pack").cast("long") * F.col("num_pack")).alias("total_ddd"),
                 F.sum(F.col("units_pack").cast("long") * F.col("num_pack")).alias("total_tab"),
                 F.countDistinct("person_id").cast("long").alias("persons")))


def pharmacy_volume(fills: DataFrame, pharmacies: DataFrame) -> DataFrame:
    """Monthly fills, persons and tablets per pharmacy with its share of the month."""
    monthly = (fills.where(F.col("pharmacy_id").isNotNull())
               .groupBy("pharmacy_id", month_start(F.col("disp_date")).alias("month"))
               .agg(F.count(F.lit(1)).cast("long").alias("fills"),
                    F.countDistinct("person_id").cast("long").alias("persons"),
                    F.sum(F.col("units_pack").cast("long") * F.col("num_pack")).alias("tablets")))
    kinds = pharmacies.select("pharmacy_id", "kind")
    share = F.col("fills") / F.sum("fills").over(Window.partitionBy("month"))
    return (monthly.join(kinds, "pharmacy_id", "left")
            .select("pharmacy_id", "month", "kind", "fills", "persons", "tablets", share.alias("share")))


LAG_BUCKETS = ["negative", "0", "1-14", "15-29", "30-365", ">365"]


def late_arrivals(raw: DataFrame) -> DataFrame:
    """Reporting delay (arrival date minus fill date) by arrival month and bucket."""
    rows = raw.dropDuplicates()
    arrival = utc_date(F.col("recorded_at"))
    lag = F.datediff(arrival, F.col("disp_date"))
    bucket = (F.when(lag < 0, "negative").when(lag == 0, "0").when(lag <= 14, "1-14")
              .when(lag <= 29, "15-29").when(lag <= 365, "30-365").otherwise(">365"))
    return (rows.select(month_start(arrival).alias("arrival_month"), bucket.alias("bucket"),
                        lag.alias("lag_days"))
            .where(F.col("lag_days").isNotNull())
            .groupBy("arrival_month", "bucket")
            .agg(F.count(F.lit(1)).cast("long").alias("rows"),
                 F.max("lag_days").cast("int").alias("max_lag_days")))


def approx_distinct_persons_monthly(fills: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct persons per drug and fill month.

    An HLL sketch per group (mergeable, so partial aggregation happens before
    the shuffle).  With ``lg_config_k = 14`` the relative error is under 1%,
    and small groups are counted from the sketch's exact list of coupons.
    """
    sketch = F.hll_sketch_agg(F.col("person_id"), lg_config_k)
    return (fills.groupBy("drug", month_start(F.col("disp_date")).alias("month"))
            .agg(F.hll_sketch_estimate(sketch).cast("long").alias("persons")))
