"""What happens to patients during and after their first treatment.

All steps take a cohort (first episodes with ``disc``) and episodes of the same grace period.
Joins go by person, the partitioning that episodes already have; a person's episodes are
bounded by the calendar.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rxpersist.functions.dates import as_date, followup_months, whole_months
from rxpersist.operators import survival as sv
from rxpersist.operators.cohort import STUDY_END, switched_rows

COHORT_KEY = ["person_id", "drug", "start_date"]


def states_by_month(first: DataFrame, episodes: DataFrame, study_end=STUDY_END) -> DataFrame:
    """Per drug and month since the start: persons on the first drug only, the other only, both or neither.

    A person counts in month m if the start plus m months is not after study end, and is on a drug
    if that day lies in one of their episodes of it.  Every episode gives the range of months it
    covers, so rows are only made for months under treatment; the rest is counted by difference.
    """
    end = F.lit(as_date(study_end))
    last = whole_months(F.col("start_date"), end)
    persons = (first.groupBy("drug", last.alias("last")).agg(F.count("*").alias("n"))
               .select("drug", F.explode(F.sequence(F.lit(0), "last")).alias("month"), "n")
               .groupBy("drug", "month").agg(F.sum("n").alias("persons")))
    own = first.select(*COHORT_KEY)
    held = episodes.select("person_id", F.col("drug").alias("taken"), F.col("start_date").alias("from"),
                           F.least("end_date", end).alias("to"))
    met = own.join(held, "person_id").where("to >= start_date AND from <= to")
    from_month = F.when(F.col("from") <= F.col("start_date"), 0).otherwise(
        whole_months(F.col("start_date"), F.date_sub("from", 1)) + 1)
    months = met.select("person_id", "drug", (F.col("taken") == F.col("drug")).alias("same"), from_month.alias("a"),
                        whole_months(F.col("start_date"), F.col("to")).alias("b")).where("a <= b")
    on = (months.select("person_id", "drug", "same", F.explode(F.sequence("a", "b")).alias("month"))
          .groupBy("person_id", "drug", "month")
          .agg(F.bool_or("same").alias("first"), F.bool_or(~F.col("same")).alias("other")))
    states = on.groupBy("drug", "month").agg(
        F.count_if(F.col("first") & ~F.col("other")).alias("first_only"),
        F.count_if(~F.col("first") & F.col("other")).alias("other_only"),
        F.count_if(F.col("first") & F.col("other")).alias("both"))
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("first_only", "other_only", "both")]
    return persons.join(states, ["drug", "month"], "left").select("drug", "month", "persons", *counts).withColumn(
        "neither", F.expr("persons - first_only - other_only - both"))


def restarts(first: DataFrame, episodes: DataFrame, study_end=STUDY_END) -> DataFrame:
    """Share of patients back on the same drug by time since they discontinued it.

    The restart is the next episode of the drug after the one that ended.  Episodes can overlap, so
    it may come before that end and then counts at time 0.  Without one by study end
    the row is censored.
    """
    end = F.lit(as_date(study_end))
    history = Window.partitionBy("person_id", "drug").orderBy("start_date")
    nexts = episodes.select(*COHORT_KEY, F.lead("start_date").over(history).alias("next"))
    ended = first.where("disc = 1").select(*COHORT_KEY, "end_date").join(nexts, COHORT_KEY)
    back = F.coalesce(F.col("next") <= end, F.lit(False))
    until = F.greatest(F.when(back, F.col("next")).otherwise(end), "end_date")
    rows = ended.select("drug", followup_months(F.col("end_date"), until).alias("time_months"), back.cast("int").alias("disc"))
    return sv.km_curve(sv.event_table(rows, ["drug"]), ["drug"]).select(
        "drug", "time", "n_risk", F.col("n_event").alias("n_restart"), "n_censor", (1 - F.col("surv")).alias("restarted"))


REASONS = ("stopped", "switched", "died")


def first_exits(exits: DataFrame) -> DataFrame:
    """Each person's earliest exit from the registry, and whether it is a death."""
    death = F.coalesce(F.lower(F.regexp_replace("reason", r"^\s+|\s+$", "")) == "death", F.lit(False))
    by_day = exits.groupBy("person_id", "exit_date").agg(F.bool_or(death).alias("dead"))
    return by_day.groupBy("person_id").agg(F.min("exit_date").alias("exit_date"), F.min_by("dead", "exit_date").alias("dead"))


def end_reasons(first: DataFrame, episodes: DataFrame, exits: DataFrame, grace_days: int, study_end=STUDY_END) -> DataFrame:
    """How each first treatment ended: ``drug``, ``time_months`` and ``reason`` (NULL if censored).

    Follow-up ends with the episode, the exit or the study, whichever is first.  An episode that ends
    before the others is a switch if the person starts another drug in its grace period, else
    a stop.  Rows that start after the exit are left out.
    """
    end = F.lit(as_date(study_end))
    rows = first.join(first_exits(exits), "person_id", "left").where("exit_date IS NULL OR start_date <= exit_date")
    rows = rows.withColumn("until", F.least("exit_date", end)).withColumn("ended", F.col("end_date") < F.col("until"))
    switched = switched_rows(rows.where("ended"), episodes, grace_days)
    reason = F.when(F.col("ended"), F.when(F.col("switched"), "switched").otherwise("stopped")).when(
        F.col("dead") & (F.col("exit_date") <= end), "died")
    return rows.join(switched, ["person_id", "drug"], "left").select(
        "drug", followup_months(F.col("start_date"), F.least("end_date", "until")).alias("time_months"), reason.alias("reason"))


def cumulative_incidence(rows: DataFrame, by: list[str], reasons=REASONS) -> DataFrame:
    """Aalen-Johansen cumulative incidence of competing reasons, and the share still under treatment."""
    at = rows.groupBy(*by, F.col("time_months").cast("double").alias("time")).agg(
        *[F.count_if(F.coalesce(F.col("reason") == r, F.lit(False))).alias(f"n_{r}") for r in reasons],
        F.count_if(F.col("reason").isNull()).alias("n_censor"))
    events = sum((F.col(f"n_{r}") for r in reasons), F.lit(0))
    curve = sv.km_curve(sv.with_at_risk(at.withColumn("n_event", events), by), by)
    order = Window.partitionBy(*by).orderBy("time")
    before = curve.withColumn("before", F.lag("surv", 1, 1.0).over(order))
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cifs = [F.sum(F.col("before") * F.col(f"n_{r}") / F.col("n_risk")).over(so_far).alias(f"cif_{r}") for r in reasons]
    return before.select(*by, "time", "n_risk", *[f"n_{r}" for r in reasons], "n_censor", *cifs).withColumn(
        "on_treatment", 1 - sum((F.col(f"cif_{r}") for r in reasons), F.lit(0.0)))
