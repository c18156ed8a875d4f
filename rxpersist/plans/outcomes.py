"""Jobs on what happens during and after first treatment, each a function of ``(spark, data_dir)``.

Episodes are built once per job and stored; the cohort is taken from the same episodes.  Defaults are the
study's: grace 90 days, starts from 2020-01-01, study end 2024-12-31.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxpersist.operators import cohort as co
from rxpersist.operators import episodes as ep
from rxpersist.operators import hazards, outcomes, resampling, supply, usage
from rxpersist.plans import analyses as an
from rxpersist.plans import jobs
from rxpersist.plans.settings import small_side
from rxpersist.session import scratch_path
from rxpersist.sources import store
from rxpersist.sources.tables import read_table


def _daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return an.prepared_daily(jobs.current_fills(spark, data_dir))


def _first(episodes: DataFrame) -> DataFrame:
    """The cohort without demographics: first episodes with ``disc`` and ``time_months``."""
    return co.add_followup(co.censor(co.first_episode(co.index_from_date(episodes))))


def _first_and_all(spark: SparkSession, data_dir: str, grace_days: int) -> tuple[DataFrame, DataFrame]:
    """First episodes and all episodes, both from one stored table.

    Stored episodes are small, so they are dealt by person into as many partitions as the fills had.
    """
    built = ep.build_episodes(_daily(spark, data_dir), grace_days)
    stored = store.publish(built, scratch_path(spark, "episodes"))
    episodes = stored.repartition(ep.partitions_for(built), "person_id")
    return _first(episodes), episodes


def discontinuation_hazard_ratios(spark: SparkSession, data_dir: str, grace_days: int = 90) -> DataFrame:
    """Drug B against A, adjusted for sex and age group: hazard ratios of discontinuation from one model."""
    cohort = an.cohort_by_grace(jobs.current_fills(spark, data_dir), jobs.demographics(spark, data_dir), grace_days)
    terms = {f"{column}={value}": F.col(column) == value
             for column, value in (("drug", "B"), ("sex", "Male"), ("age_group", "65+"))}
    return hazards.hazard_ratios(cohort, terms)


def treatment_states_by_month(spark: SparkSession, data_dir: str, grace_days: int = 90) -> DataFrame:
    """For each month after the first start: persons on the first drug, the other, both or neither."""
    return outcomes.states_by_month(*_first_and_all(spark, data_dir, grace_days))


def treatment_restarts(spark: SparkSession, data_dir: str, grace_days: int = 90) -> DataFrame:
    """How many patients return to a drug they discontinued, by time since then."""
    return outcomes.restarts(*_first_and_all(spark, data_dir, grace_days))


def treatment_end_reasons(spark: SparkSession, data_dir: str, grace_days: int = 90) -> DataFrame:
    """Cumulative incidence of stopping, switching and dying during first treatment, per drug."""
    first, episodes = _first_and_all(spark, data_dir, grace_days)
    ended = outcomes.end_reasons(first, episodes, read_table(spark, data_dir, "patient_exits"), grace_days)
    return outcomes.cumulative_incidence(ended, ["drug"])


def first_year_adherence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per patient and drug, the share of days covered by supply in the first year after the start."""
    daily = _daily(spark, data_dir)
    return supply.adherence(_first(ep.build_episodes(daily, 90)), daily)


def carryover_episodes(spark: SparkSession, data_dir: str, grace_days: int = 90) -> DataFrame:
    """Episodes when earlier tablets are used up first, at the dose valid on each fill date."""
    doses = small_side(supply.dose_history(read_table(spark, data_dir, "drug_doses")))
    return supply.carryover_episodes(supply.daily_doses(_daily(spark, data_dir), doses), grace_days)


def median_persistence_limits(spark: SparkSession, data_dir: str, grace_days: int = 90, resamples: int = 1000,
                              seed: int = 123) -> DataFrame:
    """Bootstrap limits for each drug's median persistence and for the difference between the drugs."""
    first = _first(ep.build_episodes(_daily(spark, data_dir), grace_days))
    return resampling.median_limits(first, resamples=resamples, seed=seed)


def yearly_drug_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prevalence and incidence of use per year, drug, sex and age group among registered patients."""
    return usage.yearly_use(jobs.current_fills(spark, data_dir), read_table(spark, data_dir, "patients"))
