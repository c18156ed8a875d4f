"""Jobs over a data folder: one function of ``(spark, data_dir)`` per query.

``data_dir`` holds the study tables as ``<name>.parquet``.  Each job reads
what it needs with declared schemas, runs the library's operators and returns
a DataFrame; nothing is collected to the driver.  Defaults are the study's:
grace 90 days for the batch steps, 2 tablets a day, starts from 2020-01-01,
study end 2024-12-31.

Jobs that produce tables for later use (fills, cohorts, curves, risk
tables, tests, quarantines, registries) write them under ``out_dir``; when it
is not given, a fresh folder under the session's shared checkpoint folder
(``spark.checkpoint.dir``) is used.  Such a job returns the table it wrote.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxpersist.operators import cohort as co
from rxpersist.operators import episodes as ep
from rxpersist.operators import fills as fl
from rxpersist.operators import ingest as ig
from rxpersist.operators import logrank as lr
from rxpersist.operators import monitoring as mo
from rxpersist.operators import registry as rg
from rxpersist.operators import survival as sv
from rxpersist.operators import synth as sy
from rxpersist.plans import analyses as an
from rxpersist.plans import loads as ld
from rxpersist.plans import settings as st
from rxpersist.session import scratch_path
from rxpersist.sources import store
from rxpersist.sources.tables import read_table

CURVE_OUT = ["strata", *sv.CURVE_COLUMNS]


# -- inputs ---------------------------------------------------------------

def _root(spark: SparkSession, name: str, out_dir: str | None) -> str:
    """Where a job writes its tables: ``out_dir``, else a fresh shared folder."""
    return out_dir.rstrip("/") if out_dir else scratch_path(spark, name)


def current_fills(spark: SparkSession, data_dir: str) -> DataFrame:
    return fl.current_fills(read_table(spark, data_dir, "dispensings"))


def demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    return fl.clean_demographics(read_table(spark, data_dir, "patients"))


def _daily(spark, data_dir) -> DataFrame:
    return ep.daily_totals(current_fills(spark, data_dir))


def _supplied(spark, data_dir, grace_days=90) -> DataFrame:
    return ep.supply_end(ep.by_person(_daily(spark, data_dir)), grace_days)


def _episodes(spark, data_dir, grace_days=90) -> DataFrame:
    daily = ep.by_person(_daily(spark, data_dir).select("person_id", "drug", "disp_date", "total_tab"))
    return ep.build_episodes(daily, grace_days)


def _with_demographics(spark, data_dir, df: DataFrame) -> DataFrame:
    return df.join(demographics(spark, data_dir), on="person_id", how="left")


def _cohort(spark, data_dir, grace_days=90, window_from=co.STUDY_START, window_to=None) -> DataFrame:
    return an.cohort_by_grace(current_fills(spark, data_dir), demographics(spark, data_dir),
                              grace_days, window_from, window_to)


def _events(spark, data_dir, group_by="none", grace_days=90) -> DataFrame:
    """The event table, stored first: it is small, and curves and tests read it several times."""
    cohort = co.add_strata(_cohort(spark, data_dir, grace_days), group_by)
    return store.publish(sv.event_table(cohort, ["strata"]), scratch_path(spark, "events"))


def _curve(spark, data_dir, group_by="none") -> DataFrame:
    return sv.km_confidence(_events(spark, data_dir, group_by), ["strata"])


# -- cleaning -------------------------------------------------------------

def dispensing_dedup(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Current fills: latest version per dispensing_id, invalid fills quarantined.

    The load is upserted by ``dispensing_id`` into the stored versions table
    at ``out_dir``: partition ``status=current`` holds the fills and
    ``status=quarantine`` the excluded versions with their reason.
    """
    root = _root(spark, "dispensings", out_dir)
    versions = ld.merge_dispensings(read_table(spark, data_dir, "dispensings"), root)
    return ld.stored_fills(versions)


def normalize_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per person with canonical sex and age group."""
    return demographics(spark, data_dir)


def attach_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current fills with the person's clean demographics."""
    return fl.attach_demographics(current_fills(spark, data_dir), demographics(spark, data_dir))


def orphan_dispensings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current fills of persons missing from the registry."""
    return fl.orphan_fills(current_fills(spark, data_dir), read_table(spark, data_dir, "patients"))


# -- episode chain --------------------------------------------------------

def daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Same-day fills merged per person and drug."""
    return _daily(spark, data_dir).select("person_id", "drug", "disp_date", "total_ddd", "total_tab")


def supply_end(spark: SparkSession, data_dir: str, grace_days: int = 90) -> DataFrame:
    """Days of supply and supply end (grace 90) per daily total."""
    return _supplied(spark, data_dir, grace_days).select(
        "person_id", "drug", "disp_date", "total_tab", "days_supply", "end_date")


def overlap_flag(spark: SparkSession, data_dir: str, grace_days: int = 90) -> DataFrame:
    """Whether each daily fill starts before the previous fill's end."""
    return ep.overlap_flag(_supplied(spark, data_dir, grace_days)).select(
        "person_id", "drug", "disp_date", "end_date", "overlap")


def episode_ids(spark: SparkSession, data_dir: str, grace_days: int = 90) -> DataFrame:
    """Episode number of each daily fill."""
    return ep.episode_ids(ep.overlap_flag(_supplied(spark, data_dir, grace_days))).select(
        "person_id", "drug", "disp_date", "end_date", "epi_id")


EPISODE_OUT = ["person_id", "drug", "epi_id", "start_date", "end_date", "sex", "age_group"]


def episodes(spark: SparkSession, data_dir: str, grace_days: int = 90) -> DataFrame:
    """Treatment episodes (grace 90) with clean demographics."""
    return _with_demographics(spark, data_dir, _episodes(spark, data_dir, grace_days)).select(*EPISODE_OUT)


def index_from_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Episodes (grace 90) starting from 2020-01-01 up to study end."""
    eps = co.index_from_date(_episodes(spark, data_dir, 90))
    return _with_demographics(spark, data_dir, eps).select(*EPISODE_OUT)


def index_year_range(spark: SparkSession, data_dir: str, y1: int = 2020, y2: int = 2024) -> DataFrame:
    """Episodes (grace 30) starting between 1 January y1 and 1 January y2."""
    eps = co.index_year_range(_episodes(spark, data_dir, 30), y1, y2)
    return _with_demographics(spark, data_dir, eps).select(*EPISODE_OUT)


def first_episode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each person's first episode from 2020-01-01 (grace 90), ties kept."""
    first = co.first_episode(co.index_from_date(_episodes(spark, data_dir, 90)))
    return _with_demographics(spark, data_dir, first).select(*EPISODE_OUT)


def censor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Censoring date and discontinuation flag of each first episode."""
    return _cohort(spark, data_dir).select("person_id", "drug", "start_date", "end_date", "censor_date", "disc")


def followup_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Follow-up in calendar months, one decimal."""
    return _cohort(spark, data_dir).select("person_id", "drug", "start_date", "censor_date", "time_months")


def strata(spark: SparkSession, data_dir: str, group_by: str = "none") -> DataFrame:
    """Stratum label of each cohort row."""
    return co.add_strata(_cohort(spark, data_dir), group_by).select(
        "person_id", "drug", "strata", "time_months", "disc")


def cohort_by_grace(spark: SparkSession, data_dir: str, grace_days: int = 90,
                    out_dir: str | None = None) -> DataFrame:
    """The analysis cohort at grace 90 from 2020-01-01, written as a table."""
    root = _root(spark, "cohort", out_dir)
    return store.publish(_cohort(spark, data_dir, grace_days), f"{root}/cohort")


def episode_counts_by_grace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Episodes, cohort rows and censored rows per grace period."""
    return an.episode_counts_by_grace(current_fills(spark, data_dir))


# -- survival -------------------------------------------------------------

def event_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """At risk, events and censorings per drug and time."""
    return _events(spark, data_dir)


def _km(spark, data_dir, group_by):
    return sv.km_curve(_events(spark, data_dir, group_by), ["strata"]).select(
        "strata", "time", "n_risk", "n_event", "n_censor", "surv", "cumhaz")


def km_by_drug(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kaplan-Meier curve and cumulative hazard per drug."""
    return _km(spark, data_dir, "none")


def km_by_drug_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kaplan-Meier curve per drug and sex."""
    return _km(spark, data_dir, "sex")


def km_by_drug_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kaplan-Meier curve per drug and age group."""
    return _km(spark, data_dir, "age_group")


def km_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kaplan-Meier curve by drug with Greenwood error and 95% band."""
    return _curve(spark, data_dir)


def risk_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number at risk per drug every 6 months up to 60."""
    return sv.risk_table(_events(spark, data_dir), ["strata"])


def logrank_expected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed and expected discontinuations per drug."""
    return lr.logrank_expected(_events(spark, data_dir))


def logrank_two_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-rank chi-square, drug A against drug B."""
    return lr.logrank_two_sample(_events(spark, data_dir))


def logrank_k_sample(spark: SparkSession, data_dir: str, group_by: str = "sex") -> DataFrame:
    """One log-rank test over the drug x sex curves."""
    return lr.logrank_k_sample(_events(spark, data_dir, group_by))


def logrank_pvalue(spark: SparkSession, data_dir: str) -> DataFrame:
    """P-value and label of the drug A against drug B test."""
    return lr.with_pvalue(lr.logrank_two_sample(_events(spark, data_dir)))


def km_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Step function of the curves by drug, from the origin."""
    return sv.km_steps(_curve(spark, data_dir), ["strata"])


def km_censor_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Censoring marks on the curves by drug."""
    return sv.censor_marks(_km(spark, data_dir, "none"), ["strata"])


def stratum_summary(spark: SparkSession, data_dir: str, group_by: str = "none") -> DataFrame:
    """Size, events, censored and mean follow-up per stratum."""
    return sv.stratum_summary(co.add_strata(_cohort(spark, data_dir), group_by), ["strata"])


def median_persistence(spark: SparkSession, data_dir: str, group_by: str = "none") -> DataFrame:
    """Median months to discontinuation per stratum."""
    return sv.median_survival(sv.km_curve(_events(spark, data_dir, group_by), ["strata"]), ["strata"])


def persistence_at_horizons(spark: SparkSession, data_dir: str, group_by: str = "none",
                            horizons=(6.0, 12.0, 24.0, 36.0)) -> DataFrame:
    """Share still persistent at 6, 12, 24 and 36 months per stratum."""
    curve = sv.km_confidence(_events(spark, data_dir, group_by), ["strata"])
    return sv.at_horizons(curve, ["strata"], horizons)


def approx_followup_quantiles(spark: SparkSession, data_dir: str, group_by: str = "none") -> DataFrame:
    """Approximate quartiles of follow-up months per stratum."""
    return sv.approx_quartiles(co.add_strata(_cohort(spark, data_dir), group_by), ["strata"])


# -- analyses -------------------------------------------------------------

def _outputs(analysis: an.Analysis, root: str, names=("curves", "risk_tables", "tests"),
             shape=None, partition_by: list[str] | None = None) -> dict[str, DataFrame]:
    """Write an analysis's event table, then the requested outputs, and return them.

    The event table is stored first -- it is small (per setting, curve and
    distinct time) -- so curves, risk tables and tests read it instead of
    recomputing the cohort.  Outputs are bounded by settings x curves x
    times, so each output partition is written by one task: one file per
    setting rather than one per setting and task.  Tests (one row per
    analysis) are written as a single file.
    """
    stored = an.Analysis(store.publish(analysis.events, f"{root}/events"))
    shape = shape or (lambda df: df)
    build = {"curves": stored.curves, "risk_tables": stored.risk_tables, "tests": stored.tests}
    out = {}
    for name in names:
        df = shape(build[name]())
        if name == "tests" or not partition_by:
            out[name] = store.publish(df.repartition(1), f"{root}/{name}")
        else:
            out[name] = store.publish(df.repartition(*partition_by), f"{root}/{name}", partition_by)
    return out


def persistence_report(spark: SparkSession, data_dir: str, grace_days: int = 90,
                       out_dir: str | None = None) -> DataFrame:
    """Curves by drug, drug x sex and drug x age group at grace 90.

    One cohort is built and written; its three groupings are counted in one
    pass.  Curves, risk tables and log-rank tests are written per grouping.
    """
    grace_days = ep.validate_grace(grace_days)
    root = _root(spark, "persistence-report", out_dir)
    cohort = store.publish(_cohort(spark, data_dir, grace_days), f"{root}/cohort")
    analysis = an.Analysis(an.cohort_event_tables(cohort))
    out = _outputs(analysis, root, shape=an.grouping_names, partition_by=["grouping"])
    return out["curves"].select("grouping", *CURVE_OUT)


def persistence_by_grace(spark: SparkSession, data_dir: str, grace_days: int = 30,
                         out_dir: str | None = None) -> DataFrame:
    """Curves by drug for one grace period (default 30), written as a table."""
    grace_days = ep.validate_grace(grace_days)
    analysis = an.persistence_by_grace(current_fills(spark, data_dir), demographics(spark, data_dir), grace_days)
    out = _outputs(analysis, _root(spark, "persistence-by-grace", out_dir), names=("curves",))
    return out["curves"].select(*CURVE_OUT)


def persistence_by_pharmacy_kind(spark: SparkSession, data_dir: str, grace_days: int = 90,
                                 out_dir: str | None = None) -> DataFrame:
    """Curves by drug and kind of pharmacy of the first fill, to see whether mail-order supply changes persistence.

    A risk table per curve and one log-rank test across all curves are written too.
    """
    grace_days = ep.validate_grace(grace_days)
    cohort = co.with_first_pharmacy_kind(_cohort(spark, data_dir, grace_days), current_fills(spark, data_dir),
                                         read_table(spark, data_dir, "pharmacies"))
    strata = F.concat(F.lit("drug="), F.col("drug"), F.lit(", kind="), F.col("kind"))
    labelled = cohort.select(F.lit(0).cast("long").alias("scenario_id"), strata.alias("strata"), "time_months", "disc")
    analysis = an.Analysis(sv.event_table(labelled, an.CURVE_KEY))
    return _outputs(analysis, _root(spark, "persistence-by-kind", out_dir))["curves"].select(*CURVE_OUT)


def switching_after_discontinuation(spark: SparkSession, data_dir: str, grace_days: int = 90) -> DataFrame:
    """Per drug, the share of discontinued first episodes followed by a start of the other drug in the grace period."""
    grace_days = ep.validate_grace(grace_days)
    return co.switching(_cohort(spark, data_dir, grace_days), _episodes(spark, data_dir, grace_days), grace_days)


def persistence_explorer(spark: SparkSession, data_dir: str, grace_days: int = 30,
                         years=(2020, 2024), group_by: str = "none",
                         out_dir: str | None = None) -> DataFrame:
    """Curves for a grace period, start-year range and grouping; risk table and test written too."""
    grace_days = ep.validate_grace(grace_days)
    co.validate_years(*years)
    an.validate_grouping(group_by)
    analysis = an.persistence_explorer(current_fills(spark, data_dir), demographics(spark, data_dir),
                                       grace_days, years, group_by)
    out = _outputs(analysis, _root(spark, "persistence-explorer", out_dir))
    return out["curves"].select(*CURVE_OUT)


def run_sweep(spark: SparkSession, data_dir: str, out_dir: str | None = None,
              names=("curves", "risk_tables", "tests")) -> dict[str, DataFrame]:
    """The whole sensitivity sweep: every valid scenario in one plan.

    Invalid scenarios are quarantined with their reason.  Curves are written
    partitioned by ``scenario_id``; risk tables and tests per scenario.  A
    scenario with an empty cohort has a test with 0 degrees of freedom and no
    statistic.  Writes the outputs in ``names`` and returns them by name.
    """
    root = _root(spark, "persistence-sweep", out_dir)
    validated = _validated_scenarios(spark, data_dir, root)
    settings = st.scenario_settings(validated)
    analysis = an.run_settings(current_fills(spark, data_dir), demographics(spark, data_dir), settings)
    out = _outputs(analysis, root, [n for n in names if n != "tests"], partition_by=["scenario_id"])
    if "tests" in names:
        tests = an.Analysis(spark.read.parquet(f"{root}/events")).tests()
        tests = settings.select("scenario_id").join(tests, "scenario_id", "left").fillna(0, ["df"])
        out["tests"] = store.publish(tests.repartition(1), f"{root}/tests")
    return out


def persistence_sweep(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Curves for every valid scenario in one job."""
    return run_sweep(spark, data_dir, out_dir)["curves"].select("scenario_id", *CURVE_OUT)


def sweep_tests(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Log-rank test and p-value for every valid scenario."""
    tests = run_sweep(spark, data_dir, out_dir, ("tests",))["tests"]
    return tests.select("scenario_id", "chisq", "df", "p_value", "p_label")


def sweep_risk_tables(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Risk tables for every valid scenario."""
    return run_sweep(spark, data_dir, out_dir, ("risk_tables",))["risk_tables"].select("scenario_id", "strata", "time", "n_risk")


def _validated_scenarios(spark: SparkSession, data_dir: str, root: str) -> DataFrame:
    validated = store.publish(st.validate_scenarios(read_table(spark, data_dir, "scenarios")),
                              f"{root}/scenarios")
    store.write_table(validated.where(~F.col("valid")), f"{root}/scenario_quarantine")
    return validated


def scenario_validation(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every scenario with its validity and first failing check; invalid ones quarantined."""
    return _validated_scenarios(spark, data_dir, _root(spark, "scenario-validation", out_dir))


def grace_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median and 12-month persistence by drug for each grace period."""
    validated = st.validate_scenarios(read_table(spark, data_dir, "scenarios"))
    graces = (validated.where(F.col("valid") & (F.col("group_by") == "none")
                              & (F.col("year_from") == co.FIRST_YEAR) & (F.col("year_to") == co.LAST_YEAR))
              .select("grace_days").distinct())
    settings = graces.select(
        F.col("grace_days").cast("long").alias("scenario_id"), "grace_days",
        F.lit(co.STUDY_START).alias("window_from"),
        F.lit(dt.date(co.LAST_YEAR, 1, 1)).alias("window_to"),
        F.lit("none").alias("group_by"))
    events = an.run_settings(current_fills(spark, data_dir), demographics(spark, data_dir), settings).events
    analysis = an.Analysis(store.publish(events, scratch_path(spark, "grace-sensitivity")))
    curve = analysis.curves()
    key = an.CURVE_KEY
    med = sv.median_survival(curve, key)
    at12 = sv.at_horizons(curve, key, [12.0]).select(*key, F.col("surv").alias("surv_12"))
    sizes = analysis.events.groupBy(*key).agg(F.sum(F.col("n_event") + F.col("n_censor")).cast("long").alias("n"))
    return (sizes.join(med, key).join(at12, key)
            .select(F.col("scenario_id").cast("int").alias("grace_days"), "strata", "n",
                    "median_months", "surv_12"))


# -- previews -------------------------------------------------------------

def ordered_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fills in person, drug and date order with a per-person sequence number."""
    rows = fl.person_sequence(attach_demographics(spark, data_dir))
    return rows.select(
        "person_id", "seq", "dispensing_id", "drug", "disp_date", "num_pack", "units_pack", "ddd_pack",
        "sex", "age_group")


def fill_preview(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The first ten current fills in person, drug, date order."""
    order = ["person_id", "drug", "disp_date", "dispensing_id"]
    first = current_fills(spark, data_dir).orderBy(*order).limit(n)
    return fl.attach_demographics(first, demographics(spark, data_dir)).orderBy(*order).limit(n).select(
        "person_id", "dispensing_id", "drug", "disp_date", "num_pack", "units_pack", "ddd_pack",
        "sex", "age_group")


def cohort_preview(spark: SparkSession, data_dir: str, n: int = 6) -> DataFrame:
    """The first six cohort rows by start date, person and drug."""
    return _cohort(spark, data_dir).orderBy("start_date", "person_id", "drug").limit(n).select(
        "person_id", "drug", "start_date", "end_date", "censor_date", "disc", "time_months")


# -- monitoring -----------------------------------------------------------

def dispensing_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows failing each data check in the raw dispensings."""
    return mo.quality_report(read_table(spark, data_dir, "dispensings"),
                             read_table(spark, data_dir, "patients"),
                             read_table(spark, data_dir, "pharmacies"))


def fill_rate_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed mean fills per person by drug, sex and age group."""
    return mo.fill_rate_estimates(current_fills(spark, data_dir), demographics(spark, data_dir))


def ddd_consumption(spark: SparkSession, data_dir: str) -> DataFrame:
    """DDDs and tablets per drug, year and region."""
    return mo.ddd_consumption(current_fills(spark, data_dir), read_table(spark, data_dir, "patients"))


def pharmacy_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly volume per pharmacy with its share of the month's fills."""
    return mo.pharmacy_volume(current_fills(spark, data_dir), read_table(spark, data_dir, "pharmacies"))


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reporting delay distribution per arrival month."""
    return mo.late_arrivals(read_table(spark, data_dir, "dispensings"))


def approx_distinct_patients_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct persons per drug and month."""
    return mo.approx_distinct_persons_monthly(current_fills(spark, data_dir))


# -- ingest ---------------------------------------------------------------

def ingest_extract_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed fills parsed from raw extract lines; malformed lines quarantined with a reason."""
    root = _root(spark, "extract-load", out_dir)
    return ld.load_extract_lines(read_table(spark, data_dir, "extract_lines"), root)


def extract_file_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-file load counts of the extract lines."""
    return ig.extract_file_summary(read_table(spark, data_dir, "extract_lines"))


# -- registry -------------------------------------------------------------

def patient_registry_merge(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Registry after applying the whole change feed, merged into the stored registry."""
    root = _root(spark, "registry", out_dir)
    return ld.merge_registry(read_table(spark, data_dir, "patients"),
                             read_table(spark, data_dir, "patient_updates"), root)


SNAPSHOT_AS_OF = dt.datetime(2025, 4, 1, tzinfo=dt.timezone.utc)


def patient_snapshot_as_of(spark: SparkSession, data_dir: str, as_of=SNAPSHOT_AS_OF) -> DataFrame:
    """Registry as of an instant (default 2025-04-01 00:00 UTC)."""
    return rg.apply_changes(read_table(spark, data_dir, "patients"),
                            read_table(spark, data_dir, "patient_updates"), as_of=as_of)


# -- synthetic data -------------------------------------------------------

def _synth_ids(spark, data_dir):
    return sy.person_ids(read_table(spark, data_dir, "customer"), "c_custkey")


def synth_persons(spark: SparkSession, data_dir: str, seed: int = 123) -> DataFrame:
    """One synthetic person per customer."""
    return sy.synth_persons(_synth_ids(spark, data_dir), seed)


def rate_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected fill rate per registered person and drug."""
    return sy.rate_lookup(demographics(spark, data_dir)).select("person_id", "drug", "rate")


def synth_fill_counts(spark: SparkSession, data_dir: str, seed: int = 123) -> DataFrame:
    """Drawn fill counts per synthetic person and drug."""
    persons = sy.synth_persons(_synth_ids(spark, data_dir), seed)
    return sy.synth_fill_counts(persons, seed).select("person_id", "drug", "rate", "n_fills")


def synth_dispensings(spark: SparkSession, data_dir: str, seed: int = 123) -> DataFrame:
    """Synthetic dispensings for the synthetic persons."""
    return sy.synth_dispensings(sy.synth_persons(_synth_ids(spark, data_dir), seed), seed)


def synth_study_data(spark: SparkSession, data_dir: str, seed: int = 123, out_dir: str | None = None) -> DataFrame:
    """Persons and their dispensings in one job; both tables written, dispensings returned.

    The persons table is written first and the dispensings are generated from
    the stored persons, so the draws run once per person.
    """
    root = _root(spark, "synthetic-study", out_dir)
    persons = store.publish(sy.synth_persons(_synth_ids(spark, data_dir), seed), f"{root}/persons")
    return store.publish(sy.synth_dispensings(persons, seed), f"{root}/dispensings")
