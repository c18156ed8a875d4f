"""Every job with reference SQL returns exactly what the SQL states.

The SQL runs in DuckDB over the same Parquet tables; rows are compared as
sets (order-insensitive), doubles to nine significant digits.  Both the
small scale folder and the odd tables (NULLs, repeated rows and keys) are
checked.
"""

from __future__ import annotations

import pytest

from helpers import assert_same_rows, duckdb_rows, spark_rows
from rxpersist.plans import jobs
from rxpersist.plans import reference_sql as ref

CASES = {
    "dispensing_dedup": (jobs.dispensing_dedup, ref.CURRENT_FILLS_SQL),
    "normalize_demographics": (jobs.normalize_demographics, ref.CLEAN_DEMOGRAPHICS_SQL),
    "attach_demographics": (jobs.attach_demographics, ref.FILLS_WITH_DEMOGRAPHICS_SQL),
    "orphan_dispensings": (jobs.orphan_dispensings, ref.ORPHAN_FILLS_SQL),
    "daily_totals": (jobs.daily_totals, ref.DAILY_TOTALS_SQL),
    "supply_end": (jobs.supply_end, ref.SUPPLY_END_SQL),
    "overlap_flag": (jobs.overlap_flag, ref.OVERLAP_FLAG_SQL),
    "episode_ids": (jobs.episode_ids, ref.EPISODE_IDS_SQL),
    "episodes": (jobs.episodes, ref.EPISODES_SQL),
    "index_from_date": (jobs.index_from_date, ref.EPISODES_FROM_STUDY_START_SQL),
    "index_year_range": (jobs.index_year_range, ref.EPISODES_IN_YEAR_RANGE_SQL),
    "first_episode": (jobs.first_episode, ref.FIRST_EPISODES_SQL),
    "censor": (jobs.censor, ref.CENSORING_SQL),
    "followup_months": (jobs.followup_months, ref.FOLLOWUP_MONTHS_SQL),
    "strata": (jobs.strata, ref.STRATA_SQL),
    "cohort_by_grace": (jobs.cohort_by_grace, ref.COHORT_SQL),
    "cohort_preview": (jobs.cohort_preview, ref.COHORT_PREVIEW_SQL),
    "fill_preview": (jobs.fill_preview, ref.FILL_PREVIEW_SQL),
    "ordered_history": (jobs.ordered_history, ref.ORDERED_HISTORY_SQL),
    "episode_counts_by_grace": (jobs.episode_counts_by_grace, ref.EPISODE_COUNTS_BY_GRACE_SQL),
    "event_table": (jobs.event_table, ref.EVENT_TABLE_SQL),
    "km_by_drug": (jobs.km_by_drug, ref.KM_BY_DRUG_SQL),
    "km_by_drug_sex": (jobs.km_by_drug_sex, ref.KM_BY_DRUG_SEX_SQL),
    "km_by_drug_age": (jobs.km_by_drug_age, ref.KM_BY_DRUG_AGE_SQL),
    "km_confidence": (jobs.km_confidence, ref.KM_CONFIDENCE_SQL),
    "risk_table": (jobs.risk_table, ref.RISK_TABLE_SQL),
    "logrank_expected": (jobs.logrank_expected, ref.LOGRANK_EXPECTED_SQL),
    "logrank_two_sample": (jobs.logrank_two_sample, ref.LOGRANK_TWO_SAMPLE_SQL),
    "logrank_k_sample": (jobs.logrank_k_sample, ref.LOGRANK_K_SAMPLE_SQL),
    "km_steps": (jobs.km_steps, ref.KM_STEPS_SQL),
    "km_censor_marks": (jobs.km_censor_marks, ref.KM_CENSOR_MARKS_SQL),
    "stratum_summary": (jobs.stratum_summary, ref.STRATUM_SUMMARY_SQL),
    "median_persistence": (jobs.median_persistence, ref.MEDIAN_PERSISTENCE_SQL),
    "persistence_at_horizons": (jobs.persistence_at_horizons, ref.PERSISTENCE_AT_HORIZONS_SQL),
    "persistence_report": (jobs.persistence_report, ref.PERSISTENCE_REPORT_SQL),
    "persistence_by_grace": (jobs.persistence_by_grace, ref.PERSISTENCE_BY_GRACE_SQL),
    "persistence_explorer": (jobs.persistence_explorer, ref.PERSISTENCE_EXPLORER_SQL),
    "persistence_sweep": (jobs.persistence_sweep, ref.SWEEP_CURVES_SQL),
    "sweep_risk_tables": (jobs.sweep_risk_tables, ref.SWEEP_RISK_TABLES_SQL),
    "grace_sensitivity": (jobs.grace_sensitivity, ref.GRACE_SENSITIVITY_SQL),
    "fill_rate_estimates": (jobs.fill_rate_estimates, ref.FILL_RATE_ESTIMATES_SQL),
    "ddd_consumption": (jobs.ddd_consumption, ref.DDD_CONSUMPTION_SQL),
    "pharmacy_volume": (jobs.pharmacy_volume, ref.PHARMACY_VOLUME_SQL),
    "late_arrivals": (jobs.late_arrivals, ref.LATE_ARRIVALS_SQL),
    "dispensing_quality_report": (jobs.dispensing_quality_report, ref.QUALITY_REPORT_SQL),
    "patient_registry_merge": (jobs.patient_registry_merge, ref.REGISTRY_MERGE_SQL),
    "patient_snapshot_as_of": (jobs.patient_snapshot_as_of, ref.REGISTRY_AS_OF_2025_04_01_SQL),
    "scenario_validation": (jobs.scenario_validation, ref.SCENARIO_VALIDATION_SQL),
    "rate_lookup": (jobs.rate_lookup, ref.RATE_LOOKUP_SQL),
    "ingest_extract_lines": (jobs.ingest_extract_lines, ref.EXTRACT_FILLS_SQL),
    "extract_file_summary": (jobs.extract_file_summary, ref.EXTRACT_FILE_SUMMARY_SQL),
}


@pytest.mark.parametrize("which", ["small", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, request, which, name):
    data_dir = request.getfixturevalue("small_dir" if which == "small" else "odd_dir")
    job, sql = CASES[name]
    df = job(spark, data_dir)
    expected = duckdb_rows(sql, data_dir, df.columns)
    assert_same_rows(spark_rows(df), expected)
