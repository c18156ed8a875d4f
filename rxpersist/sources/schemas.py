"""Declared schemas of the input tables.

Reading with a declared schema keeps column types stable whatever the files
contain and lets the Parquet reader prune columns and push filters.
"""

from pyspark.sql import types as T

DISPENSINGS = T.StructType([
    T.StructField("dispensing_id", T.LongType()),
    T.StructField("person_id", T.StringType()),
    T.StructField("disp_date", T.DateType()),
    T.StructField("drug", T.StringType()),
    T.StructField("num_pack", T.IntegerType()),
    T.StructField("units_pack", T.IntegerType()),
    T.StructField("ddd_pack", T.IntegerType()),
    T.StructField("pharmacy_id", T.LongType()),
    T.StructField("recorded_at", T.TimestampType()),
    T.StructField("note", T.StringType()),
])

PATIENTS = T.StructType([
    T.StructField("person_id", T.StringType()),
    T.StructField("sex", T.StringType()),
    T.StructField("age_group", T.StringType()),
    T.StructField("birth_year", T.IntegerType()),
    T.StructField("region_code", T.StringType()),
    T.StructField("registered_on", T.DateType()),
    T.StructField("updated_at", T.TimestampType()),
])

PATIENT_UPDATES = T.StructType([
    T.StructField("update_id", T.LongType()),
    T.StructField("person_id", T.StringType()),
    T.StructField("op", T.StringType()),
    T.StructField("sex", T.StringType()),
    T.StructField("age_group", T.StringType()),
    T.StructField("birth_year", T.IntegerType()),
    T.StructField("region_code", T.StringType()),
    T.StructField("updated_at", T.TimestampType()),
])

EXTRACT_LINES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

PHARMACIES = T.StructType([
    T.StructField("pharmacy_id", T.LongType()),
    T.StructField("pharmacy_name", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("region_code", T.StringType()),
    T.StructField("opened_on", T.DateType()),
    T.StructField("closed_on", T.DateType()),
])

DRUG_CATALOG = T.StructType([
    T.StructField("drug", T.StringType()),
    T.StructField("drug_name", T.StringType()),
    T.StructField("class_code", T.StringType()),
    T.StructField("units_per_day", T.IntegerType()),
    T.StructField("ddd_mg", T.DoubleType()),
    T.StructField("valid_from", T.DateType()),
    T.StructField("valid_to", T.DateType()),
])

DRUG_DOSES = T.StructType([
    T.StructField("dose_id", T.LongType()),
    T.StructField("drug", T.StringType()),
    T.StructField("valid_from", T.DateType()),
    T.StructField("units_per_day", T.IntegerType()),
])

PATIENT_EXITS = T.StructType([
    T.StructField("exit_id", T.LongType()),
    T.StructField("person_id", T.StringType()),
    T.StructField("exit_date", T.DateType()),
    T.StructField("reason", T.StringType()),
])

SCENARIOS = T.StructType([
    T.StructField("scenario_id", T.LongType()),
    T.StructField("grace_days", T.IntegerType()),
    T.StructField("year_from", T.IntegerType()),
    T.StructField("year_to", T.IntegerType()),
    T.StructField("group_by", T.StringType()),
])

CUSTOMER = T.StructType([
    T.StructField("c_custkey", T.LongType()),
    T.StructField("c_name", T.StringType()),
    T.StructField("c_nationkey", T.IntegerType()),
    T.StructField("c_acctbal", T.DoubleType()),
    T.StructField("c_mktsegment", T.StringType()),
])

SCHEMAS = {
    "dispensings": DISPENSINGS,
    "patients": PATIENTS,
    "patient_updates": PATIENT_UPDATES,
    "extract_lines": EXTRACT_LINES,
    "pharmacies": PHARMACIES,
    "drug_catalog": DRUG_CATALOG,
    "drug_doses": DRUG_DOSES,
    "patient_exits": PATIENT_EXITS,
    "scenarios": SCENARIOS,
    "customer": CUSTOMER,
}
