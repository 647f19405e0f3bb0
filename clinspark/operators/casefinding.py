"""Patients with pathology reports compared with the cancer registry, to find cases that were never abstracted."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinspark.operators.profile import impute_partial_date, registry_date_status
from clinspark.operators.reports import header, report_date


def reports_per_patient(parsed: DataFrame) -> DataFrame:
    """Number of reports and their first and last date, for every patient that a report names."""
    named = parsed.select(header("patientid").alias("patient_id"), report_date().alias("date")).filter("patient_id <> ''")
    return named.groupBy("patient_id").agg(
        F.count(F.lit(1)).alias("n_reports"), F.min("date").alias("first_report"), F.max("date").alias("last_report")
    )


def find_cases(parsed: DataFrame, registry: DataFrame, key: str = "subj_id", diagnosed: str = "dx_date") -> DataFrame:
    """One row per patient with reports: whether the registry knows them, and their first valid diagnosis date there."""
    date = F.when(registry_date_status(F.col(diagnosed)) == "valid", F.to_date(impute_partial_date(F.col(diagnosed)), "yyyyMMdd"))
    known = registry.filter(F.col(key).isNotNull()).groupBy(F.col(key).alias("patient_id")).agg(F.min(date).alias("first_dx"))
    found = reports_per_patient(parsed).join(known.withColumn("known", F.lit(True)), "patient_id", "left")
    return found.select(
        "patient_id", "n_reports", "first_report", "last_report", F.coalesce("known", F.lit(False)).alias("in_registry"), "first_dx"
    )
