"""Jobs over visit exports: current records, cleaning, and the staging rules on rated stages.

Each job takes the folder holding the tables and returns a DataFrame. The rated
(clinician) stage stands in for a prediction wherever a job applies the rules
without a model, so these results are exact and need no trained model.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stageflow.functions import rules as R
from stageflow.functions.numbers import cell_kind, clean_number, is_padded, round_half_even
from stageflow.functions.report import format_report
from stageflow.functions.time import utc_date
from stageflow.operators.current import current_with_counts
from stageflow.operators.distribution import stage_distribution as _distribution
from stageflow.operators.numbering import number_rows
from stageflow.operators.rules import explode_reasons as _explode
from stageflow.plans.common import cleaned_visits, current_visits, source_key, work_dir, write_table
from stageflow.sources.tables import read_table
from stageflow.spec import FEATURE_NAMES, LABEL, RULES, VISIT_NUMERIC_COLUMNS


MOTOR = ["updrs_iii"]
RULE_INPUTS = [r.feature for r in RULES]


def _floored(spark: SparkSession, data_dir: str, extra=(), features=MOTOR) -> DataFrame:
    """Cleaned current visits with `stage`: the rated stage lifted by the motor-score floor."""
    df = cleaned_visits(spark, data_dir, extra, features=features)
    return df.withColumn("stage", R.stage_floor(LABEL, "updrs_iii"))


# ------------------------------------------------------------ current records

def current_visit_records(spark: SparkSession, data_dir: str, all_columns: bool = False) -> DataFrame:
    """The current version of each visit record with its delivery and version counts.

    By default the record's key fields and its stage and motor-total cells are
    shown; `all_columns` keeps every column of the row unchanged.
    """
    shown = ["record_id", "exported_at", "participant_code", "site_code", "visit_no", "hoehn_yahr",
             "updrs_iii_total"]
    raw = read_table(spark, data_dir, "visit_records")
    if not all_columns:
        raw = raw.select(*shown)
    rest = [c for c in raw.columns if c not in shown]
    return current_with_counts(raw).select(*shown, "n_deliveries", "n_versions", *rest)


# ------------------------------------------------------------------- cleaning

def clean_visit_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seven numeric model features of each current record, missing or junk as 0.0."""
    return cleaned_visits(spark, data_dir, label=False)


def derive_stage_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """The numeric stage label of each current record (unstaged as 0.0) and whether it is staged."""
    cur = current_visits(spark, data_dir, ["hoehn_yahr"])
    return cur.select("record_id", clean_number("hoehn_yahr").alias(LABEL)).withColumn(
        "staged", F.col(LABEL) > 0)


def training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The table the stage model trains on: record key, seven features, label."""
    return cleaned_visits(spark, data_dir).select("record_id", *FEATURE_NAMES, LABEL)


def build_training_table(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the training table as Parquet and return it as read back from storage."""
    path = out_dir or work_dir(spark, "training_table", source_key(spark, data_dir))
    return write_table(training_table(spark, data_dir), path)


def cell_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of null, missing-token, number, padded-number and other cells per raw column.

    One pass computes every count as a conditional sum (no per-cell rows are
    materialised); the single result row is then unpivoted to one row per column.
    """
    raw = read_table(spark, data_dir, "visit_records", list(VISIT_NUMERIC_COLUMNS))
    # Each cell is classified once; padding only matters for number cells.
    kinds = raw.select(*[cell_kind(c).alias(c) for c in VISIT_NUMERIC_COLUMNS],
                       *[is_padded(c).alias(f"{c}__pad") for c in VISIT_NUMERIC_COLUMNS])
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for c in VISIT_NUMERIC_COLUMNS:
        for k in ("null", "dash", "number", "other"):
            aggs.append(F.sum(F.when(F.col(c) == k, 1).otherwise(0)).alias(f"{c}__{k}"))
        aggs.append(F.sum(F.when((F.col(c) == "number") & F.col(f"{c}__pad"), 1).otherwise(0))
                    .alias(f"{c}__padded"))
    wide = kinds.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(c).alias("column_name"),
                 *[F.col(f"{c}__{k}").cast("long").alias(f"n_{k}")
                   for k in ("null", "dash", "number", "padded", "other")])
        for c in VISIT_NUMERIC_COLUMNS])
    return (wide.select(F.col("n_rows").cast("long").alias("n_rows"), F.inline(rows))
            .select("column_name", "n_rows", "n_null", "n_dash", "n_number", "n_padded", "n_other"))


def unparsable_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw feature or label cell of a current record that is neither missing nor a number."""
    cur = current_visits(spark, data_dir, ["site_code", *VISIT_NUMERIC_COLUMNS])
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value"))
                      for c in VISIT_NUMERIC_COLUMNS])
    return (cur.select("record_id", "site_code", F.inline(cells))
            .filter(cell_kind("raw_value") == "other"))


def quarantine_unparsable_cells(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the unparsable cells to a quarantine table and return them as stored."""
    path = out_dir or work_dir(spark, "quarantine", "visit_cells", source_key(spark, data_dir))
    return write_table(unparsable_cells(spark, data_dir), path)


# --------------------------------------------------------------- rated rules

def stage_floor(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rated stage before and after the motor-score floor, and whether the floor lifted it."""
    df = cleaned_visits(spark, data_dir, features=MOTOR)
    return df.select(
        "record_id", F.col(LABEL).alias("score"), "updrs_iii",
        R.stage_floor(LABEL, "updrs_iii").alias("adjusted")).withColumn(
        "lifted", F.col("adjusted") > F.col("score"))


def severity_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Severity label and display colour of each record's floored rated stage."""
    return _floored(spark, data_dir).select(
        "record_id", "stage", R.severity("stage").alias("severity"), R.color("stage").alias("color"))


def status_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """The earlier bulk page's status and severity for each record's floored rated stage."""
    return _floored(spark, data_dir).select(
        "record_id", "stage", R.status("stage").alias("status"), R.legacy_severity("stage").alias("severity"))


def explain_visit_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes of the indicators over their thresholds for each record, or `all_low`."""
    df = cleaned_visits(spark, data_dir, label=False, features=RULE_INPUTS)
    return df.select("record_id", R.reason_codes({f: f for f in RULE_INPUTS}).alias("reasons"))


def explode_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per record and indicator code, with its 1-based position in the record's list."""
    return _explode(explain_visit_indicators(spark, data_dir))


def round_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """A continuous stand-in score (rated stage over duration plus one, floored), rounded half to even.

    Banding uses the unrounded value, so 0.996 shows as 1.0 yet stays `Healthy`.
    """
    df = cleaned_visits(spark, data_dir, features=["updrs_iii", "disease_duration"])
    ratio = F.try_divide(F.col(LABEL), F.col("disease_duration") + F.lit(1.0))
    raw = R.stage_floor(ratio, F.col("updrs_iii"))
    return df.select("record_id", raw.alias("raw")).select(
        "record_id", "raw", round_half_even("raw").alias("shown"), R.severity("raw").alias("severity"))


def format_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """A one-line text report per record: severity and the shown (rounded) floored rated stage."""
    df = _floored(spark, data_dir).select(
        "record_id", R.severity("stage").alias("severity"), round_half_even("stage").alias("shown"))
    return df.withColumn("report", format_report("severity", "shown"))


def rated_assessment(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full assessment rules on each record's rated stage: floor, band, colour, reasons, rounding."""
    df = _floored(spark, data_dir, features=RULE_INPUTS)
    return df.select(
        "record_id", round_half_even("stage").alias("stage"), R.severity("stage").alias("severity"),
        R.color("stage").alias("color"), R.reason_codes({f: f for f in FEATURE_NAMES}).alias("reasons"))


def rated_hybrid_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """The earlier bulk page's grid from rated stages: ordinal, age, UPDRS III, stage, status, severity."""
    df = _floored(spark, data_dir, features=["age", "updrs_iii"]).select(
        "record_id", "age", "updrs_iii", round_half_even("stage").alias("shown"),
        R.status("stage").alias("status"), R.legacy_severity("stage").alias("severity"))
    keys = read_table(spark, data_dir, "visit_records", ["record_id"])
    numbered = number_rows(df, ["record_id"], out="patient", boundaries_from=keys)
    return numbered.select("record_id", "patient", "age", "updrs_iii", F.col("shown").alias("stage"),
                           "status", "severity")


def stage_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current records per half-step bin of the floored rated stage, with each bin's share."""
    return _distribution(_floored(spark, data_dir), "stage")


def site_data_quality_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site and UTC landing month: delivered rows and the share of model-input and label cells
    that are missing (null or the missing token) or junk (neither missing nor a number).

    All delivered rows count, repeats included, since the question is what each site sends.
    """
    raw = read_table(spark, data_dir, "visit_records", ["site_code", "exported_at", *VISIT_NUMERIC_COLUMNS])
    kinds = raw.select("site_code", F.date_format(utc_date("exported_at"), "yyyy-MM").alias("landing_month"),
                       *[cell_kind(c).alias(c) for c in VISIT_NUMERIC_COLUMNS])
    n_cells = F.lit(float(len(VISIT_NUMERIC_COLUMNS)))
    missing = sum(F.when(F.col(c).isin("null", "dash"), 1).otherwise(0) for c in VISIT_NUMERIC_COLUMNS)
    junk = sum(F.when(F.col(c) == "other", 1).otherwise(0) for c in VISIT_NUMERIC_COLUMNS)
    return kinds.groupBy("site_code", "landing_month").agg(
        F.count(F.lit(1)).alias("n_rows"),
        (F.sum(missing) / (F.count(F.lit(1)) * n_cells)).alias("missing_share"),
        (F.sum(junk) / (F.count(F.lit(1)) * n_cells)).alias("junk_share"))
