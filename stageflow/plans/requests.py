"""Jobs over submitted assessment requests: defaults, validation, quarantine and assessment.

A request is one row of seven numeric inputs. Client retries repeat a request
as an exact copy, so every job first keeps one row per `request_id` (an
aggregation that drops copies map-side).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stageflow.functions import rules as R
from stageflow.functions.codes import normalize_code
from stageflow.functions.numbers import finite_or_null, parse_number, round_half_even
from stageflow.functions.report import format_report, input_json
from stageflow.functions.time import utc_date
from stageflow.operators.asof import last_before
from stageflow.operators.current import distinct_by_key
from stageflow.operators.effects import input_effects
from stageflow.operators.materialize import materialize
from stageflow.operators.model import predict_stage, predict_stages
from stageflow.operators.nearest import nearest_rows
from stageflow.operators.requests import fill_defaults, validate_ranges
from stageflow.plans.common import cleaned_visits, current_visits, source_key, work_dir, write_table
from stageflow.plans.models import stage_model_dir
from stageflow.sources.model_store import load_model
from stageflow.sources.tables import read_table
from stageflow.spec import FEATURE_NAMES, FEATURES, LABEL

REQUEST_COLUMNS = ("request_id", "requested_at", "received_at", "site_code", "participant_code",
                   "clinician_ref", *FEATURE_NAMES)


def distinct_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per request id; retries are exact copies."""
    return distinct_by_key(read_table(spark, data_dir, "score_requests", list(REQUEST_COLUMNS)), "request_id")


def prepared_requests(requests: DataFrame) -> DataFrame:
    """Requests with defaults filled, the count of defaulted inputs, violations and a validity flag."""
    return validate_ranges(fill_defaults(requests))


def fill_request_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete feature rows: unset inputs take the form's defaults; out-of-range values are kept."""
    return fill_defaults(distinct_requests(spark, data_dir)).select("request_id", *FEATURE_NAMES, "n_defaulted")


def validate_request_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inputs outside the form's inclusive bounds (after defaults), per request."""
    return prepared_requests(distinct_requests(spark, data_dir)).select("request_id", "violations", "valid")


def request_input_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """The JSON echo of each request's seven inputs after defaults."""
    return fill_defaults(distinct_requests(spark, data_dir)).select(
        "request_id", input_json().alias("input_json"))


def explain_request_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indicator codes over their thresholds per request (after defaults), or `all_low`."""
    df = fill_defaults(distinct_requests(spark, data_dir))
    values = {f: f for f in FEATURE_NAMES}
    return df.select("request_id", R.reason_codes(values).alias("reasons"),
                     R.rule_hits(values).alias("n_reasons"))


def quarantine_invalid_requests(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Split requests into accepted and quarantined tables and count both per site and day.

    The validated requests are written once, partitioned by outcome, so
    `<out>/outcome=accepted` and `<out>/outcome=quarantined` are the two
    tables (quarantined rows keep their violations). The counts are read back
    from what was written.
    """
    path = out_dir or work_dir(spark, "requests", "validated", source_key(spark, data_dir))
    df = prepared_requests(distinct_requests(spark, data_dir)).withColumn(
        "outcome", F.when(F.col("valid"), F.lit("accepted")).otherwise(F.lit("quarantined")))
    stored = write_table(df.drop("valid"), path, partition_by=["outcome"])
    return (stored.groupBy("site_code", utc_date("requested_at").alias("request_date"))
            .agg(F.count(F.lit(1)).alias("n_requests"),
                 F.sum(F.when(F.col("outcome") == "accepted", 1).otherwise(0)).cast("long").alias("n_accepted"),
                 F.sum(F.when(F.col("outcome") == "quarantined", 1).otherwise(0)).cast("long")
                 .alias("n_quarantined")))


def assess(model, requests: DataFrame, predict=predict_stage) -> DataFrame:
    """Assess prepared, valid requests: predicted stage with floor, band, colour, reasons,
    input echo and report line. The stage is rounded for display after banding. For many
    requests pass `predict_stages`."""
    scored = predict(model, requests, "prediction").withColumn(
        "adjusted", R.stage_floor("prediction", "updrs_iii"))
    values = {f: f for f in FEATURE_NAMES}
    out = scored.select(
        "request_id", round_half_even("adjusted").alias("stage"), R.severity("adjusted").alias("severity"),
        R.color("adjusted").alias("color"), R.reason_codes(values).alias("reasons"),
        input_json().alias("input_json"))
    return out.withColumn("report", format_report("severity", "stage")).select(
        "request_id", "stage", "severity", "color", "reasons", "input_json", "report")


def assess_requests(spark: SparkSession, data_dir: str, model_dir: str | None = None,
                    quarantine_dir: str | None = None) -> DataFrame:
    """Assess every valid request with the saved stage model; invalid ones go to quarantine.

    Fails with a train-first error before any work when no saved model exists.
    """
    model = load_model(stage_model_dir(spark, model_dir))
    prepared = prepared_requests(distinct_requests(spark, data_dir))
    write_table(prepared.filter(~F.col("valid")).drop("valid"),
                quarantine_dir or work_dir(spark, "requests", "quarantine", source_key(spark, data_dir)))
    return assess(model, prepared.filter(F.col("valid")), predict_stages)


def clinician_request_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per clinician and week (Monday of the UTC request date): distinct requests, how many break the
    form's ranges, and that share — to spot form misuse early."""
    df = prepared_requests(distinct_requests(spark, data_dir))
    day = utc_date("requested_at")
    monday = F.date_sub(day, ((F.dayofweek(day) + 5) % 7).cast("int"))
    return df.groupBy("clinician_ref", monday.alias("week_start")).agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.sum(F.when(F.col("valid"), 0).otherwise(1)).cast("long").alias("n_quarantined")).withColumn(
        "quarantined_share", F.col("n_quarantined") / F.col("n_requests"))


def explain_predicted_stage(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """How much each input of a valid request really moved the saved model's predicted stage.

    The indicator messages only tell which inputs are above their thresholds; an effect is the
    predicted stage minus the prediction with that input left at the form's default.
    """
    model = load_model(stage_model_dir(spark, model_dir))
    valid = prepared_requests(distinct_requests(spark, data_dir)).filter("valid")
    return input_effects(model, valid.select("request_id", *FEATURE_NAMES), "request_id")


def request_entry_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each request with a participant code beside that participant's last visit before it.

    A large difference in age, motor total or levodopa dose points to a mistyped value or a wrong
    code. Inputs are compared as entered, without defaults; a difference is null if either side
    is missing or no number.
    """
    asked = distinct_by_key(read_table(spark, data_dir, "score_requests", [
        "request_id", "requested_at", "participant_code", "age", "updrs_iii", "levodopa_mg_day"]), "request_id")
    asked = asked.withColumn("participant_code", normalize_code("participant_code")).filter("participant_code is not null")
    visits = current_visits(spark, data_dir, ["participant_code", "visit_ts", "age", "updrs_iii_total", "levodopa_equiv"]).select(
        normalize_code("participant_code").alias("participant_code"), "record_id", "visit_ts", parse_number("age").alias("age"),
        parse_number("updrs_iii_total").alias("updrs_iii"), parse_number("levodopa_equiv").alias("levodopa_mg_day"))
    both = last_before(asked, visits, "participant_code", ("requested_at", "request_id"), ("visit_ts", "record_id"), "visit")
    return both.select("request_id", "participant_code", "visit.record_id", "visit.visit_ts", *[
        (finite_or_null(F.col(c)) - F.col(f"visit.{c}")).alias(out)
        for c, out in (("age", "age_diff"), ("updrs_iii", "updrs_diff"), ("levodopa_mg_day", "levodopa_diff"))])


def similar_staged_visits(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """For each valid request the `k` most similar visits on file and how clinicians staged them.

    Evidence beside the model's prediction: similar means near in all seven inputs, each measured
    against the width of the form's range. Requests with equal inputs are searched once.
    """
    valid = materialize(prepared_requests(distinct_requests(spark, data_dir)).filter("valid").select("request_id", *FEATURE_NAMES))
    staged = cleaned_visits(spark, data_dir).filter(F.col(LABEL) > 0).select(*FEATURE_NAMES, F.struct("record_id", LABEL).alias("visit"))
    widths = {f.name: float(f.high - f.low) for f in FEATURES}
    found = nearest_rows(valid, staged, widths, k, "visit")
    return valid.join(found, list(FEATURE_NAMES)).select("request_id", "rank", "visit.record_id", "distance", F.col(f"visit.{LABEL}").alias("hoehn_yahr"))
