"""Jobs that follow participants over time and tell what was found in plain words."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stageflow.functions import rules as R
from stageflow.functions.codes import cohort_of, normalize_code
from stageflow.functions.numbers import clean_number, round_half_even
from stageflow.functions.time import utc_date
from stageflow.operators.model import model_features, predict_stages
from stageflow.plans.common import cleaned_visits, current_visits, source_key, work_dir, write_table
from stageflow.plans.models import scoring_frame, stage_model_dir
from stageflow.sources.model_store import load_model
from stageflow.spec import FEATURE_NAMES, FEATURES, LABEL, RULES, UPDRS_ITEMS

# A stage from which the disease counts as advanced.
ADVANCED_STAGE = 3.0
# Size of a stored quantile sketch: its quantiles are within 0.5% of the exact rank, also after merging.
SKETCH_SIZE = 800
QUANTILES = {"q10": 0.10, "q25": 0.25, "q50": 0.50, "q75": 0.75, "q90": 0.90}
# Items of the motor scale that are no model inputs, and the score from which one counts as a sign.
MOTOR_SIGNS = tuple(u for u in UPDRS_ITEMS if u not in {f.visit_column for f in FEATURES})
SIGN_ABOVE = 2.0


def time_to_advanced_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cohort: the share of participants still below the advanced stage, by days since their first visit.

    A Kaplan-Meier estimate, so participants with short follow-up count for as long as they were
    seen. Visits are reduced to one row per participant, then to one per cohort and day; only these
    are put in order.
    """
    visits = cleaned_visits(spark, data_dir, ["participant_code", "visit_ts"], features=["updrs_iii"]).select(
        normalize_code("participant_code").alias("code"), "record_id", "visit_ts",
        (R.stage_floor(LABEL, "updrs_iii") >= ADVANCED_STAGE).alias("advanced")).filter("code is not null")
    people = visits.groupBy("code").agg(
        F.min("visit_ts").alias("first"), F.min_by("advanced", F.struct("visit_ts", "record_id")).alias("advanced_at_first"),
        F.coalesce(F.min(F.when(F.col("advanced"), F.col("visit_ts"))), F.max("visit_ts")).alias("last"),
        F.max("advanced").cast("int").alias("reached")).filter(~F.col("advanced_at_first"))
    days = people.groupBy(cohort_of("code").alias("cohort"), F.datediff(utc_date("last"), utc_date("first")).alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("reached").cast("long").alias("n_reached"))
    later = Window.partitionBy("cohort").orderBy("day").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    so_far = Window.partitionBy("cohort").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    curve = days.withColumn("n_at_risk", F.sum("n").over(later)).filter("n_reached > 0")
    share = F.product(1 - F.col("n_reached") / F.col("n_at_risk")).over(so_far)
    return curve.select("cohort", "day", "n_at_risk", "n_reached", share.alias("share_below"))


def participant_reports(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Each participant's assessment from their latest visit, in sentences that need no knowledge of the codes.

    The saved model's stage is lifted by the motor-score floor, banded, then rounded for display.
    """
    model = load_model(stage_model_dir(spark, model_dir))
    names = list(dict.fromkeys([*model_features(model), *FEATURE_NAMES]))
    visits = scoring_frame(spark, data_dir, names, ["participant_code", "visit_ts"]).withColumn(
        "participant_code", normalize_code("participant_code")).filter("participant_code is not null")
    latest = visits.groupBy("participant_code").agg(
        F.max_by(F.struct("record_id", "visit_ts", *names), F.struct("visit_ts", "record_id")).alias("_v")).select("participant_code", "_v.*")
    adjusted = predict_stages(model, latest, "prediction").withColumn("adjusted", R.stage_floor("prediction", "updrs_iii"))
    out = adjusted.select(
        "participant_code", "record_id", "visit_ts", round_half_even("adjusted").alias("stage"), R.severity("adjusted").alias("severity"),
        R.reason_codes({f: f for f in FEATURE_NAMES}, messages=True).alias("messages"))
    report = F.concat(F.format_string("Assessment: %s, at a predicted stage of %.2f. ", "severity", "stage"), F.array_join("messages", " "))
    return out.withColumn("report", report)


def store_daily_stages(spark: SparkSession, data_dir: str, model_dir: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Store one summary of predicted stages per UTC day of visits: `day`, `n` and a quantile sketch of bounded size."""
    model = load_model(stage_model_dir(spark, model_dir))
    scored = predict_stages(model, scoring_frame(spark, data_dir, model_features(model), ["visit_ts"]), "prediction")
    daily = scored.groupBy(utc_date("visit_ts").alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.kll_sketch_agg_double("prediction", SKETCH_SIZE).alias("sketch"))
    return write_table(daily, out_dir or work_dir(spark, "results", "daily_stages", source_key(spark, data_dir)))


def stages_in_ranges(daily: DataFrame, ranges: DataFrame) -> DataFrame:
    """Records and estimated quantiles of predicted stages for each of `ranges` (`first_day`, `last_day`, both included).

    Only the stored summaries are read. Ranges without a record have no row.
    """
    days = ranges.distinct().select("first_day", "last_day", F.explode(F.sequence("first_day", "last_day")).alias("day"))
    merged = days.join(daily, "day").groupBy("first_day", "last_day").agg(
        F.sum("n").alias("n"), F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch"))
    return merged.select("first_day", "last_day", "n", *[
        F.kll_sketch_get_quantile_double("sketch", F.lit(q)).alias(name) for name, q in QUANTILES.items()])


def stages_between(daily: DataFrame, first_day: dt.date, last_day: dt.date) -> DataFrame:
    """`stages_in_ranges` for a single range of days."""
    return stages_in_ranges(daily, daily.sparkSession.createDataFrame([(first_day, last_day)], "first_day DATE, last_day DATE"))


def stage_distribution_any_days(spark: SparkSession, data_dir: str, model_dir: str | None = None, out_dir: str | None = None,
                                days: int = 365) -> DataFrame:
    """How predicted stages were distributed over the `days` days up to the end of every month, from stored daily summaries."""
    daily = store_daily_stages(spark, data_dir, model_dir, out_dir)
    months = daily.agg(F.trunc(F.min("day"), "month").alias("a"), F.max("day").alias("b")).filter("a is not null")
    ends = months.select(F.explode(F.sequence("a", "b", F.expr("INTERVAL 1 MONTH"))).alias("month")).select(F.last_day("month").alias("last_day"))
    ranges = ends.select(F.date_sub("last_day", days - 1).alias("first_day"), "last_day")
    return stages_in_ranges(daily, ranges).drop("first_day")


def indicators_found_together(spark: SparkSession, data_dir: str, min_percent: int = 2) -> DataFrame:
    """Sets of indicators and motor signs that at least `min_percent` percent of current records have together.

    `lift` tells how much more often they occur together than they would if they were independent.
    Frequent sets are mined by FP-growth, which grows them within groups of records that share a
    sign and never lists the sets of a single record.
    """
    current = current_visits(spark, data_dir, [*[f.visit_column for f in FEATURES], *MOTOR_SIGNS])
    source = {f.name: f.visit_column for f in FEATURES}
    signs = [*[F.when(clean_number(source[r.feature]) > r.above, F.lit(r.code)) for r in RULES],
             *[F.when(clean_number(u) > SIGN_ABOVE, F.lit(u)) for u in MOTOR_SIGNS]]
    records = write_table(current.select(F.array_compact(F.array(*signs)).alias("items")),
                          work_dir(spark, "results", "indicators", source_key(spark, data_dir)))
    total = records.count()
    if not total:
        return spark.createDataFrame([], "indicators STRING, size INT, n BIGINT, share DOUBLE, lift DOUBLE")
    # Half a record below the least count, so that rounding cannot move the limit.
    least = math.ceil(total * min_percent / 100 - 1e-9)
    sets = FPGrowth(itemsCol="items", minSupport=max(least - 0.5, 0.5) / total).fit(records).freqItemsets
    # Every sign of a frequent set is frequent itself; there are at most as many as signs.
    single = {r.items[0]: r.freq / total for r in sets.filter(F.size("items") == 1).collect()}
    if not single:
        return spark.createDataFrame([], "indicators STRING, size INT, n BIGINT, share DOUBLE, lift DOUBLE")
    shares = F.create_map(*[F.lit(x) for pair in single.items() for x in pair])
    chance = F.aggregate("items", F.lit(1.0), lambda so_far, item: so_far * shares[item])
    share = F.col("freq") / F.lit(total)
    return sets.filter(F.size("items") > 1).select(
        F.array_join(F.array_sort("items"), "+").alias("indicators"), F.size("items").alias("size"), F.col("freq").alias("n"),
        share.alias("share"), (share / chance).alias("lift"))
