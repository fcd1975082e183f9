"""Summaries over visit exports: per cohort, site, participant and stage.

Aggregations are written so that Spark combines map-side before shuffling
(`groupBy` with conditional sums, `min_by` / `max_by` instead of windows), so a
hot site, cohort or participant never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stageflow.functions import rules as R
from stageflow.functions.codes import normalize_code
from stageflow.functions.numbers import clean_number, parse_number, trim_ws
from stageflow.functions.time import utc_date
from stageflow.operators.sequence import previous_value
from stageflow.plans.common import cleaned_visits, current_visits, with_code_and_cohort
from stageflow.sources.tables import read_table
from stageflow.spec import FALLBACK_CODE, FEATURE_NAMES, LABEL, LABEL_VISIT_COLUMN, RULES, UPDRS_ITEMS

_DAYS_PER_YEAR = 365.25


def _sum_if(cond) -> F.Column:
    return F.sum(F.when(cond, 1).otherwise(0)).cast("long")


# ---------------------------------------------------------------- per cohort

def cohort_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cohort: records, distinct participants, staged records, mean motor total and stage,
    and records whose motor total is missing."""
    df = with_code_and_cohort(cleaned_visits(spark, data_dir, ["participant_code", "updrs_iii_total"],
                                             features=["updrs_iii"]))
    missing_total = F.col("updrs_iii_total").isNull() | (F.col("updrs_iii_total") == "-")
    return df.groupBy("cohort").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.countDistinct("code").alias("n_participants"),
        _sum_if(F.col(LABEL) > 0).alias("n_staged"),
        F.avg("updrs_iii").alias("mean_updrs"),
        F.avg(LABEL).alias("mean_stage"),
        _sum_if(missing_total).alias("n_total_missing"))


def reason_frequency_by_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many records of each cohort carry each explanation code, and their share.

    One aggregation counts every code per cohort as a conditional sum; the small
    result is then unpivoted, so records are never exploded per code.
    """
    df = with_code_and_cohort(cleaned_visits(spark, data_dir, ["participant_code"], label=False,
                                             features=[r.feature for r in RULES]))
    hits = {r.code: F.col(r.feature) > F.lit(r.above) for r in RULES}
    none = None
    for cond in hits.values():
        none = ~cond if none is None else none & ~cond
    codes = [*hits, FALLBACK_CODE]
    agg = df.groupBy("cohort").agg(
        F.count(F.lit(1)).alias("_records"),
        *[_sum_if(hits[c]).alias(c) for c in hits], _sum_if(none).alias(FALLBACK_CODE))
    rows = F.array(*[F.struct(F.lit(c).alias("reason"), F.col(c).alias("n")) for c in codes])
    return (agg.select("cohort", "_records", F.inline(rows))
            .filter(F.col("n") > 0)
            .select("cohort", "reason", "n", (F.col("n") / F.col("_records")).alias("share")))


def approx_updrs_quantiles_by_cohort(spark: SparkSession, data_dir: str,
                                     accuracy: int = 10000) -> DataFrame:
    """Quartiles and 90th percentile of the parsed motor total per cohort, with bounded rank error.

    `percentile_approx` keeps a mergeable sketch per cohort; its rank error is at
    most 1/accuracy of the cohort size. Counts are exact.
    """
    cur = with_code_and_cohort(current_visits(spark, data_dir, ["participant_code", "updrs_iii_total"]))
    df = cur.select("cohort", parse_number("updrs_iii_total").alias("u")).filter(F.col("u").isNotNull())
    q = F.percentile_approx("u", [0.25, 0.5, 0.75, 0.9], accuracy)
    return df.groupBy("cohort").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "cohort", "n", *[F.col("_q")[i].alias(name) for i, name in enumerate(["q25", "q50", "q75", "q90"])])


def speech_measures_by_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, min and max of each reading-task acoustic measure per cohort.

    All 48 statistics are aggregated in one pass and unpivoted afterwards; NaN
    and null values are left out.
    """
    cur = with_code_and_cohort(current_visits(spark, data_dir, ["participant_code", "speech_reading"]))
    cur = cur.filter(F.col("speech_reading").isNotNull())
    aggs = []
    for i in range(1, 13):
        v = F.try_element_at("speech_reading", F.lit(i))
        v = F.when(~F.isnan(v), v)
        aggs += [F.count(v).alias(f"n{i}"), F.avg(v).alias(f"mean{i}"),
                 F.min(v).alias(f"min{i}"), F.max(v).alias(f"max{i}")]
    rows = F.array(*[F.struct(F.lit(i).alias("position"), F.col(f"n{i}").cast("long").alias("n"),
                              F.col(f"mean{i}").alias("mean"), F.col(f"min{i}").alias("min"),
                              F.col(f"max{i}").alias("max")) for i in range(1, 13)])
    return cur.groupBy("cohort").agg(*aggs).select("cohort", F.inline(rows))


# ------------------------------------------------------------------ per site

def site_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site: deliveries, current records, exact repeats, late landings, visit span, name and state.

    Copies are merged per delivery first, then per record, then per site, each
    step combining map-side; the sites table is joined to the small result.
    """
    raw = read_table(spark, data_dir, "visit_records", ["site_code", "record_id", "exported_at", "visit_ts"])
    # Elapsed time, so that clock changes in the session's time zone don't matter.
    late = F.unix_micros("exported_at") - F.unix_micros("visit_ts") > 30 * 86_400_000_000
    per_delivery = raw.groupBy("site_code", "record_id", "exported_at").agg(
        F.count(F.lit(1)).alias("rows"), F.max(late.cast("int")).alias("late"),
        F.min("visit_ts").alias("first"), F.max("visit_ts").alias("last"))
    per_record = per_delivery.groupBy("site_code", "record_id").agg(
        F.sum("rows").alias("rows"), F.count(F.lit(1)).alias("pairs"), F.sum("late").alias("late"),
        F.min("first").alias("first"), F.max("last").alias("last"))
    per_site = per_record.groupBy("site_code").agg(
        F.sum("rows").cast("long").alias("n_rows"), F.count(F.lit(1)).alias("n_records"),
        (F.sum("rows") - F.sum("pairs")).cast("long").alias("n_exact_repeats"),
        F.sum("late").cast("long").alias("n_late"),
        F.min("first").alias("first_visit"), F.max("last").alias("last_visit"))
    sites = read_table(spark, data_dir, "sites", ["site_code", "site_name", "closed_on"]).withColumn(
        "_known", F.lit(True))
    return per_site.join(sites, "site_code", "left").select(
        "site_code", "site_name", F.when(F.col("_known"), F.col("closed_on").isNotNull()).alias("closed"),
        "n_rows", "n_records", "n_exact_repeats", "n_late", "first_visit", "last_visit")


def floor_lift_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site: how often the motor-score floor lifts the rated stage, to which floor, and by how much."""
    df = cleaned_visits(spark, data_dir, ["site_code"], features=["updrs_iii"]).withColumn(
        "adjusted", R.stage_floor(LABEL, "updrs_iii"))
    lifted = F.col("adjusted") > F.col(LABEL)
    return df.groupBy("site_code").agg(
        F.count(F.lit(1)).alias("n_records"),
        _sum_if(lifted & (F.col("updrs_iii") <= 50)).alias("n_lifted_25"),
        _sum_if(lifted & (F.col("updrs_iii") > 50)).alias("n_lifted_35"),
        F.avg(F.when(lifted, F.col("adjusted") - F.col(LABEL))).alias("mean_lift"))


def band_counts_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current records per site and severity band of the floored rated stage, with site names."""
    df = cleaned_visits(spark, data_dir, ["site_code"], features=["updrs_iii"])
    counts = (df.select("site_code", R.severity(R.stage_floor(LABEL, "updrs_iii")).alias("severity"))
              .groupBy("site_code", "severity").agg(F.count(F.lit(1)).alias("n")))
    sites = read_table(spark, data_dir, "sites", ["site_code", "site_name"])
    return counts.join(sites, "site_code", "left").select("site_code", "site_name", "severity", "n")


def approx_participants_per_site(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Rows and an estimate of distinct participants per site (HyperLogLog++, relative error `rsd`)."""
    raw = read_table(spark, data_dir, "visit_records", ["site_code", "participant_code"])
    return raw.groupBy("site_code").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct(normalize_code("participant_code"), rsd).cast("long").alias("participants_est"))


# ----------------------------------------------------------- per participant

def _participant_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    df = cleaned_visits(spark, data_dir, ["participant_code", "visit_ts"], features=["updrs_iii"])
    return (df.withColumn("participant_code", normalize_code("participant_code"))
            .filter(F.col("participant_code").isNotNull()))


def latest_visit_per_participant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each participant's most recent visit (ties to the greater record id) with its motor total and stage."""
    df = _participant_visits(spark, data_dir)
    order = F.struct("visit_ts", "record_id")
    last = F.max_by(F.struct("record_id", "visit_ts", "updrs_iii", LABEL), order)
    return df.groupBy("participant_code").agg(last.alias("_v"), F.count(F.lit(1)).alias("n_visits")).select(
        "participant_code", "_v.record_id", "_v.visit_ts", "n_visits", "_v.updrs_iii", f"_v.{LABEL}")


def participant_progression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each participant's course: visits, first and last visit and rated stage, peak motor total,
    and years of follow-up (calendar days between the UTC dates of first and last visit / 365.25)."""
    df = _participant_visits(spark, data_dir)
    order = F.struct("visit_ts", "record_id")
    out = df.groupBy("participant_code").agg(
        F.count(F.lit(1)).alias("n_visits"),
        F.min("visit_ts").alias("first_visit"), F.max("visit_ts").alias("last_visit"),
        F.min_by(LABEL, order).alias("first_stage"), F.max_by(LABEL, order).alias("last_stage"),
        F.max("updrs_iii").alias("max_updrs"))
    days = F.datediff(utc_date("last_visit"), utc_date("first_visit"))
    return out.withColumn("years", days / F.lit(_DAYS_PER_YEAR))


def band_change_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits whose severity band differs from the participant's previous visit, and the direction.

    The previous visit is found with a skew-safe lag (`previous_value`), so a
    participant with very many visits is split over many tasks.
    """
    df = _participant_visits(spark, data_dir).select(
        "participant_code", "record_id", "visit_ts",
        R.band_index(R.stage_floor(LABEL, "updrs_iii")).alias("band"))
    prev = previous_value(df, "participant_code", ["visit_ts", "record_id"], "band", "previous_band")
    return (prev.filter(F.col("previous_band").isNotNull() & (F.col("band") != F.col("previous_band")))
            .select("participant_code", "record_id", "visit_ts", "previous_band", "band",
                    (F.col("band") > F.col("previous_band")).alias("worsened")))


def unmatched_participant_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current records whose normalised participant code is missing or matches no registered participant.

    One anti join keeps both kinds, since a missing code equals no registered one.
    """
    cur = current_visits(spark, data_dir, ["site_code", "participant_code"]).withColumn(
        "code", normalize_code("participant_code"))
    registry = read_table(spark, data_dir, "participants", ["participant_code"]).select(
        normalize_code("participant_code").alias("code"))
    return cur.join(registry, "code", "left_anti").select(
        "record_id", "site_code", "participant_code",
        F.when(F.col("code").isNull(), "missing").otherwise("unknown").alias("reason"))


# ---------------------------------------------------------------- per record

def feature_summary_by_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records and the mean of each cleaned feature per rated stage value."""
    df = cleaned_visits(spark, data_dir)
    return df.groupBy(F.col(LABEL).alias("label")).agg(
        F.count(F.lit(1)).alias("n"), *[F.avg(f).alias(f) for f in FEATURE_NAMES])


def updrs_total_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fully rated records whose motor total differs from the sum of its 27 item scores."""
    cur = current_visits(spark, data_dir, ["site_code", "updrs_iii_total", *UPDRS_ITEMS])
    total = trim_ws("updrs_iii_total")
    items = [trim_ws(c) for c in UPDRS_ITEMS]
    rated = total.rlike(r"^[0-9]+$")
    for it in items:
        rated = rated & it.rlike(r"^[0-4]$")
    item_sum = items[0].try_cast("int")
    for it in items[1:]:
        item_sum = item_sum + it.try_cast("int")
    df = cur.filter(F.coalesce(rated, F.lit(False))).select(
        "record_id", "site_code", total.try_cast("int").alias("updrs_iii_total"),
        item_sum.alias("item_sum"))
    return (df.withColumn("difference", F.col("updrs_iii_total") - F.col("item_sum"))
            .filter(F.col("difference") != 0))


def acoustic_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 24 reading and monologue acoustic measures of each current record as named columns."""
    cur = current_visits(spark, data_dir, ["speech_reading", "speech_monologue"])
    cur = cur.filter((F.size("speech_reading") == 12) & (F.size("speech_monologue") == 12))
    return cur.select(
        "record_id",
        *[F.col("speech_reading")[i - 1].alias(f"r{i:02d}") for i in range(1, 13)],
        *[F.col("speech_monologue")[i - 1].alias(f"m{i:02d}") for i in range(1, 13)])


# ------------------------------------------------------------ monitoring

def export_landing_delay_by_site(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Per site: deliveries and how long exports take to land after the visit.

    Each delivery (record, export time) counts once, exact repeats merged
    map-side; the delay quantiles (hours) are `percentile_approx` sketches with
    rank error at most 1/accuracy of the site's deliveries.
    """
    raw = read_table(spark, data_dir, "visit_records", ["site_code", "record_id", "exported_at", "visit_ts"])
    deliveries = raw.groupBy("site_code", "record_id", "exported_at").agg(F.min("visit_ts").alias("visit_ts"))
    hours = (F.unix_micros("exported_at") - F.unix_micros("visit_ts")) / F.lit(3.6e9)
    q = F.percentile_approx(hours, [0.5, 0.9, 0.99], accuracy)
    return deliveries.groupBy("site_code").agg(
        F.count(F.lit(1)).alias("n_deliveries"), q.alias("_q"), F.max(hours).alias("max_delay_hours"),
        _sum_if(hours > 30 * 24).alias("n_late_30d")).select(
        "site_code", "n_deliveries", F.col("_q")[0].alias("p50_delay_hours"), F.col("_q")[1].alias("p90_delay_hours"),
        F.col("_q")[2].alias("p99_delay_hours"), "max_delay_hours", "n_late_30d")


def monthly_stage_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC visit month and cohort: current records, staged share and mean floored rated stage."""
    df = with_code_and_cohort(cleaned_visits(spark, data_dir, ["participant_code", "visit_ts"],
                                             features=["updrs_iii"]))
    stage = R.stage_floor(LABEL, "updrs_iii")
    return df.groupBy(F.date_format(utc_date("visit_ts"), "yyyy-MM").alias("visit_month"), "cohort").agg(
        F.count(F.lit(1)).alias("n_records"), F.avg((F.col(LABEL) > 0).cast("double")).alias("staged_share"),
        F.avg(stage).alias("mean_stage"))


def visit_interval_by_cohort(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Per cohort: intervals between a participant's consecutive current visits, in days.

    Each visit's previous visit comes from the skew-safe lag, so a participant
    with very many visits is spread over many tasks; the interval quantiles are
    `percentile_approx` sketches (rank error at most 1/accuracy of the cohort's
    intervals), the count, mean and maximum are exact.
    """
    df = _participant_visits(spark, data_dir).select("participant_code", "record_id", "visit_ts")
    df = df.withColumn("_at", F.unix_micros("visit_ts"))
    prev = previous_value(df, "participant_code", ["visit_ts", "record_id"], "_at", "_prev_at")
    days = ((F.col("_at") - F.col("_prev_at")) / F.lit(86_400_000_000.0)).alias("days")
    gaps = with_code_and_cohort(prev.filter(F.col("_prev_at").isNotNull()), "participant_code").select(
        "cohort", days)
    q = F.percentile_approx("days", [0.5, 0.9], accuracy)
    return gaps.groupBy("cohort").agg(
        F.count(F.lit(1)).alias("n_intervals"), F.avg("days").alias("mean_days"), q.alias("_q"),
        F.max("days").alias("max_days")).select(
        "cohort", "n_intervals", "mean_days", F.col("_q")[0].alias("p50_days"), F.col("_q")[1].alias("p90_days"),
        "max_days")


def consented_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current visit records that participants' consent allows using, with speech measures only
    where speech recordings may be used.

    Codes are matched after trimming and upper-casing. A visit is kept when its
    participant is registered and has not withdrawn, or is known to have
    withdrawn after the visit; speech measures are kept only under full consent.
    If several enrolments share a code, the strictest consent among them counts.
    """
    cur = current_visits(spark, data_dir, ["participant_code", "site_code", "visit_ts", "speech_reading",
                                           "speech_monologue"]).withColumn("code", normalize_code("participant_code"))
    freedom = F.when(F.col("consent") == "full", 2).when(F.col("consent") == "no_speech", 1).otherwise(0)
    registry = (read_table(spark, data_dir, "participants", ["participant_code", "consent", "withdrawn_at"])
                .groupBy(normalize_code("participant_code").alias("code"))
                .agg(F.min(F.struct(freedom.alias("freedom"), "withdrawn_at", "consent")).alias("r"))
                .select("code", "r.consent", "r.withdrawn_at"))
    joined = cur.join(registry, "code")
    allowed = F.col("consent").isin("full", "no_speech") | (F.col("visit_ts") < F.col("withdrawn_at"))
    speech = F.col("consent") == "full"
    return joined.filter(allowed).select(
        "record_id", F.col("code").alias("participant_code"), "site_code", "visit_ts", "consent",
        F.when(speech, F.col("speech_reading")).alias("speech_reading"),
        F.when(speech, F.col("speech_monologue")).alias("speech_monologue"))


def site_speech_exam_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site and cohort: current records and how many carry a complete speech exam (both tasks,
    12 measures each, none missing or NaN) — where acoustic features can feed the models."""
    cur = with_code_and_cohort(current_visits(spark, data_dir, ["site_code", "participant_code", "speech_reading",
                                                                "speech_monologue"]))

    def complete(c):
        return F.coalesce(F.col(c).isNotNull() & (F.size(c) == 12)
                          & F.forall(c, lambda x: x.isNotNull() & ~F.isnan(x)), F.lit(False))

    full = complete("speech_reading") & complete("speech_monologue")
    return cur.groupBy("site_code", "cohort").agg(
        F.count(F.lit(1)).alias("n_records"), _sum_if(full).alias("n_complete")).withColumn(
        "complete_share", F.col("n_complete") / F.col("n_records"))


def participant_enrolment_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site and UTC month of enrolment: participants enrolled, with any visit record, and staged at least once.

    Visits are reduced to one row per participant code before they meet the
    registry, so repeated exports and busy participants cost nothing there.
    """
    seen = (current_visits(spark, data_dir, ["participant_code", LABEL_VISIT_COLUMN])
            .groupBy(normalize_code("participant_code").alias("code"))
            .agg(F.max(clean_number(LABEL_VISIT_COLUMN) > 0).alias("staged")).filter(F.col("code").isNotNull()))
    enrolled = read_table(spark, data_dir, "participants", ["participant_code", "site_code", "enrolled_at"]).select(
        normalize_code("participant_code").alias("code"), "site_code",
        F.trunc(utc_date("enrolled_at"), "month").alias("enrolment_month"))
    return enrolled.join(seen, "code", "left").groupBy("site_code", "enrolment_month").agg(
        F.count(F.lit(1)).alias("n_enrolled"), _sum_if(F.col("staged").isNotNull()).alias("n_visited"),
        _sum_if(F.coalesce("staged", F.lit(False))).alias("n_staged"))
