"""Jobs for those who answer for the data: what was corrected, and what outsiders may see."""

from __future__ import annotations

import os
import secrets

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from stageflow.functions.codes import normalize_code
from stageflow.functions.numbers import parse_number
from stageflow.functions.time import utc_date
from stageflow.operators.sequence import place_in_sequence, previous_value
from stageflow.plans.common import current_visits, source_key, work_dir, write_table
from stageflow.sources.tables import read_table

# Participants who must share a combination of personal traits before it is released.
SMALLEST_GROUP = 5
TRAITS = ("gender", "birth_decade", "country")
_PSEUDONYMS = "code STRING, subject STRING"

# All that a release holds but the pseudonyms, which are random, for checking it against an independent engine (DuckDB).
RELEASED_VISITS_SQL = r"""
WITH cur AS (
    SELECT *, upper(trim(participant_code)) AS code FROM visit_records
    QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY exported_at DESC) = 1
),
people AS (
    SELECT upper(trim(p.participant_code)) AS code, p.consent, p.gender, p.birth_year // 10 * 10 AS birth_decade, s.country
    FROM participants p LEFT JOIN sites s USING (site_code)
    QUALIFY count(*) OVER (PARTITION BY code) = 1
),
seen AS (
    SELECT *, count(*) OVER (PARTITION BY gender, birth_decade, country) >= 5 AS common FROM people
    WHERE consent IN ('full', 'no_speech') AND code IN (SELECT code FROM cur WHERE code IS NOT NULL)
),
cells AS (
    SELECT *, CASE WHEN regexp_full_match(trim(updrs_iii_total), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                   THEN trim(updrs_iii_total)::DOUBLE END AS total,
              CASE WHEN regexp_full_match(trim(hoehn_yahr), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                   THEN trim(hoehn_yahr)::DOUBLE END AS stage
    FROM cur
)
SELECT row_number() OVER w AS visit, visit_ts::DATE - min(visit_ts::DATE) OVER (PARTITION BY code) AS day,
       CASE WHEN common THEN p.gender END AS gender, CASE WHEN common THEN birth_decade END AS birth_decade,
       CASE WHEN common THEN country END AS country, total AS updrs_iii, stage AS hoehn_yahr,
       CASE WHEN consent = 'full' THEN speech_reading END AS speech_reading,
       CASE WHEN consent = 'full' THEN speech_monologue END AS speech_monologue
FROM cells JOIN seen p USING (code) WINDOW w AS (PARTITION BY code ORDER BY visit_ts, record_id)
"""


def visit_correction_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every text value that a re-export changed in a visit record: the audit trail of corrections.

    Each version of a record is compared with the one before it, exactly as delivered, in all text
    columns but `source_file`. Null is a value of its own, and repeated deliveries count once.
    """
    raw = read_table(spark, data_dir, "visit_records")
    fields = [f.name for f in raw.schema if isinstance(f.dataType, StringType) and f.name != "source_file"]
    # Few records are ever exported again; only their rows are compared, so the wide rows of all others stay where they are.
    corrected = raw.groupBy("record_id").agg(F.min("exported_at").alias("_first"), F.max("exported_at").alias("_last")).filter(
        "_first < _last").select("record_id")
    versions = (raw.select("record_id", "exported_at", *fields).join(corrected, "record_id", "left_semi")
                .groupBy("record_id", "exported_at").agg(F.max(F.struct(*fields)).alias("_new")))
    pairs = previous_value(versions, "record_id", ["exported_at"], "_new", "_old").filter("_old is not null")
    values = F.array(*[F.struct(F.lit(f).alias("field"), F.col(f"_old.{f}").alias("old_value"), F.col(f"_new.{f}").alias("new_value"))
                       for f in fields])
    changed = F.filter(values, lambda v: ~v["old_value"].eqNullSafe(v["new_value"]))
    return pairs.select("record_id", "exported_at", F.inline(changed))


@F.pandas_udf(StringType())
def _random_names(codes: pd.Series) -> pd.Series:
    return pd.Series([secrets.token_hex(16) for _ in range(len(codes))], dtype=object)


def pseudonyms(spark: SparkSession, codes: DataFrame, list_dir: str) -> DataFrame:
    """The list `code`, `subject` stored in `list_dir`, extended by those of `codes` that it lacks.

    Names are drawn from the system's secure random source, so nothing but this list leads from one to
    a participant. Codes keep their name from release to release. Let one job at a time extend a list.
    """
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(list_dir)
    new = codes.select("code").distinct()
    if path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path):
        new = new.join(spark.read.schema(_PSEUDONYMS).parquet(list_dir), "code", "left_anti")
    new.withColumn("subject", _random_names.asNondeterministic()("code")).write.mode("append").parquet(list_dir)
    return spark.read.schema(_PSEUDONYMS).parquet(list_dir)


def releasable_participants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Participants whose consent allows a release: `code`, `consent` and personal traits.

    A code that several enrolments share does not tell whose consent counts, so none of them is released.
    """
    columns = ["consent", "gender", "birth_year", "site_code"]
    people = (read_table(spark, data_dir, "participants", ["participant_code", *columns])
              .groupBy(normalize_code("participant_code").alias("code"))
              .agg(F.count("*").alias("_n"), *[F.first(c).alias(c) for c in columns])
              .filter((F.col("_n") == 1) & F.col("code").isNotNull() & F.col("consent").isin("full", "no_speech")))
    sites = read_table(spark, data_dir, "sites", ["site_code", "country"]).withColumn("_site", normalize_code("site_code"))
    return people.withColumn("_site", normalize_code("site_code")).join(sites.select("_site", "country"), "_site", "left").select(
        "code", "consent", "gender", (F.floor(F.col("birth_year") / 10) * 10).cast("int").alias("birth_decade"), "country")


def hide_rare_traits(people: DataFrame, smallest: int = SMALLEST_GROUP) -> DataFrame:
    """`people` with all traits null where fewer than `smallest` of them share the combination; null counts as a value."""
    sizes = people.groupBy(*[F.col(t).alias(f"_{t}") for t in TRAITS]).agg((F.count("*") >= smallest).alias("_common"))
    same = [F.col(t).eqNullSafe(F.col(f"_{t}")) for t in TRAITS]
    joined = people.join(sizes.filter("_common"), same, "left")
    return joined.select(*[F.when(F.col("_common"), F.col(c)).alias(c) if c in TRAITS else c for c in people.columns])


def research_release(spark: SparkSession, data_dir: str, out_dir: str | None = None, list_dir: str | None = None) -> DataFrame:
    """Visit data for outside researchers: consenting participants only, under pseudonyms, without dates or rare traits.

    The release is written to `out_dir`, the list of pseudonyms and codes to `list_dir`, which must lie
    elsewhere. Days count from the participant's first released visit. Speech measures need full consent.
    """
    key = source_key(spark, data_dir)
    out = out_dir or work_dir(spark, "research", "release", key)
    names = list_dir or work_dir(spark, "restricted", "pseudonyms", key)
    if os.path.join(names, "").startswith(os.path.join(out, "")):
        raise ValueError(f"the list of pseudonyms must not lie in the release folder {out!r}")
    visits = current_visits(spark, data_dir, ["participant_code", "visit_ts", "updrs_iii_total", "hoehn_yahr",
                                              "speech_reading", "speech_monologue"]).withColumn("code", normalize_code("participant_code"))
    seen = releasable_participants(spark, data_dir).join(visits.select("code"), "code", "left_semi")
    people = hide_rare_traits(seen.join(pseudonyms(spark, seen, names), "code"))
    speech = F.col("consent") == "full"
    released = visits.join(people, "code").select(
        "subject", "record_id", "visit_ts", utc_date("visit_ts").alias("_date"), *TRAITS,
        parse_number("updrs_iii_total").alias("updrs_iii"), parse_number("hoehn_yahr").alias("hoehn_yahr"),
        *[F.when(speech, F.col(c)).alias(c) for c in ("speech_reading", "speech_monologue")])
    # Ordered by pseudonym: the order of codes would give them away.
    placed = place_in_sequence(released, "subject", ["visit_ts", "record_id"], "visit", "_date", "_start")
    return write_table(placed.select(
        "subject", F.col("visit").cast("int").alias("visit"), F.date_diff("_date", "_start").alias("day"), *TRAITS,
        "updrs_iii", "hoehn_yahr", "speech_reading", "speech_monologue"), out)
