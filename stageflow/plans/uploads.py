"""Jobs over uploaded CSV exports: parse, audit headers, preview, number and score.

An upload body is a whole export: record 1 holds group names, record 2 the
column names, and each later record one participant. Column order varies by
file, names may carry padding or repeat, and junk lines (comments, empty
records, trailers) have a field count that differs from the header's; those
are skipped and counted.

Each body is split into records once per file (see `stageflow.sources.csv_text`);
header resolution and field lookup are array expressions evaluated per file,
so feature columns are found by name wherever they stand.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stageflow.functions.codes import normalize_code
from stageflow.functions.numbers import clean_number, round_half_even
from stageflow.operators.header_match import match_headers
from stageflow.operators.materialize import materialize
from stageflow.operators.model import model_features, predict_stages
from stageflow.operators.numbering import number_rows
from stageflow.plans.common import source_key, work_dir, write_table
from stageflow.plans.models import stage_model_dir
from stageflow.sources.csv_text import with_records
from stageflow.sources.model_store import load_model
from stageflow.sources.tables import read_table
from stageflow.spec import CSV_RENAMES, FEATURES, LABEL_CSV_HEADER

PREVIEW_ROWS = 5
# Required feature headers, in model order; the stage column is optional for scoring.
REQUIRED_HEADERS = tuple(f.csv_header for f in FEATURES)
# Header of the column holding the participant code.
CODE_POSITION = 1


def _trimmed(arr: Column) -> Column:
    return F.transform(arr, lambda x: F.regexp_replace(x, r"^\s+|\s+$", ""))


def _unique(names: Column) -> Column:
    """`name`, or `name.k` for the k-th repeat of a name earlier in the same array."""
    def one(x, i):
        k = F.size(F.filter(F.slice(names, 1, i), lambda y: y == x))
        return F.when(k == 0, x).otherwise(F.concat(x, F.lit("."), k.cast("string")))
    return F.transform(names, one)


def parsed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per upload with its header names and data records split by field count.

    Columns: upload keys, `raw_header` and `header` (trimmed names), `n_columns`,
    `kept` (data records whose field count equals the header's, in file order)
    and `n_malformed` (the other data records).
    """
    files = read_table(spark, data_dir, "upload_files", ["upload_id", "site_code", "file_name", "body"])
    return parse_files(files)


def parse_files(files: DataFrame) -> DataFrame:
    """`parsed_files` for any DataFrame of uploads (`upload_id`, `site_code`, `file_name`, `body`),
    batch or streaming."""
    recs = with_records(files.select("upload_id", "site_code", "file_name", "body"), "body", "_records")
    raw_header = F.when(F.size("_records") >= 2, F.element_at("_records", 2)).otherwise(
        F.array().cast("array<string>"))
    df = recs.select(
        "upload_id", "site_code", "file_name", raw_header.alias("raw_header"),
        F.when(F.size("_records") > 2, F.slice("_records", 3, F.greatest(F.size("_records") - 2, F.lit(1))))
        .otherwise(F.array().cast("array<array<string>>")).alias("_data"))
    df = df.withColumn("header", _trimmed(F.col("raw_header"))).withColumn("n_columns", F.size("raw_header"))
    kept = F.filter("_data", lambda r: (F.size(r) == F.col("n_columns")) & (F.col("n_columns") > 0))
    return (df.withColumn("kept", kept)
            .withColumn("n_malformed", (F.size("_data") - F.size("kept")).cast("long"))
            .drop("_data"))


def _records(files: DataFrame, *keep: str) -> DataFrame:
    """One row per kept data record: `row_no` (1-based among kept records) and its fields."""
    return files.select("upload_id", *keep, F.posexplode("kept").alias("_pos", "fields")).withColumn(
        "row_no", (F.col("_pos") + 1).cast("long")).drop("_pos")


def _positions(names: list[str]) -> Column:
    """Where each name first stands in `header` (from 1; 0 if it does not), worked out once per file."""
    return F.array(*[F.array_position("header", F.lit(n)).cast("int") for n in names])


def parse_uploads(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every kept data record of every upload as raw text, tagged with its file and position.

    The table is stored with each file's number of skipped records beside its
    rows; `malformed_counts` reads those, also of files that kept no record.
    """
    stored = write_table(_raw_rows(parsed_files(spark, data_dir)),
                         out_dir or work_dir(spark, "uploads", "raw", source_key(spark, data_dir)))
    return stored.filter("row_no IS NOT NULL").drop("n_malformed")


def malformed_counts(stored: DataFrame) -> DataFrame:
    """Per upload of a table stored by `parse_uploads`: kept data records and skipped ones."""
    return stored.groupBy("upload_id").agg(F.count("row_no").alias("n_data"), F.max("n_malformed").alias("n_malformed"))


def raw_records(files: DataFrame) -> DataFrame:
    """The raw-record table of parsed uploads (see `parse_uploads`)."""
    return _raw_rows(files).filter("row_no IS NOT NULL").drop("n_malformed")


def _raw_rows(files: DataFrame) -> DataFrame:
    """Raw records with their file's `n_malformed`; a file without records has one row without `row_no`."""
    placed = files.select("upload_id", "file_name", "n_malformed", "kept",
                          _positions(["Age (years)", "UPDRS III total (-)", LABEL_CSV_HEADER]).alias("at"))
    recs = placed.select("upload_id", "file_name", "n_malformed", "at", F.posexplode_outer("kept").alias("_pos", "fields"))

    def raw(i: int) -> Column:
        v = F.when(F.col("at")[i] > 0, F.try_element_at("fields", F.greatest(F.col("at")[i], F.lit(1))))
        return F.when(v != F.lit(""), v)

    return recs.select(
        "upload_id", "file_name", (F.col("_pos") + 1).cast("long").alias("row_no"),
        normalize_code(F.try_element_at("fields", F.lit(CODE_POSITION))).alias("participant_code"),
        raw(0).alias("age_raw"), raw(1).alias("updrs_iii_raw"), raw(2).alias("hoehn_yahr_raw"), "n_malformed")


def resolve_upload_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each upload's header names: as written, trimmed, de-duplicated and renamed to canonical names."""
    files = parsed_files(spark, data_dir).withColumn("unique", _unique(F.col("header")))
    renames = F.create_map(*[F.lit(x) for kv in CSV_RENAMES.items() for x in kv])
    cols = F.arrays_zip(F.col("raw_header").alias("raw_name"), F.col("header").alias("trimmed"),
                        F.col("unique").alias("unique_name"))
    out = files.select("upload_id", F.posexplode(cols).alias("_pos", "_c"))
    return out.select(
        "upload_id", (F.col("_pos") + 1).cast("int").alias("position"), "_c.raw_name", "_c.trimmed",
        "_c.unique_name",
        F.coalesce(F.try_element_at(renames, F.col("_c.unique_name")), F.col("_c.unique_name")).alias("final_name"))


def upload_header_audit(spark: SparkSession, data_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Per upload: header size, repeated names, kept and malformed records, missing required
    columns, and whether the file is accepted. Files not accepted are written, with their
    reason, to a quarantine table."""
    audit = audit_files(parsed_files(spark, data_dir))
    path = quarantine_dir or work_dir(spark, "uploads", "audit", source_key(spark, data_dir))
    # One write, partitioned by the decision: `<path>/accepted=false` is the quarantine table.
    stored = write_table(audit.withColumn("reason", audit_reason()), path, partition_by=["accepted"])
    return stored.select(*audit.columns)


def audit_reason() -> Column:
    """Why an upload is not accepted: its missing required columns, or no data records."""
    return (F.when(F.size("missing") > 0, F.concat(F.lit("missing columns: "), F.array_join("missing", ", ")))
            .when(F.col("n_data") == 0, F.lit("no data records")))


def audit_files(files: DataFrame) -> DataFrame:
    """The header audit of parsed uploads (see `upload_header_audit`), batch or streaming."""
    required = F.array(*[F.lit(h) for h in REQUIRED_HEADERS])
    unique = _unique(F.col("header"))
    audit = files.select(
        "upload_id", F.col("n_columns").cast("int").alias("n_columns"),
        F.size(F.filter(F.arrays_zip(F.col("header").alias("a"), unique.alias("b")),
                        lambda z: z["a"] != z["b"])).cast("int").alias("n_repeated"),
        F.size("kept").cast("long").alias("n_data"), "n_malformed",
        F.filter(required, lambda x: ~F.array_contains(F.col("header"), x)).alias("missing"))
    return audit.withColumn("accepted", (F.size("missing") == 0) & (F.col("n_data") > 0))


def preview_uploads(spark: SparkSession, data_dir: str, n: int = PREVIEW_ROWS) -> DataFrame:
    """The first `n` kept data records of each upload, before renaming or cleaning."""
    files = parsed_files(spark, data_dir).withColumn("kept", F.slice("kept", 1, n))
    recs = _records(files)
    return recs.select("upload_id", F.col("row_no").cast("int").alias("row_no"),
                       F.try_element_at("fields", F.lit(CODE_POSITION)).alias("participant_code"),
                       F.size("fields").cast("int").alias("n_fields"))


def number_upload_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """A gap-free ordinal over all kept data records, ordered by upload id then position.

    Each file's kept-record count gives its offset (a running total over files,
    computed in balanced buckets), so the ordinal is the same however the input
    is split and no single task sorts all records. Only the counts are stored:
    the records of a file are its positions from 1 to its count.
    """
    sizes = materialize(parsed_files(spark, data_dir).select("upload_id", F.size("kept").cast("long").alias("n_kept")))
    ends = number_rows(sizes.filter("n_kept > 0"), ["upload_id"], out="_end", weight="n_kept")
    return ends.select("upload_id", "n_kept", "_end", F.explode(F.sequence(F.lit(1).cast("long"), "n_kept")).alias("row_no")).select(
        "upload_id", "row_no", (F.col("_end") - F.col("n_kept") + F.col("row_no")).alias("ordinal"))


def scored_uploads(files: DataFrame, model) -> DataFrame:
    """Scores of parsed uploads, and the files that can't be scored, as one table.

    A file that holds every model feature gives one row per kept record
    (`upload_id`, `patient`, `age`, `updrs_iii`, `stage`). Any other file gives one
    row with `rejected` true and a `reason` naming the columns it lacks.
    """
    feats = model_features(model)
    header_of = {f.name: f.csv_header for f in FEATURES}
    needed = [header_of.get(f, f) for f in feats]
    placed = files.select(
        "upload_id", "file_name", "kept", _positions(needed).alias("at"),
        F.filter(F.array(*[F.lit(h) for h in needed]), lambda x: ~F.array_contains("header", x)).alias("missing"))
    rejected = F.size("missing") > 0
    # Only the features' fields leave the file's row; a rejected file stands for itself, with no fields.
    fields = F.when(~rejected, F.transform("kept", lambda r: F.transform("at", lambda i: F.element_at(r, i)))).otherwise(
        F.array(F.array().cast("array<string>")))
    recs = placed.select(
        "upload_id", "file_name", rejected.alias("rejected"),
        F.when(rejected, F.concat(F.lit("missing feature column(s): "), F.array_join("missing", ", "))).alias("reason"),
        F.posexplode(fields).alias("_pos", "fields"))
    cleaned = recs.select("upload_id", "file_name", "rejected", "reason", (F.col("_pos") + 1).cast("long").alias("patient"),
                          *[clean_number(F.get("fields", F.lit(i))).alias(f) for i, f in enumerate(feats)])
    for f in ("age", "updrs_iii"):
        if f not in feats:
            cleaned = cleaned.withColumn(f, F.lit(None).cast("double"))
    scored = predict_stages(model, cleaned, "prediction").withColumn("stage", round_half_even("prediction"))
    return scored.select("upload_id", *[F.when(~F.col("rejected"), F.col(c)).alias(c) for c in ("patient", "age", "updrs_iii", "stage")],
                         "file_name", "reason", "rejected")


SCORE_COLUMNS = ("upload_id", "patient", "age", "updrs_iii", "stage")


def score_uploads(spark: SparkSession, data_dir: str, model_dir: str | None = None,
                  out_dir: str | None = None) -> DataFrame:
    """Score every kept record of every upload end to end and write the scores to a results folder.

    Each file is read and parsed once: scores go to `<out>/rejected=false`, files
    lacking a feature column, with the names it lacks, to `<out>/rejected=true`.
    Returns the scores as stored.
    """
    model = load_model(stage_model_dir(spark, model_dir))
    out = out_dir or work_dir(spark, "uploads", "scores", source_key(spark, data_dir))
    stored = write_table(scored_uploads(parsed_files(spark, data_dir), model), out, partition_by=["rejected"])
    return stored.filter(~F.col("rejected")).select(*SCORE_COLUMNS)


def match_upload_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which column of each uploaded file holds each input and the stage, misspelled names included."""
    return matched_headers(parsed_files(spark, data_dir).filter("n_columns > 0"))


def matched_headers(files: DataFrame) -> DataFrame:
    """`match_upload_headers` for any DataFrame with `upload_id` and `header` (trimmed names)."""
    return match_headers(files, [*REQUIRED_HEADERS, LABEL_CSV_HEADER])
