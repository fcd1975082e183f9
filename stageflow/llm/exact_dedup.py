"""Exact deduplication against a persistent index of text digests.

The index is a table bucketed and sorted by digest. A batch of documents is
reduced to one row per digest, anti-joined with the index (a sort-merge join
that need not move the index), and what is new is appended.

Texts are equal when they are identical after all ASCII white space is
removed; a null text equals an empty one. Among equal texts of a batch the one
with the most characters stays, then the smallest `doc_id` (null last). Of
rows repeated with the same id and text exactly one stays. The index remembers which
batch a text came from, so a text without an id is not kept again in a later one. An
empty batch gives an empty result and leaves the index as it is.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stageflow.llm.storage import chosen_rows, stored


def text_digest(text: str | Column = "text") -> Column:
    """SHA-256 of the text without ASCII white space, in lowercase hex."""
    col = F.col(text) if isinstance(text, str) else text
    return F.sha2(F.regexp_replace(F.coalesce(col, F.lit("")), r"[\x20\x09-\x0D]+", ""), 256)


def open_index(spark: SparkSession, path: str, buckets: int) -> str:
    """Register the index stored at `path`, creating it if it is new; returns its table name.

    `buckets` is fixed for the life of an index: choose it so that one bucket
    of the final index (about 50 bytes a text) sorts in one task.
    """
    name = "digest_index_" + hashlib.sha256(path.encode()).hexdigest()[:16]
    spark.sql(f"""
        CREATE TABLE IF NOT EXISTS {name} (digest STRING, keep_id BIGINT, batch BIGINT) USING parquet
        CLUSTERED BY (digest) SORTED BY (digest) INTO {int(buckets)} BUCKETS LOCATION '{path}'""")
    return name


def deduplicate(docs: DataFrame, index: str, buckets: int) -> DataFrame:
    """Decide for each row of `docs` whether it stays, and append new texts to the table `index`.

    Returns one row per input row: `doc_id`, `keep_id` (the document that stands
    for this text, possibly from an earlier batch), `group_size` (equal texts in
    this batch), `kept` and `text_sha256`. Running a batch again after a failure
    gives the same decisions, since its own texts are found in the index.
    """
    spark = docs.sparkSession
    # The row number makes repeated rows distinct; storing it makes it the same for all readers.
    digests = stored(docs.select(
        "doc_id", text_digest().alias("text_sha256"),
        F.char_length(F.coalesce("text", F.lit(""))).alias("n_chars"),
        F.monotonically_increasing_id().alias("row")), "digests")
    # The same for the same rows in any order, so a batch that runs again is known.
    batch = int(digests.agg(F.sum(F.xxhash64("doc_id", "text_sha256").cast("decimal(20,0)"))).first()[0] or 0) % (1 << 62)
    order = F.struct(F.col("n_chars"), F.col("doc_id").isNotNull(), -F.col("doc_id"), -F.col("row"))
    texts = digests.groupBy(F.col("text_sha256").alias("digest")).agg(
        F.count("*").alias("group_size"),
        F.max_by(F.struct("doc_id", "row"), order).alias("best"))
    new = texts.hint("merge").join(spark.table(index), "digest", "left_anti")
    (new.select("digest", F.col("best.doc_id").alias("keep_id"), F.lit(batch).cast("long").alias("batch"))
        .repartition(buckets, "digest").write.insertInto(index))
    spark.catalog.refreshTable(index)
    known = texts.hint("merge").join(spark.table(index), "digest")
    # Rows of one text may be a large share of all; adaptive execution splits them in this join.
    stands = (F.col("doc_id") == F.col("keep_id")) | (F.col("doc_id").isNull() & F.col("keep_id").isNull() & (F.col("batch") == batch))
    return (digests.join(known, digests["text_sha256"] == known["digest"])
            .select("doc_id", "keep_id", "group_size", F.coalesce((F.col("row") == F.col("best.row")) & stands, F.lit(False)).alias("kept"), "text_sha256"))


def kept_documents(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """The rows of `docs` that `decisions` keep, each once, with all their columns."""
    keep = (decisions.groupBy("doc_id", F.col("text_sha256").alias("digest")).agg(F.max("kept").alias("kept"), F.count("*").alias("n"))
            .filter("kept").drop("kept"))
    return chosen_rows(docs, keep, text_digest())
