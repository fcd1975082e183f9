"""From raw documents to packed training sequences, in five stored stages.

Toxic documents go, then exact copies, then near copies; what is left is mixed by
source and packed. Each stage works on all that the one before it kept.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from stageflow.llm import exact_dedup, mixing, queries, simhash, toxicity
from stageflow.llm.storage import read_corpus, stored


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents scored below 0.7; labels kept from training can thus judge the rejections."""
    labels = read_corpus(spark, data_dir, "labels", "doc_id", "toxic").filter(~queries.held_out())
    return toxicity.keep_clean(docs, toxicity.fit(docs, labels))


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each text."""
    return exact_dedup.kept_documents(docs, queries.deduplicated(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates, that with the smallest id."""
    return simhash.one_of_each(docs, simhash.near_duplicates(docs))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Texts as often and as far as the mix of sources takes them."""
    return mixing.mixed_texts(docs, mixing.mix_sources(docs))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Training sequences in pieces: token ids and the place of each piece."""
    return queries.packed(docs)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_copies),
    ("simhash_dedup", drop_near_copies),
    ("source_mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents in `data_dir`, each stored before the next reads it."""
    docs = spark.read.parquet(os.path.join(data_dir, "documents.parquet"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name)
    return docs
