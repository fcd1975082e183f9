"""Jobs over a folder of corpus tables (`documents`, `labels`, `embeddings`, `benchmark`, `pages`, `conversations`).

Each applies one operator of this package to a whole table and returns ids, counts
and digests of what the operator made.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stageflow.llm import (chat_format, exact_dedup, lexical_search, main_text, mixing, packing, periodic_runs, secret_scan, simhash,
                           token_counts, toxicity, vector_search, window_dedup)
from stageflow.llm.storage import fresh_path, read_corpus


def vocabulary(name: str) -> str:
    """Path of a tokenizer file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a mix at weights 3, 1, 2 and 150% of all words takes of each document."""
    mix = mixing.mix_sources(read_corpus(spark, data_dir, "documents", "doc_id", "text", "source"))
    return mix.select("doc_id", "size", "source_size", "target", mixing.words_taken().alias("taken"), "source")


def deduplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document stands for each text, starting from an empty digest index."""
    return deduplicated(read_corpus(spark, data_dir, "documents", "doc_id", "text"))


def deduplicated(docs: DataFrame) -> DataFrame:
    buckets = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    index = exact_dedup.open_index(docs.sparkSession, fresh_path(docs.sparkSession, "digest-index"), buckets)
    return exact_dedup.deduplicate(docs, index, buckets)


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document's label is kept from training, by a checksum of its id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from labels of two thirds of the ids."""
    docs = read_corpus(spark, data_dir, "documents", "doc_id", "text")
    labels = read_corpus(spark, data_dir, "labels", "doc_id", "toxic").filter(~held_out())
    scores = toxicity.score(docs, toxicity.fit(docs, labels))
    return scores.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector."""
    return vector_search.nearest(read_corpus(spark, data_dir, "embeddings", "vec_id", "embedding"), F.col("vec_id") % 50 == 0)


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = simhash.near_duplicates(read_corpus(spark, data_dir, "documents", "doc_id", "text"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def find_secrets(documents: DataFrame, findings: DataFrame) -> DataFrame:
    """Every possible secret in `documents`, judged by a forest trained on labelled `findings`."""
    return secret_scan.scan(documents, secret_scan.train(findings))


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 1024 tokens."""
    return packed(read_corpus(spark, data_dir, "documents", "doc_id", "text")).drop("ids")


def packed(docs: DataFrame) -> DataFrame:
    """All pieces of training sequences with their token ids, a checksum of these, and their places."""
    return packing.pack(docs, vocabulary("byte_bpe_50k.json")).select(
        "doc_id", "start", "length", "ids", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without passages of 35 words that occur more than once."""
    cut = window_dedup.remove_repeats(read_corpus(spark, data_dir, "documents", "doc_id", "text"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def count_document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 2048 tokens."""
    return token_counts.count_tokens(read_corpus(spark, data_dir, "documents", "doc_id", "text"), vocabulary("word_bpe_49k.json"))


def format_conversations(turns: DataFrame) -> DataFrame:
    """Counts and digests of the turns and training texts read back from each formatted conversation."""
    chats = chat_format.format_chats(turns).select(
        "conv_id", "formatted", chat_format.parse_chat(F.col("formatted")).alias("turns"), chat_format.loss_text().alias("loss"))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return chats.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
                        F.char_length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
                        F.char_length("formatted").cast("long").alias("formatted_chars"))


def search_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that share most with each benchmark item."""
    return lexical_search.search(read_corpus(spark, data_dir, "documents", "doc_id", "text"),
                                 read_corpus(spark, data_dir, "benchmark", "item_id", "text"))


def extract_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page and its length in characters."""
    texts = main_text.extract(read_corpus(spark, data_dir, "pages", "page_id", "url", "html"))
    return texts.withColumn("n_chars", F.char_length("text").cast("long"))


def periodic_passages(documents: DataFrame) -> DataFrame:
    """Runs of each document: their number, the longest one, and digests of all runs and of the text cut to one period of each."""
    found = periodic_runs.find_runs(documents)
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.start")).alias("start"), "longest.length",
        (-F.col("longest.period")).alias("period"),
        F.floor(1000 * F.col("longest.length") / -F.col("longest.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed_text", 256).alias("collapsed_sha256"))
