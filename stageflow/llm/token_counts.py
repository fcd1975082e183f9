"""Counting tokens without merging every word.

For a word-level BPE vocabulary the strings that encode alone as one token are
found once, by encoding each of them. In a text, a pre-token that is such a
string counts one directly; only the others go through the tokenizer's merges.

A null text is empty and has no tokens. Special strings inside a text are one
token each, as the tokenizer treats them by default.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

WORD_END = "</w>"
# Lower-case letters without case or normal-form surprises; other pre-tokens are left to the tokenizer.
PLAIN_WORD = re.compile(r"[a-zß-öø-ÿ]+")
PLAIN_UNIT = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@\[-`{-~]*)")
# Chunks remembered per worker; about 100 bytes each.
REMEMBERED = 500_000


def whole_tokens(tokenizer: Tokenizer) -> frozenset[str]:
    """The plain words of the vocabulary that the tokenizer encodes as exactly one token."""
    words = [v[: -len(WORD_END)] for v in tokenizer.get_vocab() if v.endswith(WORD_END)]
    # The vocabulary spells bytes as letters; only ASCII words read the same either way.
    plain = [w for w in words if w.isascii() and PLAIN_WORD.fullmatch(w)]
    return frozenset(w for w, e in zip(plain, tokenizer.encode_batch_fast(plain, add_special_tokens=False), strict=True)
                     if len(e.ids) == 1)


class ChunkCounts(dict):
    """Token counts of chunks between spaces, worked out when first asked for.

    The tokenizer drops white space and never joins across it, so the tokens of
    a text are the sum over its chunks.
    """

    def __init__(self, tokenizer: Tokenizer, whole: frozenset[str], size: int = REMEMBERED):
        super().__init__()
        self.tokenizer, self.whole, self.size = tokenizer, whole, size

    def merged(self, text: str) -> int:
        return len(self.tokenizer.encode(text, add_special_tokens=False).ids) if text else 0

    def __missing__(self, chunk: str) -> int:
        unit = PLAIN_UNIT.fullmatch(chunk)
        if unit and unit[1].lower() in self.whole:
            n = 1 + self.merged(unit[2])
        else:
            n = self.merged(chunk)
        if len(self) < self.size:
            self[chunk] = n
        return n


_counts: dict[str, ChunkCounts] = {}


def counter(path: str) -> ChunkCounts:
    """The chunk counts of one worker process for the vocabulary at `path`."""
    if path not in _counts:
        tokenizer = Tokenizer.from_file(path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        _counts[path] = ChunkCounts(tokenizer, whole_tokens(tokenizer))
    return _counts[path]


def count_tokens(docs: DataFrame, vocabulary: str, limit: int = 2048) -> DataFrame:
    """Per row of `docs`: `doc_id`, `n_bytes` (UTF-8), `n_tokens` and `over_limit` (more than `limit` tokens).

    `vocabulary` is the path of a `tokenizers` JSON file with a word-end mark
    and dropped white space; Spark ships it to the executors.
    """
    spark = docs.sparkSession
    spark.sparkContext.addFile(vocabulary)
    file_name = vocabulary.rsplit("/", 1)[-1]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = counter(SparkFiles.get(file_name))
        for batch in batches:
            n = [sum(map(counts.__getitem__, t.split(" "))) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns[:1], batch.column("n_bytes"), pa.array(n, pa.int64())],
                                             ["doc_id", "n_bytes", "n_tokens"])

    text = F.coalesce("text", F.lit(""))
    rows = docs.select(F.col("doc_id").cast("long"), F.octet_length(text).cast("long").alias("n_bytes"), text.alias("text"))
    return (rows.mapInArrow(count, "doc_id long, n_bytes long, n_tokens long")
            .withColumn("over_limit", F.col("n_tokens") > limit))
