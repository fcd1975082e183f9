"""Packing tokenized documents into training sequences of a fixed window.

Each document is tokenized and closed with an end id. Full windows are cut off
as sequences of their own; what remains of each document is a tail. Tails are
packed in bounded blocks where they are read, so no text is shuffled:

1. shallow combinations of two or three tail lengths that fill the window
   exactly are enumerated;
2. non-negative least squares finds how often to repeat each combination so
   that together they use up the block's histogram of tail lengths;
3. the counts are rounded and never draw more tails than there are;
4. the remaining tails are packed greedily, longest first, cut where a window ends.

The last few tokens of a partition become sequences whose lengths are powers of
two, which need no padding, so nothing is padded at all.

A null text is empty: its document is the end id alone. Repeated rows are
packed once each. An empty table gives no sequences.
"""

from __future__ import annotations

import re
import struct
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

SCHEMA = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
# Tokens whose tails are packed together; their ids take four bytes each.
BLOCK_TOKENS = 4_000_000
# Chunks remembered per worker; about 200 bytes each.
REMEMBERED = 1_000_000
# A word and the ASCII signs after it, which the tokenizer separates.
WORD_AND_SIGNS = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@\[-`{-~]+)")

Piece = tuple[int | None, int, int, bytes, int]  # doc_id, start, length, ids, tokens of the document


class ChunkIds(dict):
    """Ids of chunks between spaces as little-endian 32-bit numbers, worked out when first asked for.

    The tokenizer splits at single spaces and joins the space to the chunk
    after it. Chunks that begin with white space or are empty belong to a
    longer run of white space; their value is None and the text is encoded whole.
    """

    def __init__(self, tokenizer: Tokenizer, before: str, size: int = REMEMBERED):
        super().__init__()
        self.tokenizer, self.before, self.size = tokenizer, before, size

    def __missing__(self, chunk: str) -> bytes | None:
        if not chunk or chunk[0].isspace():
            ids = None
        elif unit := WORD_AND_SIGNS.fullmatch(chunk):
            ids = self[unit[1]] + encoded(self.tokenizer, unit[2])
        else:
            ids = encoded(self.tokenizer, self.before + chunk)
        if len(self) < self.size:
            self[chunk] = ids
        return ids


def encoded(tokenizer: Tokenizer, text: str) -> bytes:
    ids = tokenizer.encode(text, add_special_tokens=False).ids
    return struct.pack(f"<{len(ids)}I", *ids)


class TextIds:
    """Encodes whole texts, each frequent chunk only once."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.first, self.later = ChunkIds(self.tokenizer, "", REMEMBERED // 4), ChunkIds(self.tokenizer, " ")
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]

    def __call__(self, text: str) -> bytes:
        if not text:
            return b""
        if any(s in text for s in self.special):
            return encoded(self.tokenizer, text)
        head, *rest = text.split(" ")
        try:
            return b"".join([self.first[head], *map(self.later.__getitem__, rest)])
        except TypeError:  # a run of white space
            return encoded(self.tokenizer, text)


@cache
def text_ids(path: str) -> TextIds:
    """The encoder of one worker process, kept from task to task."""
    return TextIds(path)


def combinations(window: int) -> np.ndarray:
    """Length triples that sum to `window`: all pairs (third length 0), (a, a, rest), and (a, two halves of the rest)."""
    a = np.arange(1, window)
    half = (window - a) // 2
    rows = np.concatenate([np.stack([a, window - a, 0 * a], 1),
                           np.stack([a, a, window - 2 * a], 1),
                           np.stack([a, half, window - a - half], 1)])
    rows = np.sort(rows[(rows >= 0).all(1)], axis=1)[:, ::-1]
    return np.unique(rows[rows[:, 1] > 0], axis=0)


def repeat_counts(histogram: np.ndarray, combos: np.ndarray, steps: int = 200) -> np.ndarray:
    """Non-negative x minimising |sum_k x_k * lengths(combo k) - histogram|^2, by multiplicative updates."""
    h = histogram.astype(float)
    h[0] = 0
    x = np.ones(len(combos))
    wanted = h[combos].sum(1)
    for _ in range(steps):
        used = np.bincount(combos.ravel(), weights=np.repeat(x, 3), minlength=len(h))
        used[0] = 0
        x *= wanted / np.maximum(used[combos].sum(1), 1e-12)
    return x


def pack_tails(tails: list[Piece], window: int, combos: np.ndarray) -> tuple[list[list[Piece]], list[Piece]]:
    """Sequences that fill `window` exactly, and the pieces left over (fewer than `window` tokens)."""
    histogram = np.bincount([p[2] for p in tails], minlength=window + 1)
    counts = np.rint(repeat_counts(histogram, combos)).astype(int)
    by_length: dict[int, list[Piece]] = {}
    for p in tails:
        by_length.setdefault(p[2], []).append(p)
    sequences = []
    for k in np.argsort(-counts, kind="stable"):
        lengths = [int(n) for n in combos[k] if n]
        for _ in range(counts[k]):
            if any(len(by_length.get(n, ())) < lengths.count(n) for n in lengths):
                break
            sequences.append([by_length[n].pop() for n in lengths])
    left, room = [], window
    current: list[Piece] = []
    for n in sorted(by_length, reverse=True):
        left += by_length[n]
    for piece in left:
        while piece[2] >= room:
            front, piece = cut(piece, room)
            sequences.append([*current, front])
            current, room = [], window
        if piece[2]:
            current.append(piece)
            room -= piece[2]
    return sequences, current


def cut(piece: Piece, n: int) -> tuple[Piece, Piece]:
    """The first `n` tokens of a piece, and the rest."""
    doc, start, length, ids, total = piece
    return (doc, start, n, ids[: 4 * n], total), (doc, start + n, length - n, ids[4 * n:], total)


def powers_of_two(pieces: list[Piece]) -> Iterator[list[Piece]]:
    """Cut the last pieces into sequences whose lengths are powers of two, longest first."""
    pieces = list(pieces)
    total = sum(p[2] for p in pieces)
    while total:
        room = 1 << (total.bit_length() - 1)
        total -= room
        sequence = []
        while room:
            piece = pieces.pop(0)
            front, rest = cut(piece, min(room, piece[2]))
            sequence.append(front)
            room -= front[2]
            if rest[2]:
                pieces.insert(0, rest)
        yield sequence


def sequences_of(docs: Iterator[tuple[int | None, bytes]], window: int, block_tokens: int) -> Iterator[list[Piece]]:
    """All sequences of one partition, from documents as packed ids."""
    combos = combinations(window)
    tails: list[Piece] = []
    held = 0
    for doc_id, ids in docs:
        total = len(ids) // 4
        piece = (doc_id, 0, total, ids, total)
        while piece[2] >= window:
            front, piece = cut(piece, window) if piece[2] > window else (piece, (doc_id, total, 0, b"", total))
            yield [front]
        if piece[2]:
            tails.append(piece)
            held += piece[2]
        if held >= block_tokens:
            full, tails = pack_tails(tails, window, combos)
            yield from full
            held = sum(p[2] for p in tails)
    if tails:
        full, tails = pack_tails(tails, window, combos)
        yield from full
        yield from powers_of_two(tails)


def pack(docs: DataFrame, vocabulary: str, window: int = 1024, end_id: int = 0,
         block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """Pack all rows of `docs` into sequences; one row per piece of a document.

    Columns: `doc_id`, `start` (the document's tokens before the piece),
    `length`, `ids` (little-endian unsigned 32-bit numbers), `doc_tokens`,
    `sequence_id` and `offset` (place in the sequence). `vocabulary` is the path
    of a byte-level `tokenizers` JSON file, which Spark ships to the executors.
    """
    docs.sparkSession.sparkContext.addFile(vocabulary)
    file_name = vocabulary.rsplit("/", 1)[-1]
    end = np.array([end_id], dtype="<u4").tobytes()
    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()),
                        ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64())])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = text_ids(SparkFiles.get(file_name))
        tokenized = ((doc_id.as_py(), encode(text.as_py() or "") + end)
                     for batch in batches for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True))
        out, size = [], 0
        # Sequences are numbered within their partition, so a task that runs again gives the same numbers.
        sequence_id = TaskContext.get().partitionId() << 40
        for sequence in sequences_of(tokenized, window, block_tokens):
            offset = 0
            for doc_id, start, length, ids, total in sequence:
                out.append((doc_id, start, length, ids, total, sequence_id, offset))
                offset += length
            size += offset
            sequence_id += 1
            if size >= 1_000_000:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), schema.types)], schema=schema)
                out, size = [], 0
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), schema.types)], schema=schema)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(rows, SCHEMA)
