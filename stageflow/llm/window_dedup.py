"""Removing passages that occur more than once, by hashing every window of words.

A window is `size` consecutive words of one document. Each window gets a
Rabin-Karp hash; windows whose words also start anywhere else, in the same
document or another, are repeated, and every word that a repeated window covers
is removed. Overlapping windows merge into maximal intervals of removed words.

Hashes are counted by range in Spark. A task sends each of its windows once,
however often the window occurs there, so a passage that a large part of the
corpus shares costs one entry a block of text. Hashes travel packed, eight
bytes each plus four of a second hash and two or four for the place, and no text is
shuffled until it is known what to remove. Windows count as equal only if both
hashes agree, which with n windows happens by chance about n^2 / 2^97 times: none
expected up to a hundred trillion windows.

A null text has no words. Rows that repeat an id with the same text are copies
of each other, so all their windows are repeated. Texts shorter than a window
are never changed. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stageflow.llm.storage import stored

SPACES = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
#: Windows of one packed block at least; places in such a block fit two bytes.
BLOCK = 1 << 16
#: Windows of a block at most.
LARGEST_BLOCK = 1 << 22
#: Bytes of text hashed at once, at least.
TEXT_BYTES = 2_000_000
SLICE = 1 << 18

_rng = np.random.default_rng(20_011)
BYTE_VALUES = _rng.integers(1, 1 << 63, 256, dtype=np.uint64)
BASE = 0x9E3779B97F4A7C15


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


POWERS = _powers(BASE, SLICE + 1)
INVERSES = _powers(pow(BASE, -1, 1 << 64), SLICE + 1)


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the value of each hash over all its bits."""
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def rolling(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Rabin-Karp hashes of values[start:end], modulo 2^64, for spans sorted by start.

    Prefix sums of value times base^position give every span's hash by one
    subtraction; the inverse power makes it independent of the position.
    """
    out = np.empty(len(starts), dtype=np.uint64)
    done = 0
    while done < len(starts):
        at = int(starts[done])
        upto = int(np.searchsorted(ends, at + SLICE, side="right"))
        if upto > done:
            part = values[at:int(ends[upto - 1])]
            sums = np.concatenate([np.zeros(1, dtype=np.uint64), np.add.accumulate(part * POWERS[:len(part)])])
            s, e = starts[done:upto] - at, ends[done:upto] - at
            out[done:upto] = (sums[e] - sums[s]) * INVERSES[s]
            done = upto
        else:  # one span longer than a slice
            h = np.uint64(0)
            for i in reversed(range(at, int(ends[done]), SLICE)):
                part = values[i:min(i + SLICE, int(ends[done]))]
                h = np.add.reduce(part * POWERS[:len(part)]) + h * POWERS[SLICE]
            out[done] = h
            done += 1
    return out


def words_of(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each word in UTF-8 bytes."""
    inside = np.concatenate([[False], ~SPACES[text], [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return edges[::2], edges[1::2]


def window_hashes(texts: list[bytes], size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Two independent hashes of all windows of the texts, one text after the other, and the number of windows of each."""
    text = np.frombuffer(b" ".join(texts), dtype=np.uint8)
    starts, ends = words_of(text)
    bounds = np.cumsum([0, *(len(t) + 1 for t in texts)])
    first = np.searchsorted(starts, bounds)
    counts = np.maximum(np.diff(first) - size + 1, 0)
    words = mixed(rolling(BYTE_VALUES[text], starts, ends) + (ends - starts).astype(np.uint64)) if len(starts) else starts.astype(np.uint64)
    at = np.repeat(first[:-1] - np.concatenate([[0], np.cumsum(counts)[:-1]]), counts) + np.arange(counts.sum())
    checks = mixed(rolling(mixed(words + np.uint64(BASE)), at, at + size)) >> np.uint64(32)
    return mixed(rolling(words, at, at + size)), checks.astype(np.uint32), counts


def text_blocks(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[list, list[bytes]]]:
    """Documents as (id, key) pairs and texts, at most about `size` bytes at a time."""
    keys, texts, held = [], [], 0
    for batch in batches:
        for doc_id, key, text in zip(batch["doc_id"], batch["text_key"], batch["text"], strict=True):
            data = text.as_buffer().to_pybytes() if text.is_valid else b""
            keys.append((doc_id.as_py(), key.as_py()))
            texts.append(data)
            held += len(data)
            if held >= size:
                yield keys, texts
                keys, texts, held = [], [], 0
    if keys:
        yield keys, texts


PACKED = pa.schema([("range", pa.int32()), ("block", pa.int64()), ("hashes", pa.binary()), ("checks", pa.binary()), ("places", pa.binary()),
                    ("doc_ids", pa.list_(pa.int64())), ("text_keys", pa.list_(pa.int64())),
                    ("offsets", pa.list_(pa.int64())), ("counts", pa.list_(pa.int64()))])
PACKED_SQL = ("range int, block long, hashes binary, checks binary, places binary, doc_ids array<long>, text_keys array<long>, "
              "offsets array<long>, counts array<long>")


def block_windows(ranges: int) -> int:
    """Windows of a block: more if there are many ranges, so that each gets several of them in a row."""
    return min(max(BLOCK, 16 * ranges), LARGEST_BLOCK)


def place_type(ranges: int) -> str:
    return "<u2" if block_windows(ranges) <= 1 << 16 else "<u4"


def packed_windows(size: int, ranges: int):
    """A function for mapInArrow: windows packed by hash range, and for each block a row that names its documents.

    In a block's own row, `places` are windows already seen to be repeated here.
    """
    most, place = block_windows(ranges), place_type(ranges)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 40
        for keys, texts in text_blocks(batches, max(TEXT_BYTES, 6 * most if most > BLOCK else 0)):
            hashes, checks, counts = window_hashes(texts, size)
            if not len(hashes):
                continue
            order = np.argsort(hashes, kind="stable")
            same = equal_neighbours(hashes[order], checks[order])
            repeated = np.zeros(len(hashes), dtype=bool)
            repeated[order] = either_side(same, len(order))
            once = np.ones(len(hashes), dtype=bool)
            once[order[1:]] = ~same
            upto = np.cumsum(counts)
            for at in range(0, len(hashes), most):
                end = min(at + most, len(hashes))
                docs = range(int(np.searchsorted(upto, at, side="right")), int(np.searchsorted(upto, end)) + 1)
                docs = [d for d in docs if counts[d]]
                low = [max(at, int(upto[d] - counts[d])) for d in docs]
                rows = [(block % ranges, block, None, None, np.flatnonzero(repeated[at:end]).astype(place).tobytes(),
                         [keys[d][0] for d in docs], [keys[d][1] for d in docs],
                         [a - int(upto[d] - counts[d]) for a, d in zip(low, docs)],
                         [min(end, int(upto[d])) - a for a, d in zip(low, docs)])]
                places = np.flatnonzero(once[at:end])
                sent, check = hashes[at:end][places], checks[at:end][places]
                part = ((sent >> np.uint64(32)) * np.uint64(ranges)) >> np.uint64(32)
                by = np.argsort(part, kind="stable")
                cuts = np.searchsorted(part[by], np.arange(ranges + 1))
                rows += [(r, block, sent[by[a:b]].astype("<u8").tobytes(), check[by[a:b]].astype("<u4").tobytes(),
                          places[by[a:b]].astype(place).tobytes(), None, None, None, None)
                         for r, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), PACKED.types)], schema=PACKED)
                block += 1
    return pack


def equal_neighbours(hashes: np.ndarray, checks: np.ndarray) -> np.ndarray:
    """Which windows, from the second, equal the one before them in both hashes."""
    return (hashes[1:] == hashes[:-1]) & (checks[1:] == checks[:-1])


def either_side(same: np.ndarray, n: int) -> np.ndarray:
    """Which of `n` windows equal the one before or after them."""
    out = np.zeros(n, dtype=bool)
    out[1:] |= same
    out[:-1] |= same
    return out


def repeated_places(place: str):
    """A function for applyInArrow: of one hash range, the places whose hashes were sent more than once.

    Rows that name documents pass unchanged.
    """
    def repeated(table: pa.Table) -> pa.Table:
        named = table.filter(table["hashes"].is_null())
        sent = table.filter(table["hashes"].is_valid())
        out = [named.select(["block", "places", "doc_ids", "text_keys", "offsets", "counts"])]
        if len(sent):
            hashes, checks, places = (np.concatenate([np.frombuffer(b.as_buffer(), dtype=t) for b in sent[c]])
                                      for c, t in (("hashes", "<u8"), ("checks", "<u4"), ("places", place)))
            order = np.argsort(hashes)
            # Few windows share their first hash; these are told apart by the second.
            order = order[either_side(hashes[order][1:] == hashes[order][:-1], len(order))]
            order = order[np.lexsort((checks[order], hashes[order]))]
            hit = np.sort(order[either_side(equal_neighbours(hashes[order], checks[order]), len(order))])
            ends = np.cumsum([len(b.as_buffer()) // 8 for b in sent["hashes"]])
            cuts = np.searchsorted(hit, np.concatenate([[0], ends]))
            found = [(block.as_py(), places[hit[a:b]].tobytes()) for block, a, b in zip(sent["block"], cuts, cuts[1:]) if b > a]
            empty = pa.nulls(len(found), pa.list_(pa.int64()))
            out.append(pa.table([pa.array([f[0] for f in found], pa.int64()), pa.array([f[1] for f in found], pa.binary()),
                                 empty, empty, empty, empty], out[0].schema.names))
        return pa.concat_tables(out)
    return repeated


def document_spans(size: int, place: str):
    """A function for applyInArrow: the repeated places of one block as spans of words of its documents."""
    def spans(table: pa.Table) -> pa.Table:
        names = table.filter(table["doc_ids"].is_valid()).to_pylist()[0]
        hit = np.unique(np.concatenate([np.frombuffer(p.as_buffer(), dtype=place) for p in table["places"]])).astype(np.int64)
        ends = np.cumsum(names["counts"])
        rows = []
        for doc_id, key, offset, count, end in zip(names["doc_ids"], names["text_keys"], names["offsets"], names["counts"], ends):
            own = hit[np.searchsorted(hit, end - count):np.searchsorted(hit, end)] - (end - count) + offset
            if len(own):
                starts, stops = merged(own, own + size)
                rows.append((doc_id, key, starts.tolist(), stops.tolist()))
        schema = pa.schema([("doc_id", pa.int64()), ("text_key", pa.int64()), ("starts", pa.list_(pa.int64())), ("stops", pa.list_(pa.int64()))])
        return pa.table([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 4, schema.types)], schema=schema)
    return spans


def merged(starts: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Maximal intervals that cover the same words; `starts` in ascending order."""
    new = np.concatenate([[True], starts[1:] > np.maximum.accumulate(stops)[:-1]])
    last = np.concatenate([np.flatnonzero(new)[1:] - 1, [len(starts) - 1]])
    return starts[new], np.maximum.accumulate(stops)[last]


def repeated_spans(docs: DataFrame, size: int, ranges: int | None = None) -> DataFrame:
    """Words to remove, per distinct `doc_id` and `text_key` with any: intervals [starts[i], stops[i]).

    A long document may have several rows, one for each block of its windows.
    `ranges` is the number of hash ranges; by default one for every four million
    windows or so, and at least the session's number of shuffle partitions.
    """
    spark = docs.sparkSession
    if ranges is None:
        size_of = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
        ranges = max(int(spark.conf.get("spark.sql.shuffle.partitions")), size_of // 24_000_000)
    return (docs.mapInArrow(packed_windows(size, ranges), PACKED_SQL)
            .groupBy("range").applyInArrow(repeated_places(place_type(ranges)), "block long, places binary, doc_ids array<long>, "
                                           "text_keys array<long>, offsets array<long>, counts array<long>")
            .groupBy("block").applyInArrow(document_spans(size, place_type(ranges)), "doc_id long, text_key long, starts array<long>, stops array<long>"))


def remove_repeats(docs: DataFrame, size: int = 35, ranges: int | None = None) -> DataFrame:
    """One row per row of `docs`: `doc_id`, `n_words`, `n_removed`, `removed` (intervals of words) and `kept_text`.

    `kept_text` holds the words that stay, joined by single spaces.
    """
    keyed = docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("text_key"))
    spans = (stored(repeated_spans(keyed, size, ranges), "repeated-spans")
             .groupBy(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"))
             .agg(F.sort_array(F.flatten(F.collect_list(F.arrays_zip("starts", "stops")))).alias("spans")))
    both = keyed.join(spans, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_key") == F.col("_key")), "left")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for doc_id, text, spans in zip(*(batch[c].to_pylist() for c in ("doc_id", "text", "spans")), strict=True):
                words = (text or "").encode().split()
                n, removed, kept, at = len(words), [], [], 0
                if spans:
                    starts, stops = merged(*(np.array([s[k] for s in spans]) for k in ("starts", "stops")))
                    removed = list(zip(starts.tolist(), stops.tolist()))
                for start, stop in removed:
                    kept += words[at:start]
                    at = stop
                kept += words[at:]
                out.append((doc_id, n, n - len(kept), [{"start": a, "stop": b} for a, b in removed], b" ".join(kept).decode()))
            span = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))
            types = [pa.int64(), pa.int64(), pa.int64(), span, pa.string()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out) if out else [[]] * 5, types)],
                                             ["doc_id", "n_words", "n_removed", "removed", "kept_text"])

    return both.select("doc_id", "text", "spans").mapInArrow(
        cut, "doc_id long, n_words long, n_removed long, removed array<struct<start: long, stop: long>>, kept_text string")
