"""Finding stretches of words that repeat with a fixed period, and cutting them to one period.

A run is a stretch of consecutive words of one document in which words `period` apart
are identical, that no neighbouring word extends. Each run ends in a branching square:
a passage that follows itself directly, but whose next word differs from the word
before it one period back. Such squares are read off an enhanced suffix array (suffix
order, its inverse and the lengths of common prefixes). All suffixes that share their
first d words form an interval of the order; a square of period d at word i needs i
and i + d in one interval of depth d but in different children of it. So it is enough
to look one depth ahead of and behind every suffix outside the interval's largest child
(Stoye and Gusfield, "Simple and flexible detection of contiguous repeats using a suffix
tree"). Moving a square to the left, word by word, gives its run.

Many documents are worked on at once as one long sequence whose words count as
different in different documents, so no repeat crosses a border. Every document stays
in one task; a document of a million words takes about 200 MB there.

A null text has no words and no runs. Repeated rows each have their result. An empty
table gives an empty result. Columns other than `doc_id` and `text` are not read.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bytes of text whose suffixes are sorted together.
TEXT_BYTES = 2_000_000
RUNS_SQL = "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed_text string"


def suffix_order(words: np.ndarray, depth: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """Suffixes sorted by their first words (more than `depth` of them), and ranks by the first 1, 2, 4, ... words.

    Suffixes that are equal that far share a rank, the first place of their group. Each
    pass doubles the words compared and sorts only suffixes that still share a rank.
    """
    n = len(words)
    order = np.argsort(words)
    new = np.concatenate([[True], words[order][1:] != words[order][:-1]])
    rank = np.full(n + 1, -1, dtype=np.int64)  # the empty suffix comes first
    rank[order] = np.maximum.accumulate(np.where(new, np.arange(n), 0))
    levels = [rank.astype(np.int32)]
    places = np.flatnonzero(~(new & np.concatenate([new[1:], [True]])))
    length = 1
    while length <= depth and len(places):
        suffixes = order[places]
        key = rank[suffixes] * (n + 1) + rank[suffixes + length] + 1
        by = np.argsort(key)
        key, suffixes = key[by], suffixes[by]
        order[places] = suffixes
        new = np.concatenate([[True], key[1:] != key[:-1]])
        rank[suffixes] = np.maximum.accumulate(np.where(new, places, 0))
        levels.append(rank.astype(np.int32))
        places = places[~(new & np.concatenate([new[1:], [True]]))]
        length *= 2
    return order, levels


def common_prefixes(levels: list[np.ndarray], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Number of first words that suffixes `a[i]` and `b[i]` share, as far as the ranks tell."""
    start = a
    for k in reversed(range(len(levels))):
        step = (levels[k][a] == levels[k][b]).astype(np.int64) << k
        a, b = a + step, b + step
    return a - start


def intervals(shared: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each border between suffixes that share 1 to `depth` words: the border, and the interval [left, right) it divides.

    `shared[k]` counts the words shared by the suffixes in places k - 1 and k. The interval
    reaches to the next smaller value on each side, found by steps of halving width.
    """
    at = np.flatnonzero((shared > 0) & (shared <= depth))
    lows = [shared]  # lows[k][i] is the least of shared[i : i + 2**k]
    zeros = np.flatnonzero(shared == 0)
    widest = int(np.diff(zeros).max(initial=1))
    while 2 << (len(lows) - 1) <= widest:
        half = 1 << (len(lows) - 1)
        lows.append(np.minimum(lows[-1][:-half], lows[-1][half:]))
    value, left, right = shared[at], at - 1, at + 1
    for k in reversed(range(len(lows))):
        back = np.maximum(left - (1 << k) + 1, 0)
        left = left - np.where(lows[k][back] >= value, 1 << k, 0)
        ahead = np.minimum(right, len(lows[k]) - 1)
        right = right + np.where(lows[k][ahead] >= value, 1 << k, 0)
    return at, left, right


def squares(words: np.ndarray, depth: int, repeats: int) -> set[tuple[int, int]]:
    """Branching squares (start, period) with a period of at most `depth` that `repeats` - 2 more periods precede."""
    order, levels = suffix_order(words, depth)
    rank, n = levels[-1], len(words)
    shared = np.zeros(n + 1, dtype=np.int64)
    alike = np.flatnonzero(levels[0][order[1:]] == levels[0][order[:-1]]) + 1
    shared[alike] = common_prefixes(levels, order[alike - 1], order[alike])
    border, left, right = intervals(shared, depth)
    wide = right - left >= repeats
    border, left, right = border[wide], left[wide], right[wide]
    if not len(border):
        return set()
    # Borders of one interval stand together, in order; they and its ends bound its children.
    by = np.argsort(left * (depth + 1) + shared[border], kind="stable")
    border, left, right = border[by], left[by], right[by]
    period = shared[border]
    first = np.concatenate([[True], (left[1:] != left[:-1]) | (period[1:] != period[:-1])])
    last = np.concatenate([first[1:], [True]])
    before = np.where(first, left, np.concatenate([[0], border[:-1]]))
    begin = np.concatenate([before, border[last]])
    end = np.concatenate([border, right[last]])
    interval = np.concatenate([np.cumsum(first) - 1, np.arange(last.sum())])
    by = np.lexsort((end - begin, interval))
    largest = np.concatenate([interval[by][1:] != interval[by][:-1], [True]])
    child = by[~largest]
    size = (end - begin)[child]
    of = np.repeat(interval[child], size)
    place = np.repeat(begin[child] - np.concatenate([[0], np.cumsum(size)[:-1]]), size) + np.arange(size.sum())
    suffix, period, low, high = order[place], period[last][of], left[last][of], right[last][of]

    def inside(start: np.ndarray) -> np.ndarray:
        held = rank[np.clip(start, 0, n)]
        return (start >= 0) & (held >= low) & (held < high)

    found = set()
    padded = np.append(words, -1)
    for start, other in ((suffix, suffix + period), (suffix - period, suffix - period)):
        hit = inside(other)
        for k in range(1, repeats - 1):
            hit &= inside(start - k * period)
        s, p = start[hit], period[hit]
        branching = padded[s + p] != padded[s + 2 * p]
        found.update(zip(s[branching].tolist(), p[branching].tolist()))
    return found


def moved_left(words: np.ndarray, start: int, period: int) -> int:
    """The first word from which all words up to `start` equal those one period later."""
    reach = 64
    while True:
        low = max(0, start - reach)
        differ = np.flatnonzero(words[low:start] != words[low + period:start + period])
        if len(differ):
            return low + int(differ[-1]) + 1
        if low == 0:
            return 0
        reach *= 2


def runs_of(words: np.ndarray, depth: int, min_length: int, min_periods: int) -> list[tuple[int, int, int]]:
    """Runs (start, length, period) of at least `min_length` words and `min_periods` periods, by start and period."""
    by_end: dict[int, list[tuple[int, int]]] = defaultdict(list)
    for start, period in sorted(squares(words, depth, min_periods), key=lambda s: s[1]):
        end = start + 2 * period
        # A multiple of a run's period finds the same run again.
        if not any(period % p == 0 and begin <= start for begin, p in by_end[end]):
            by_end[end].append((moved_left(words, start, period), period))
    return sorted((begin, end - begin, p) for end, found in by_end.items() for begin, p in found
                  if end - begin >= max(min_length, min_periods * p))


def find_runs(docs: DataFrame, min_length: int = 6, min_periods: int = 4) -> DataFrame:
    """One row per row of `docs`: `doc_id`, `n_words`, `runs` (start, length and period in words) and `collapsed_text`.

    `collapsed_text` holds the words that stay when every run keeps only its first
    period, joined by single spaces.
    """
    if min_periods < 2:
        raise ValueError("a run has at least two periods")

    def block(ids: list[int | None], texts: list[bytes]) -> pa.RecordBatch:
        split = [t.split() for t in texts]
        symbols, seen = [], 0
        for words in split:
            number: dict[bytes, int] = defaultdict()
            number.default_factory = number.__len__
            symbols.append(np.fromiter(map(number.__getitem__, words), dtype=np.int64, count=len(words)) + seen)
            seen += len(number)
        ends = np.cumsum([len(words) for words in split])
        depth = max(map(len, split)) // min_periods
        runs: list[list[tuple[int, int, int]]] = [[] for _ in split]
        if depth:
            for start, length, period in runs_of(np.concatenate(symbols), depth, min_length, min_periods):
                at = int(np.searchsorted(ends, start, side="right"))
                runs[at].append((start - int(ends[at]) + len(split[at]), length, period))
        rows = []
        for doc_id, words, own in zip(ids, split, runs, strict=True):
            kept, at = [], 0
            for cut, stop in sorted((start + period, start + length) for start, length, period in own):
                kept += words[at:max(at, cut)]
                at = max(at, stop)
            kept += words[at:]
            rows.append((doc_id, len(words), [{"start": s, "length": n, "period": p} for s, n, p in own], b" ".join(kept).decode()))
        run = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), [pa.int64(), pa.int64(), run, pa.string()])],
                                          ["doc_id", "n_words", "runs", "collapsed_text"])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, texts, held = [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                ids.append(doc_id.as_py())
                texts.append(text.as_buffer().to_pybytes() if text.is_valid else b"")
                held += len(texts[-1])
                if held >= TEXT_BYTES:
                    yield block(ids, texts)
                    ids, texts, held = [], [], 0
        if ids:
            yield block(ids, texts)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(find, RUNS_SQL)
