"""Ranked search for many queries at once, sharing the sums that queries have in common.

A document's score for an item is the sum of its terms' weights, damped by the
document's length, over the item's different terms. Many items share terms, and often
the same several terms, so the sums are planned first: terms that always occur together
form one node, then the pair of nodes that most items share becomes a node of its own,
until no two items share a pair. The result is a graph without cycles in which every
node's partial score is computed once for a block of documents, and every item adds up
the few nodes that are left to it (multi-query evaluation by common subexpressions).
Scores are whole numbers, so the order of additions does not matter.

Each document is split into terms once; what is stored are the counts of terms that
some item asks for, from which document frequencies and scores follow. Every task keeps
the best `k` documents of each item, so little is shuffled whatever the number of
documents. Items are taken in groups of about `ITEMS`, whose vocabulary is all that
tasks are sent.

Terms are runs of letters, digits and characters outside ASCII, with A-Z in lower case.
A null text has no terms. Item rows with one id form one item with the terms of all of
them. Repeated document rows count and are ranked each. Documents without an id count
in the statistics but are not listed, and items without any term have no rows. Empty
tables give an empty result. Columns other than the ids and texts are not read.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stageflow.llm.storage import stored

#: Items searched together, on average.
ITEMS = 1000
#: Partial scores held at once by a task.
CELLS = 8_000_000
#: Maps bytes of UTF-8 so that splitting at blanks gives the terms.
TERM_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()


def terms_of(text: str | None) -> list[bytes]:
    """All terms of a text, in order, with repeats."""
    return (text or "").encode().translate(TERM_BYTES).split()


def shared_sums(items: list[set[int]], terms: int) -> tuple[list[list[int]], list[list[int]]]:
    """Plan the sums of `items`, sets of term numbers below `terms`: the parts of each further node, and of each item.

    Node `terms + i` is the sum of the nodes in the i-th list, all of which come before it.
    """
    nodes: list[list[int]] = []
    holders: dict[int, set[int]] = defaultdict(set)
    for i, item in enumerate(items):
        for term in item:
            holders[term].add(i)
    together = defaultdict(list)
    for term, held in sorted(holders.items()):
        together[frozenset(held)].append(term)
    holders = {}
    for held, group in together.items():
        if len(group) > 1:
            nodes.append(group)
        holders[group[0] if len(group) == 1 else terms + len(nodes) - 1] = set(held)

    parts: list[set[int]] = [set() for _ in items]
    for node, held in holders.items():
        for i in held:
            parts[i].add(node)
    common = Counter()
    for part in parts:
        several = sorted(node for node in part if len(holders[node]) > 1)
        common.update((a, b) for j, a in enumerate(several) for b in several[j + 1:])
    heap = [(-n, pair) for pair, n in common.items() if n > 1]
    heapq.heapify(heap)
    while heap:
        n, (a, b) = heapq.heappop(heap)
        both = holders[a] & holders[b]
        if len(both) < -n:  # earlier sums have used up some of the pair
            if len(both) > 1:
                heapq.heappush(heap, (-len(both), (a, b)))
            continue
        node = terms + len(nodes)
        nodes.append([a, b])
        holders[a] -= both
        holders[b] -= both
        near = Counter()
        for i in both:
            parts[i] -= {a, b}
            near.update(parts[i])
            parts[i].add(node)
        holders[node] = both
        for other, n in near.items():
            if n > 1:
                heapq.heappush(heap, (-n, (other, node)))
    return nodes, [sorted(part) for part in parts]


def best_of(items: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the `k` highest scores of each item, ties by smaller id."""
    order = np.lexsort((ids, -scores, items))
    first = np.searchsorted(items[order], items[order])
    return order[np.arange(len(order)) - first < k]


def search(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The `k` highest-scoring documents of each item: `item_id`, `rank` (from 1), `doc_id` and `score`.

    `docs` has `doc_id` and `text`, `items` has `item_id` and `text`.
    """
    asked = items.select(F.col("item_id").cast("long"), F.col("text").cast("string"))
    groups = max(1, math.ceil(asked.count() / ITEMS))
    group = F.pmod(F.xxhash64("item_id"), F.lit(groups))
    found = [_search(docs, asked.filter(group == g), k) for g in range(groups)]
    return reduce(DataFrame.unionByName, found)


def _search(docs: DataFrame, items: DataFrame, k: int) -> DataFrame:
    terms_by_item = defaultdict(set)
    for row in items.collect():
        terms_by_item[row.item_id].update(terms_of(row.text))
    vocabulary = {t: i for i, t in enumerate(sorted(set().union(*terms_by_item.values())))}
    names = [i for i, terms in terms_by_item.items() if terms]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                found = terms_of(text.as_py())
                if found:
                    counts = Counter(found)
                    asked = counts.keys() & vocabulary.keys()
                    rows.append((doc_id, len(found), [vocabulary[t] for t in asked], [counts[t] for t in asked]))
            types = [pa.int64(), pa.int64(), pa.list_(pa.int32()), pa.list_(pa.int64())]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 4, types)],
                                             ["doc_id", "length", "terms", "counts"])

    counted = stored(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        count, "doc_id long, length long, terms array<int>, counts array<long>"), "term-counts")
    n_docs, all_terms = counted.agg(F.count("*"), F.coalesce(F.sum("length"), F.lit(0))).first()
    frequency = np.zeros(len(vocabulary))
    # At most one row for each term that the items ask for.
    for term, n in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        frequency[term] = n
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(df) + 1))) for df in frequency], dtype=np.int64)
    nodes, parts = shared_sums([{vocabulary[t] for t in terms_by_item[i]} for i in names], len(vocabulary))

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at_once = max(1, CELLS // (len(vocabulary) + len(nodes) + len(parts) + 1))
        best = tuple(np.zeros(0, dtype=np.int64) for _ in range(3))
        least = np.ones(len(parts), dtype=np.int64)  # what a document must reach to be listed
        for batch in batches:
            for start in range(0, batch.num_rows, at_once):
                block = batch.slice(start, at_once)
                ids = block["doc_id"].to_numpy(zero_copy_only=False)
                length = block["length"].to_numpy(zero_copy_only=False)
                damping = 10 + 90 * length * n_docs // all_terms
                at = np.repeat(np.arange(len(ids)), pa.compute.list_value_length(block["terms"]).to_numpy(zero_copy_only=False))
                term = block["terms"].flatten().to_numpy(zero_copy_only=False)
                tf = block["counts"].flatten().to_numpy(zero_copy_only=False)
                partial = np.zeros((len(vocabulary) + len(nodes), len(ids)), dtype=np.int64)
                partial[term, at] = weights[term] * (1_000_000_000 * tf // (1000 * tf + 8 * damping[at]))
                for node, of in enumerate(nodes, len(vocabulary)):
                    partial[of].sum(axis=0, out=partial[node])
                scores = np.stack([partial[of].sum(axis=0) for of in parts])
                item, doc = np.nonzero(scores >= least[:, None])
                joined = [np.concatenate(c) for c in zip(best, (item, ids[doc], scores[item, doc]))]
                keep = best_of(*joined, k)
                best = tuple(c[keep] for c in joined)
                full = np.flatnonzero(np.bincount(best[0], minlength=len(parts)) >= k)
                least[full] = best[2][np.searchsorted(best[0], full, side="right") - 1]
        yield pa.RecordBatch.from_arrays([pa.array([names[i] for i in best[0]], pa.int64()), pa.array(best[1]), pa.array(best[2])],
                                         ["item_id", "doc_id", "score"])

    schema = "item_id long, doc_id long, score long"
    if not names:
        return docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    place = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return (counted.filter("doc_id is not null").mapInArrow(rank, schema)
            .withColumn("rank", place).filter(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score"))
