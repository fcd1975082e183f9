"""Near-duplicate documents by SimHash fingerprints, searched with vantage-point trees.

Texts are lower-cased (A-Z), split at ASCII white space and cut into word
shingles; a fingerprint bit is set where more than half of the shingles' 64-bit
hashes have it set. Two documents are linked when their fingerprints differ in
at most `distance` bits, and grouped with all documents reachable over links.

Distinct fingerprints are dealt to shards by the top of a vantage-point tree: at
each node a fingerprint goes left or right by its Hamming distance from the
node's vantage point. A linked pair that a node would part has, by the triangle
inequality, its left member within `distance` of the boundary, so such members
also visit the right side. Every linked pair thus meets in at least one shard,
where the same rule splits further until few enough are left to compare.

Null and empty texts have fingerprint zero and are linked like any other.
Repeated rows share a fingerprint. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stageflow.llm.components import connected_components
from stageflow.llm.storage import chosen_rows, stored

HASH_SEED = 42
#: Fingerprints of which the top of the tree is built; it only steers the balance of the shards.
TREE_SAMPLE = 200_000
#: Fingerprints compared with each other directly once a tree has split them this far.
LEAF = 1024


def fingerprint(text: str | None, shingle: int) -> int:
    """The 64-bit SimHash of a text as an unsigned number."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    grams = map(b" ".join, zip(*(words[i:] for i in range(shingle)))) if len(words) > shingle else [b" ".join(words)]
    # A seed given by name takes longer to pass than the hash takes.
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, grams, repeat(HASH_SEED)), dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at:at + (1 << 16)]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<u8")[0])


def text_md5() -> Column:
    """A digest that tells apart texts without an id or with a shared one."""
    return F.unhex(F.md5(F.coalesce("text", F.lit(""))))


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """`doc_id`, `text_md5` and `bits` (the fingerprint as a signed long) of every row."""
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.array([fingerprint(t, shingle) for t in batch["text"].to_pylist()], dtype="<u8").view("<i8")
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["text_md5"], pa.array(bits)], ["doc_id", "text_md5", "bits"])

    return docs.select(F.col("doc_id").cast("long"), text_md5().alias("text_md5"), "text").mapInArrow(
        hashed, "doc_id long, text_md5 binary, bits long")


def vantage_tree(sample: np.ndarray, depth: int, seed: int = 0) -> list[tuple[int, int]]:
    """The top of a vantage-point tree as a heap: (vantage point, radius) of node i, children 2i+1 and 2i+2."""
    nodes: list[tuple[int, int]] = []
    rng = np.random.default_rng(seed)
    level = [sample]
    for _ in range(depth):
        below = []
        for members in level:
            point = int(rng.choice(members if len(members) else sample))
            away = np.bitwise_count(members ^ np.uint64(point)) if len(members) else np.array([32])
            radius = int(np.median(away))
            nodes.append((point, radius))
            near = away <= radius
            below += [members[near], members[~near]] if len(members) else [members, members]
        level = below
    return nodes


def shards_of(bits: np.ndarray, tree: list[tuple[int, int]], distance: int) -> tuple[np.ndarray, np.ndarray]:
    """(index into bits, shard) for every shard that a fingerprint lives in or visits."""
    index, node = np.arange(len(bits)), np.zeros(len(bits), dtype=np.int64)
    points = np.array([p for p, _ in tree], dtype=np.uint64)
    radii = np.array([r for _, r in tree], dtype=np.int64)
    for _ in range((len(tree) + 1).bit_length() - 1):
        away = np.bitwise_count(bits[index] ^ points[node]).astype(np.int64)
        left = away <= radii[node]
        right = away > radii[node] - distance
        index = np.concatenate([index[left], index[right]])
        node = np.concatenate([2 * node[left] + 1, 2 * node[right] + 2])
    return index, node


def balanced_tree(sample: np.ndarray, n: int, shard_size: int, distance: int) -> list[tuple[int, int]]:
    """A tree deep enough that `n` fingerprints like `sample` fill shards of about `shard_size`, visitors included.

    It stops where a further level would add visitors to the shards rather than make them smaller.
    """
    tree: list[tuple[int, int]] = []
    largest = n
    while len(sample) and largest > shard_size:
        deeper = vantage_tree(sample, len(tree).bit_length() + 1)
        shares = np.bincount(shards_of(sample, deeper, distance)[1]) / len(sample)
        # Shards with few members of the sample are told apart by chance only.
        if shares.max() * n > 0.95 * largest or (shares.max() * len(sample) < 20 and len(sample) < n):
            break
        tree, largest = deeper, shares.max() * n
    return tree


def linked(bits: np.ndarray, distance: int, seed: int = 0) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links (a, b) that connect just what lies within `distance` among `bits`, as stars rather than all pairs."""
    stack = [np.unique(bits)]
    rng = np.random.default_rng(seed)
    while stack:
        members = stack.pop()
        if len(members) > LEAF:
            away = np.bitwise_count(members ^ rng.choice(members)).astype(np.int64)
            radius = int(np.median(away))
            left, right = members[away <= radius], members[away > radius - distance]
            # Members all close together can't be parted; they are compared in blocks instead.
            if max(len(left), len(right)) < 0.9 * len(members):
                stack += [left, right]
                continue
        label = groups(members, distance)
        moved = label != np.arange(len(members))
        if moved.any():
            yield members[moved], members[label[moved]]


def alike_in_part(members: np.ndarray, distance: int) -> np.ndarray:
    """Where the members are that could lie within `distance` bits of another one.

    If the bits are cut into `distance` + 1 parts, two such members have at least one part in common.
    """
    alike = np.zeros(len(members), dtype=bool)
    for part in np.array_split(np.arange(64, dtype=np.uint64), distance + 1):
        _, value, n = np.unique(members & (np.uint64(1) << part).sum(dtype=np.uint64), return_inverse=True, return_counts=True)
        alike |= n[value] > 1
    return np.flatnonzero(alike)


def groups(members: np.ndarray, distance: int, cells: int = 1 << 20) -> np.ndarray:
    """For each member the index of the first one reachable over links of at most `distance` bits.

    At most about `cells` pairs are compared at once, which bounds the memory.
    """
    block = max(1, cells // max(1, len(members)))

    def near(rows: np.ndarray, others: np.ndarray) -> np.ndarray:
        return np.bitwise_count(members[rows, None] ^ members[None, others]) <= distance

    alike = alike_in_part(members, distance)
    active = np.concatenate([rows[near(rows, alike).sum(1) > 1] for rows in np.array_split(alike, len(alike) // block + 1)])
    label = np.arange(len(members))
    while len(active):
        new = label.copy()
        for rows in np.array_split(active, len(active) // block + 1):
            new[rows] = np.where(near(rows, active), label[active], len(members)).min(1)
        new = new[new]
        if (new == label).all():
            break
        label = new
    return label


def near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 3, shard_size: int = 100_000) -> DataFrame:
    """One row per row of `docs`: `doc_id`, `text_md5`, `bits` (fingerprint as a signed long), `component_id` and `group_bits`.

    `component_id` is the smallest `doc_id` of the group, the document's own if
    it is alone. `group_bits`, a fingerprint, tells groups apart even where ids
    are missing or shared. `shard_size` is about how many distinct fingerprints a shard gets.
    """
    prints = stored(fingerprints(docs, shingle), "fingerprints")
    # Copies share a fingerprint, so however many there are, one row goes on.
    distinct = prints.groupBy("bits").agg(F.min("doc_id").alias("first_id"))
    n = distinct.count()
    sample = distinct.select("bits").sample(min(1.0, TREE_SAMPLE / n), seed=1).collect() if n > shard_size else []
    tree = balanced_tree(np.array(sorted(r[0] for r in sample), dtype=np.int64).view(np.uint64), n, shard_size, distance)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = batch["bits"].to_numpy().view(np.uint64)
            index, shard = shards_of(bits, tree, distance)
            yield pa.RecordBatch.from_arrays([pa.array(shard), pa.array(bits[index].view(np.int64))], ["shard", "bits"])

    def link(table: pa.Table) -> pa.Table:
        found = list(linked(table["bits"].to_numpy().view(np.uint64), distance))
        ends = [np.concatenate([f[i] for f in found]) if found else np.array([], dtype=np.uint64) for i in (0, 1)]
        return pa.table({"a": ends[0].view(np.int64), "b": ends[1].view(np.int64)})

    links = (distinct.select("bits").mapInArrow(deal, "shard long, bits long")
             .groupBy("shard").applyInArrow(link, "a long, b long"))
    roots = connected_components(links)
    named = distinct.join(roots, distinct["bits"] == roots["node"], "left").select(
        "bits", "first_id", F.coalesce("root", "bits").alias("root"))
    named = stored(named, "groups")
    least = named.groupBy("root").agg(F.min("first_id").alias("component_id"))
    # Stored, so that the last join has plain inputs, whose large groups of copies adaptive execution can split.
    named = stored(named.join(least, "root").select("bits", "component_id", F.col("root").alias("group_bits")), "groups")
    return prints.join(named, "bits").select("doc_id", "text_md5", "bits", "component_id", "group_bits")


def one_of_each(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """One row of `docs` for each group in `groups`, with all its columns.

    That with the smallest `doc_id` stays, one without an id only if no row of the
    group has one; among texts that share this id, that with the smallest digest.
    """
    texts = groups.filter(F.col("doc_id").eqNullSafe(F.col("component_id"))).groupBy("group_bits", "doc_id", "text_md5").agg(F.count("*").alias("n"))
    heads = texts.groupBy("group_bits").agg(F.min(F.struct(F.col("text_md5").alias("digest"), "doc_id", "n")).alias("head"))
    return chosen_rows(docs, heads.select("head.*"), text_md5())
