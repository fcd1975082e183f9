"""Growing regression forests level by level from histograms.

Feature values are replaced by the numbers of their bins, a byte each, and packed into
blocks of many rows. For each level of the trees, every task takes one block and some of
the trees, leads the block's rows down to their nodes, and adds up weights and labels per node
and bin. The histograms of all blocks together give the best split of each node. Their size
depends on the number of nodes, not of rows, and no row is stored once per tree.
If all rows fit into one block, a task grows its trees to the end, one after the other, and
counts only the smaller child of each node: the other child has the rest of the node's rows.

Finished trees become a `RandomForestRegressionModel`, so they are saved, loaded
and applied like any other forest of Spark.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from math import exp, factorial, prod

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stageflow.operators.materialize import materialize

#: Most rows of a block, about 90 MB with seven features.
BLOCK_ROWS = 6_000_000
#: Rows led down a tree at once for predictions, few enough for the processor's cache.
CHUNK_ROWS = 32_768
#: Rows added to histograms at once, more than above as each time costs a pass over all cells.
COUNTED_ROWS = 131_072
#: Levels that rows go down in one step: their nodes are the bits of one number.
TOP_LEVELS = 6
#: Most cells of a histogram that serves several features.
JOINED_CELLS = 65_536
#: Most bytes of histograms to shuffle at once.
SHUFFLED_BYTES = 4 * 1024 ** 3
#: Numbers kept of each node's best split: feature, bin, then rows and label sum on the left and on the right.
FOUND = 6
#: How often a bootstrap sample draws a row, for each of 65,536 equally likely numbers (Poisson with mean 1).
DRAWS = np.searchsorted(np.cumsum([exp(-1) / factorial(k) for k in range(9)]), (np.arange(65_536) + 0.5) / 65_536).astype(np.uint8)
#: The least numbers that draw a row once, twice and so on.
DRAW_STEPS = np.searchsorted(DRAWS, np.arange(1, DRAWS[-1] + 1)).astype(np.uint16)


def bin_edges(rows: DataFrame, n_features: int, bins: int) -> list[np.ndarray]:
    """Per feature of `x` the thresholds between its bins, in ascending order.

    With no more values than bins they lie midway between neighbouring values, else at quantiles.
    """
    def values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = [np.empty(0)] * n_features
        for batch in batches:
            x = _matrix(batch["x"], n_features)
            # One value more than there are bins tells that there are too many.
            seen = [s if len(s) > bins else np.unique(np.concatenate([s, x[:, i]]))[:bins + 1] for i, s in enumerate(seen)]
        yield pa.RecordBatch.from_pydict({"feature": pa.array(range(n_features), pa.int32()), "seen": pa.array([s.tolist() for s in seen], pa.list_(pa.float64()))})

    seen: list[set[float]] = [set() for _ in range(n_features)]
    for feature, some in rows.select("x").mapInArrow(values, "feature INT, seen ARRAY<DOUBLE>").collect():  # at most `bins` + 1 values each
        seen[feature].update(some)
    many = [i for i, s in enumerate(seen) if len(s) > bins]
    shares = [k / bins for k in range(1, bins)]
    quantiles = rows.agg(*[F.percentile_approx(F.col("x")[i], shares, 10_000) for i in many]).first() if many else []
    edges = [np.array(sorted(s)) for s in seen]
    edges = [(e[1:] + e[:-1]) / 2 for e in edges]
    for i, q in zip(many, quantiles):
        edges[i] = np.unique(q)
    return edges


def _matrix(column: pa.Array, n_features: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, n_features)


def pack_rows(rows: DataFrame, edges: list[np.ndarray], n_rows: int) -> DataFrame:
    """`x` and `y` of all rows as packed bin numbers and labels, one partition per block."""
    code = _code_type(edges)

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, y = _matrix(batch["x"], len(edges)), batch["y"].to_numpy(zero_copy_only=False)
            if np.isnan(y).any():
                raise ValueError("a label is null or NaN")
            codes = np.stack([np.searchsorted(e, x[:, i]) for i, e in enumerate(edges)]).astype(code)
            yield pa.RecordBatch.from_pydict({"codes": [codes.tobytes()], "labels": [y.astype(np.float64).tobytes()]})

    blocks = rows.mapInArrow(packed, "codes BINARY, labels BINARY").repartition(-(-n_rows // BLOCK_ROWS))
    return materialize(blocks.withColumn("block", F.spark_partition_id()))


def _code_type(edges: list[np.ndarray]) -> type:
    return np.uint8 if max(map(len, edges)) < 256 else np.uint16


def trees_at_once(blocks: DataFrame, edges: list[np.ndarray], trees: int, depth: int) -> int:
    """How many trees to grow together so that the histograms of a level, shuffled if there are several blocks, stay small."""
    n_blocks = blocks.rdd.getNumPartitions()
    size = 2 ** (depth - 1) * sum(len(e) + 1 for e in edges) * 16 * n_blocks
    return trees if n_blocks == 1 else max(1, min(trees, SHUFFLED_BYTES // size))


class Trees:
    """Complete binary trees as arrays, the children of node i at 2i + 1 and 2i + 2; below a leaf all rows go left."""

    def __init__(self, trees: int, depth: int):
        nodes = 2 ** (depth + 1) - 1
        self.feature = np.full((trees, nodes), -1, dtype=np.int16)
        self.cut = np.full((trees, nodes), np.iinfo(np.uint16).max, dtype=np.uint16)
        self.rows, self.labels = np.zeros((trees, nodes)), np.zeros((trees, nodes))

    def split(self, tree: int, level: int, found: np.ndarray) -> None:
        """Split the nodes of a level as `found` by `best_splits`."""
        first = 2 ** level - 1
        at = first + np.flatnonzero(found[0] >= 0)
        if level:
            at = at[self.feature[tree, (at - 1) // 2] >= 0]
        best = found[:, at - first]
        self.feature[tree, at], self.cut[tree, at] = best[0], best[1]
        for side in (0, 1):
            self.rows[tree, 2 * at + 1 + side], self.labels[tree, 2 * at + 1 + side] = best[2 + 2 * side], best[3 + 2 * side]
        if not level:
            self.rows[tree, 0], self.labels[tree, 0] = found[2, 0] + found[4, 0], found[3, 0] + found[5, 0]

    def numbers(self, tree: int) -> np.ndarray:
        """All that is known of a tree, to be set with `set_tree`."""
        return np.stack([self.feature[tree], self.cut[tree], self.rows[tree], self.labels[tree]])

    def set_tree(self, tree: int, numbers: np.ndarray) -> None:
        self.feature[tree], self.cut[tree], self.rows[tree], self.labels[tree] = numbers


def joined(codes: np.ndarray, widths: list[int], most: int) -> list[tuple[list[int], np.ndarray]]:
    """Features in groups with one bin number each for all features of the group, at most `most` different ones if it has several."""
    groups: list[list[int]] = []
    for i in sorted(range(len(widths)), key=widths.__getitem__, reverse=True):
        fits = [g for g in groups if prod(widths[f] for f in g) * widths[i] <= most]
        if fits:
            fits[0].append(i)
        else:
            groups.append([i])
    out = []
    for group in groups:
        code = codes[group[0]].astype(np.uint16)
        for i in group[1:]:
            code = code * np.uint16(widths[i]) + codes[i]
        out.append((group, code))
    return out


def reachable(feature: np.ndarray, cut: np.ndarray, level: int, widths: list[int]) -> list[np.ndarray]:
    """Per feature and bin the nodes of `level`, a bit each, that rows in this bin may come to; all features together leave one."""
    nodes = 2 ** level
    bits = [np.full(w, 2 ** nodes - 1, dtype=np.uint64) for w in widths]
    for i, (f, c) in enumerate(zip(feature[:nodes - 1].tolist(), cut[:nodes - 1].tolist())):
        depth = (i + 1).bit_length() - 1
        half = nodes >> depth + 1
        left = (2 ** half - 1) << 2 * half * (i + 1 - 2 ** depth)
        right, c = left << half, c if f >= 0 else widths[0]
        bits[max(f, 0)][:c + 1] &= np.uint64(2 ** 64 - 1 - right)
        bits[max(f, 0)][c + 1:] &= np.uint64(2 ** 64 - 1 - left)
    return bits


def quarter_steps(labels: np.ndarray) -> tuple[float, np.ndarray] | None:
    """The least label and how many quarters each label lies above it, if these are whole numbers."""
    if not len(labels):
        return None
    least = float(labels.min())
    steps = (labels - least) * 4
    return (least, steps) if steps.max() < 2 ** 31 and (least * 4).is_integer() and (steps == np.floor(steps)).all() else None


def bootstrap_draws(seed: int, tree: int, block: int, n_rows: int) -> np.ndarray:
    """How often the sample of a tree draws each row of a block."""
    numbers = np.random.default_rng([seed, tree, block]).bit_generator.random_raw(-(-n_rows // 4)).view(np.uint16)
    drawn = np.zeros(n_rows, np.uint8)
    for at in range(0, n_rows, COUNTED_ROWS):  # comparing is faster than looking up, as long as rows stay in the processor's cache
        part = drawn[at:at + COUNTED_ROWS]
        own = numbers[at:at + len(part)]
        for step in DRAW_STEPS:
            part += own >= step
    return drawn


def counted_values(labels: np.ndarray, quarters: tuple[float, np.ndarray] | None, drawn: np.ndarray) -> tuple[tuple[np.ndarray, ...], float | None]:
    """What to add up of each row for its number and its label, and the unit that rows count in if one number holds both."""
    if quarters:
        # A double holds a number of rows and a sum of quarters exactly, each in digits of its own.
        n_rows = int(drawn.sum(dtype=np.int64))
        digits = (n_rows * int(quarters[1].max())).bit_length()
        if digits + n_rows.bit_length() <= 53:
            return (2.0 ** digits + quarters[1],), 2.0 ** digits
    return (np.ones(len(labels)), labels), None


def per_feature(groups: list[list[int]], totals: list[np.ndarray], unit: float | None, least: float, nodes: int, widths: list[int]) -> list[np.ndarray]:
    """Rows and label sums per node and bin of each feature, from the joint histograms of `groups`."""
    out: list[np.ndarray] = [np.empty(0)] * len(widths)
    for group, total in zip(groups, totals):
        if unit:
            rows = np.floor(total[0] / unit)
            total = np.stack([rows, (total[0] - rows * unit) / 4 + rows * least])
        total = total.reshape(2, nodes, *[widths[f] for f in group])
        for i, f in enumerate(group):
            out[f] = total.sum(axis=tuple(2 + j for j in range(len(group)) if j != i))
    return out


def histograms(codes: np.ndarray, groups: list[tuple[list[int], np.ndarray]], labels: np.ndarray, quarters: tuple[float, np.ndarray] | None,
               drawn: np.ndarray, feature: np.ndarray, cut: np.ndarray, level: int, widths: list[int]) -> np.ndarray:
    """Per feature, node of the level and bin: how many rows are there, then the sums of their labels.

    Rows go down the upper levels in one step, by the nodes that their bins leave. `groups` come from
    `joined`, so that few histograms serve all features, and `quarters` from `quarter_steps`.
    """
    nodes, top = 2 ** level, min(level, TOP_LEVELS)
    bits = reachable(feature, cut, top, widths)
    ways = [reduce(lambda a, f: (a[:, None] & bits[f]).ravel(), group[1:], bits[group[0]]) for group, _ in groups]
    sizes = [prod(widths[f] for f in group) for group, _ in groups]
    values, unit = counted_values(labels, quarters, drawn)
    totals = [np.zeros((len(values), nodes * size)) for size in sizes]
    feature = np.maximum(feature, 0).astype(np.int64)
    for at in range(0, len(labels), COUNTED_ROWS):
        part = slice(at, at + COUNTED_ROWS)
        taken = np.flatnonzero(drawn[part])
        times = drawn[part].take(taken, mode="wrap")
        weights = [times * v[part].take(taken, mode="wrap") for v in values]
        own = [code[part].take(taken, mode="wrap") for _, code in groups]
        node = None
        if top:
            left = ways[0].take(own[0], mode="wrap")
            for way, o in zip(ways[1:], own[1:]):
                left &= way.take(o, mode="wrap")
            # One bit is left; below it are as many bits as nodes stand before its node.
            node = np.bitwise_count(left - np.uint64(1)).astype(np.int64)
        if level > top:
            flat, place = codes[:, part].take(taken, axis=1, mode="wrap").ravel(), np.arange(len(left))
            start = feature * len(left)
            node += 2 ** top - 1
            for _ in range(level - top):
                right = flat.take(start.take(node, mode="wrap") + place, mode="wrap") > cut.take(node, mode="wrap")
                node += node
                node += right
                node += 1
            node -= nodes - 1
        for total, size, o in zip(totals, sizes, own):
            cell = o if node is None else node * size + o
            for t, w in zip(total, weights):
                t += np.bincount(cell, w, nodes * size)
    found = per_feature([group for group, _ in groups], totals, unit, quarters[0] if quarters else 0.0, nodes, widths)
    return np.concatenate([f.ravel() for f in found])


def grow_tree(codes: np.ndarray, labels: np.ndarray, quarters: tuple[float, np.ndarray] | None, drawn: np.ndarray, depth: int, widths: list[int]) -> Trees:
    """A whole tree on the rows of one block. Sums of quarters are exact, so for such labels one child of a node tells the other's."""
    tree = Trees(1, depth)
    if not quarters:
        for level in range(depth):
            above, groups = 2 ** level - 1, joined(codes, widths, JOINED_CELLS >> level)
            found = histograms(codes, groups, labels, None, drawn, tree.feature[0, :above], tree.cut[0, :above], level, widths)
            tree.split(0, level, best_splits(found, level, widths))
        return tree
    taken = np.flatnonzero(drawn)
    values, unit = counted_values(labels, quarters, drawn)
    times, parts = drawn.take(taken, mode="wrap"), []
    weights = [times * v.take(taken, mode="wrap") for v in values]
    for at in range(0, len(taken), COUNTED_ROWS):
        own = codes.take(taken[at:at + COUNTED_ROWS], axis=1, mode="wrap")
        parts.append((own, [w[at:at + COUNTED_ROWS] for w in weights], np.zeros(own.shape[1], np.int64)))
    sums: list[np.ndarray] = []
    for level in range(depth):
        nodes = max(2 ** level // 2, 1)  # whose rows are counted: the root, then one child of each node above
        totals: list[np.ndarray] = []
        if level:
            above = slice(nodes - 1, 2 * nodes - 1)
            feature, cut = tree.feature[0, above].astype(np.int64), tree.cut[0, above]
            rows = tree.rows[0, 2 * nodes - 1:4 * nodes - 1].reshape(-1, 2)
            smaller = np.where(feature >= 0, rows[:, 1] < rows[:, 0], 2).astype(np.uint8)  # 2: a leaf, of which no row is counted
            feature = np.maximum(feature, 0)
        for own, weight, node in parts:
            if level:
                at = (feature * len(node)).take(node, mode="wrap")
                at += np.arange(len(node))
                right = own.ravel().take(at, mode="wrap") > cut.take(node, mode="wrap")
                counted = np.flatnonzero(right == smaller.take(node, mode="wrap"))
                parent, own, weight = node.take(counted, mode="wrap"), own.take(counted, axis=1, mode="wrap"), [w.take(counted, mode="wrap") for w in weight]
                node += node
                node += right
            groups = joined(own, widths, JOINED_CELLS // nodes)
            totals = totals or [np.zeros((len(values), nodes * prod(widths[f] for f in group))) for group, _ in groups]
            for total, (_, code) in zip(totals, groups):
                size = total.shape[1] // nodes
                cell = parent * size + code if level else code
                for t, w in zip(total, weight):
                    t += np.bincount(cell, w, len(t))
        found = per_feature([group for group, _ in groups], totals, unit, quarters[0], nodes, widths)
        if level:
            second = (smaller == 1)[:, None]
            rest = [s - f for s, f in zip(sums, found)]
            found = [np.stack([np.where(second, r, f), np.where(second, f, r)], axis=2).reshape(2, 2 * nodes, -1) for f, r in zip(found, rest)]
        sums = found
        tree.split(0, level, best_splits(np.concatenate([s.ravel() for s in sums]), level, widths))
    return tree


def best_splits(sums: np.ndarray, level: int, widths: list[int]) -> np.ndarray:
    """For each node of the level the split that lowers the squared error most (see FOUND); feature -1 if none does."""
    nodes, at = 2 ** level, 0
    found, best = np.full((FOUND, nodes), -1.0), None
    for number, width in enumerate(widths):
        n, s = np.cumsum(sums[at:at + 2 * nodes * width].reshape(2, nodes, width), axis=2)
        at += 2 * nodes * width
        all_n, all_s = n[:, -1:], s[:, -1:]
        if best is None:
            best = (all_s ** 2 / np.maximum(all_n, 1))[:, 0] * (1 + 1e-12)
            found[2:] = all_n[:, 0], all_s[:, 0], np.zeros(nodes), np.zeros(nodes)
        valid = (n > 0) & (n < all_n)
        score = np.where(valid, s ** 2 / np.maximum(n, 1) + (all_s - s) ** 2 / np.maximum(all_n - n, 1), -1.0)
        cut = score.argmax(axis=1)
        node = np.flatnonzero(score[np.arange(nodes), cut] > best)
        cut = cut[node]
        best[node] = score[node, cut]
        left_n, left_s = n[node, cut], s[node, cut]
        found[:, node] = np.full(len(node), number), cut, left_n, left_s, all_n[node, 0] - left_n, all_s[node, 0] - left_s
    return found


def _block_rows(batches: Iterator[pa.RecordBatch], code: type, n_features: int) -> tuple[np.ndarray, np.ndarray, int, int] | None:
    """Bin numbers and labels of a block, then the numbers of the task's part of the trees and of the block."""
    pieces = [r for batch in batches for r in batch.to_pylist()]
    if not pieces:
        return None
    codes = np.concatenate([np.frombuffer(r["codes"], code).reshape(n_features, -1) for r in pieces], axis=1)
    return codes, np.concatenate([np.frombuffer(r["labels"]) for r in pieces]), pieces[0]["part"], pieces[0]["block"]


def grow(blocks: DataFrame, edges: list[np.ndarray], trees: int, depth: int, seed: int, bootstrap: bool) -> Trees:
    """Grow `trees` trees on packed rows: each in one task if there is one block, else all of them one level at a time."""
    sc = blocks.sparkSession.sparkContext
    n_blocks = blocks.rdd.getNumPartitions()
    widths, code = [len(e) + 1 for e in edges], _code_type(edges)
    # With several blocks the tasks seldom share out evenly, so there are more and shorter ones.
    groups = min(trees, -(-(2 if n_blocks == 1 else 6) * sc.defaultParallelism // n_blocks))
    tasks = reduce(DataFrame.union, [blocks.withColumn("part", F.lit(g)) for g in range(groups)])
    forest = Trees(trees, depth)

    def draws(tree: int, block: int, n_rows: int) -> np.ndarray:
        return bootstrap_draws(seed, tree, block, n_rows) if bootstrap else np.ones(n_rows, np.uint8)

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if rows := _block_rows(batches, code, len(widths)):
            codes, labels, part, block = rows
            quarters = quarter_steps(labels)
            for tree in range(part, trees, groups):
                yield _row(tree, grow_tree(codes, labels, quarters, draws(tree, block, len(labels)), depth, widths).numbers(0))

    if n_blocks == 1:
        for tree, numbers in tasks.mapInArrow(whole, "tree INT, numbers BINARY").collect():  # four numbers per node
            forest.set_tree(tree, np.frombuffer(numbers).reshape(4, -1))
        return forest
    for level in range(depth):
        shared = sc.broadcast((forest.feature[:, :2 ** level - 1], forest.cut[:, :2 ** level - 1]))

        def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            if rows := _block_rows(batches, code, len(widths)):
                codes, labels, part, block = rows
                joint, quarters = joined(codes, widths, JOINED_CELLS >> level), quarter_steps(labels)
                for tree in range(part, trees, groups):
                    yield _row(tree, histograms(codes, joint, labels, quarters, draws(tree, block, len(labels)),
                                                shared.value[0][tree], shared.value[1][tree], level, widths))

        def chosen(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums = sum(np.frombuffer(v.as_buffer()) for batch in batches for v in batch["numbers"])
            yield _row(key[0].as_py(), best_splits(sums, level, widths))

        found = tasks.mapInArrow(summed, "tree INT, numbers BINARY").groupBy("tree").applyInArrow(chosen, "tree INT, numbers BINARY")
        for tree, numbers in found.collect():  # six numbers per node
            forest.split(tree, level, np.frombuffer(numbers).reshape(FOUND, -1))
        shared.destroy()
    return forest


def _row(tree: int, numbers: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({"tree": pa.array([tree], pa.int32()), "numbers": pa.array([numbers.tobytes()], pa.binary())})


def _struct(columns: dict[str, pa.Array]) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(columns.values()), names=list(columns))


def _lists(lengths: np.ndarray, values: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(lengths)]), pa.int32()), pa.array(values))


def _nodes(forest: Trees, edges: list[np.ndarray]) -> pa.Table:
    """The nodes of all trees in the columns of a saved forest; of variances only their drops are known."""
    tables = []
    for tree, (feature, cut, rows, labels) in enumerate(zip(forest.feature, forest.cut, forest.rows, forest.labels)):
        at = np.flatnonzero(rows > 0)
        inner, number = feature[at] >= 0, np.cumsum(rows > 0) - 1
        left = np.where(inner, 2 * at + 1, 0)
        n, s = rows[at], labels[at]
        drop = (labels[left] ** 2 / np.maximum(rows[left], 1) + labels[left + 1] ** 2 / np.maximum(rows[left + 1], 1) - s ** 2 / n) / n
        threshold = np.array([edges[f][c] for f, c in zip(feature[at][inner], cut[at][inner])], dtype=np.float64)
        split = {"featureIndex": pa.array(feature[at], pa.int32()), "leftCategoriesOrThreshold": _lists(inner.astype(np.int32), threshold),
                 "numCategories": pa.array(np.full(len(at), -1), pa.int32())}
        data = {"id": pa.array(number[at], pa.int32()), "prediction": pa.array(s / n), "impurity": pa.array(np.full(len(at), np.nan)),
                "impurityStats": _lists(np.full(len(at), 3), np.stack([n, s, np.full(len(at), np.nan)], axis=1).ravel()),
                "rawCount": pa.array(n.astype(np.int64)), "gain": pa.array(np.where(inner, drop, -1.0)),
                "leftChild": pa.array(np.where(inner, number[left], -1), pa.int32()),
                "rightChild": pa.array(np.where(inner, number[left + 1], -1), pa.int32()), "split": _struct(split)}
        tables.append(pa.table({"treeID": pa.array(np.full(len(at), tree), pa.int32()), "nodeData": _struct(data)}))
    return pa.concat_tables(tables)


def as_model(forest: Trees, edges: list[np.ndarray], estimator: RandomForestRegressor, sample: DataFrame, path: str) -> RandomForestRegressionModel:
    """The trees as a model with the estimator's settings, saved in the new folder `path`.

    A forest fitted on the few rows of `sample` brings the settings; its nodes are replaced.
    """
    estimator.fit(sample).save(path)
    sample.sparkSession.createDataFrame(_nodes(forest, edges)).write.mode("overwrite").parquet(f"{path}/data")
    model = RandomForestRegressionModel.load(path)
    model.saved_nodes = f"{path}/data"
    return model


class PackedForest:
    """The trees of fitted forests as arrays, each tree's root first; leaves lead to themselves."""

    def __init__(self, nodes: pa.Table, n_trees: int):
        tree, node = nodes["treeID"].to_numpy(), nodes["nodeData"].combine_chunks()
        number, left, right = (node.field(name).to_numpy() for name in ("id", "leftChild", "rightChild"))
        order = np.lexsort([number, tree])
        inner = left[order] >= 0
        self.starts = np.searchsorted(tree[order], np.arange(n_trees + 1))
        self.value = node.field("prediction").to_numpy()[order]
        split = node.field("split")
        self.feature = np.where(inner, split.field("featureIndex").to_numpy()[order], 0)
        self.threshold = np.full(len(order), np.inf)
        thresholds = split.field("leftCategoriesOrThreshold")
        self.threshold[inner] = thresholds.take(pa.array(order[inner])).flatten().to_numpy()
        # The children of node i stand at 2i (right) and 2i + 1 (left).
        self.children = np.where(inner, [right[order], left[order]], number[order]).T.ravel().astype(np.int64)
        self.depth = _depth(self.starts, self.children)

    def predict(self, x: np.ndarray) -> np.ndarray:
        """The mean over all trees for each row of `x`."""
        out = np.zeros(len(x))
        for at in range(0, len(x), CHUNK_ROWS):
            part = np.ascontiguousarray(x[at:at + CHUNK_ROWS].T)
            flat, place, total = part.ravel(), np.arange(part.shape[1]), out[at:at + CHUNK_ROWS]
            for a, b, depth in zip(self.starts, self.starts[1:], self.depth):
                start, threshold, children = self.feature[a:b] * len(place), self.threshold[a:b], self.children[2 * a:2 * b]
                node = np.zeros(len(place), dtype=np.int64)
                for _ in range(depth):
                    left = flat.take(start.take(node, mode="wrap") + place, mode="wrap") <= threshold.take(node, mode="wrap")
                    node += node
                    node += left
                    node = children.take(node, mode="wrap")
                total += self.value[a:b].take(node, mode="wrap")
        return out / len(self.depth)


def _depth(starts: np.ndarray, children: np.ndarray) -> list[int]:
    """How many steps lead from each tree's root to its deepest leaf."""
    depths = []
    for a, b in zip(starts, starts[1:]):
        own, level, depth = children[2 * a:2 * b].reshape(-1, 2), np.zeros(1, dtype=np.int64), 0
        while len(level := level[own[level, 0] != level]):
            level, depth = own[level].ravel(), depth + 1
        depths.append(depth)
    return depths


def packed_forest(model: RandomForestRegressionModel, path: str) -> PackedForest:
    """The trees of `model`; unless `as_model` just saved them, they are saved in the new folder `path` to read them."""
    nodes = getattr(model, "saved_nodes", None)
    if not nodes:
        model.save(path)
        nodes = f"{path}/data"
    return PackedForest(SparkSession.active().read.parquet(nodes).toArrow(), model.getNumTrees)
