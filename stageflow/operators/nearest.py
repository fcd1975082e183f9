"""The nearest rows of another table, exactly, without comparing all with all.

Points are cut into cells of about equal size by a k-d tree learned on a sample. A query
first looks into the cell that it falls into; the distance of the k-th point found there
bounds how far the true neighbours can be. It then visits only the other cells whose
bounding box comes within that distance. Rows with equal coordinates are one point with
at most k members, and a cell that many queries visit is searched by several tasks, so
neither frequent values nor crowded cells hold up a task.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from stageflow.operators.materialize import materialize

#: Points that the cells are learned on.
SAMPLE = 100_000
#: Different points of a cell, on average, as long as there are no more than 2 ** DEEPEST cells.
CELL_POINTS = 10_000
DEEPEST = 14
#: Queries that one task takes to a cell.
CELL_QUERIES = 20_000
#: Distances held at once by a task, few enough to stay in a processor's cache.
DISTANCES = 200_000


def cell_tree(points: np.ndarray, depth: int) -> list[tuple[int, float]]:
    """A k-d tree as a heap: (coordinate, bound) of node i, with the children 2i + 1 (up to the bound) and 2i + 2."""
    level, nodes = [points], []
    for _ in range(depth):
        below = []
        for part in level:
            axis = int(np.argmax(part.std(axis=0))) if len(part) else 0
            bound = float(np.median(part[:, axis])) if len(part) else 0.0
            nodes.append((axis, bound))
            left = part[:, axis] <= bound
            below += [part[left], part[~left]]
        level = below
    return nodes


def cells_of(points: np.ndarray, tree: list[tuple[int, float]]) -> np.ndarray:
    """The leaf that each point falls into."""
    node = np.zeros(len(points), dtype=np.int64)
    axes, bounds = np.array([a for a, _ in tree], dtype=np.int64), np.array([b for _, b in tree])
    for _ in range((len(tree) + 1).bit_length() - 1):
        node = 2 * node + 1 + (points[np.arange(len(points)), axes[node]] > bounds[node])
    return node


def columns_of(table: pa.Table | pa.RecordBatch, names: Sequence[str]) -> np.ndarray:
    return np.column_stack([table[c].to_numpy(zero_copy_only=False) for c in names]).astype(float).reshape(-1, len(names))


def nearest_rows(queries: DataFrame, points: DataFrame, scales: dict[str, float], k: int, member: str) -> DataFrame:
    """The up to `k` nearest rows of `points` for each different query: its coordinates, `rank` (from 1), `distance` and `member`.

    Both tables have the columns that `scales` names, finite doubles. A distance is Euclidean, each
    difference first divided by its column's scale. `member` is a column of `points` that tells its rows
    apart; which of several equally distant rows is taken is open.
    """
    names, widths = list(scales), np.array(list(scales.values()), dtype=float)
    same = Window.partitionBy(*names)
    # Both windows are cut alike, so points are shuffled once for them.
    kept = points.select(*names, member).withColumn("_n", F.row_number().over(same.orderBy(member))).filter(F.col("_n") <= k)
    places = materialize(kept.withColumn("_members", F.collect_list(member).over(same)).filter(F.col("_n") == 1).select(*names, "_members"))
    n = places.count()
    depth = min(DEEPEST, max(0, int(np.ceil(np.log2(max(n, 1) / CELL_POINTS)))))
    sample = places.select(*names).sample(min(1.0, SAMPLE / n), seed=1).collect() if depth else []
    tree = cell_tree(np.array(sample, dtype=float) / widths, depth) if sample else []

    def with_cell(df: DataFrame) -> DataFrame:
        def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                cells = cells_of(columns_of(batch, names) / widths, tree)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cells)], [*batch.schema.names, "_cell"])
        return df.mapInArrow(assign, StructType([*df.schema.fields, StructField("_cell", LongType())]))

    def search(asked: pa.Table, found: pa.Table) -> pa.Table:
        q, p = columns_of(asked, names) / widths, columns_of(found, names) / widths
        reach = asked["_radius"].to_numpy()
        if not len(q) or not len(p):
            # A query in a cell without points keeps a row, for its search to go on elsewhere.
            return pa.table([*[asked[c] for c in names], reach, pa.nulls(len(q), found["_members"].type), reach], schema.names)
        near, distances = [], []
        step = max(1, DISTANCES // len(p))
        for at in range(0, len(q), step):
            away = np.sqrt(sum((q[at:at + step, None, c] - p[None, :, c]) ** 2 for c in range(len(names))))
            best = np.argpartition(away, min(k, len(p)) - 1, axis=1)[:, :k]
            near.append(best.copy())  # else all columns stay in memory
            distances.append(np.take_along_axis(away, best, axis=1))
        near, distances = np.concatenate(near), np.concatenate(distances)
        members = pc.list_value_length(found["_members"]).to_numpy()[near].sum(axis=1)
        radius = np.full(distances.shape, np.nan)
        radius[:, 0] = np.where(members >= k, distances.max(axis=1), np.inf)
        row, nth = np.nonzero(distances <= reach[:, None])
        return pa.table([*[asked[c].take(pa.array(row)) for c in names], distances[row, nth], found["_members"].take(pa.array(near[row, nth])),
                         pa.array(radius[row, nth], from_pandas=True)], schema.names)

    cells = materialize(with_cell(places))
    coordinates = [StructField(c, DoubleType()) for c in names]
    # One row of each query has `_radius`, within which its neighbours must lie.
    schema = StructType([*coordinates, StructField("distance", DoubleType()), StructField("_members", places.schema["_members"].dataType),
                         StructField("_radius", DoubleType())])

    def searched(visits: DataFrame) -> DataFrame:
        # One row per cell, so never more than 2 ** DEEPEST: how many tasks share its queries.
        parts = F.broadcast(visits.groupBy("_cell").agg(F.ceil(F.count("*") / CELL_QUERIES).alias("_parts")))
        left = visits.join(parts, "_cell").withColumn("_part", F.pmod(F.xxhash64(*names), "_parts")).drop("_parts")
        right = cells.join(parts, "_cell").withColumn("_part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_parts") - 1))).drop("_parts")
        return left.groupBy("_cell", "_part").cogroup(right.groupBy("_cell", "_part")).applyInArrow(search, schema)

    asked = materialize(with_cell(queries.select(*names).distinct()))
    near = materialize(searched(asked.withColumn("_radius", F.lit(float("inf")))))
    # One row per cell: the box around its points.
    boxes = cells.groupBy("_cell").agg(*[F.min(c) for c in names], *[F.max(c) for c in names]).collect()
    numbers = np.array([b[0] for b in boxes], dtype=np.int64)
    low, high = (np.array([b[i:i + len(names)] for b in boxes], dtype=float).reshape(-1, len(names)) / widths for i in (1, 1 + len(names)))

    def others(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            q, radius = columns_of(batch, names), batch["_radius"].to_numpy()
            own = cells_of(q / widths, tree)
            for at in range(0, len(q), max(1, DISTANCES // max(1, len(numbers)))):
                part = slice(at, at + max(1, DISTANCES // max(1, len(numbers))))
                x = q[part, None, :] / widths
                away = np.sqrt((np.maximum(np.maximum(low - x, x - high), 0) ** 2).sum(axis=2))
                # A little further, as sums of squares are rounded.
                row, cell = np.nonzero((away <= radius[part, None] * (1 + 1e-9)) & (numbers != own[part, None]))
                yield pa.RecordBatch.from_arrays([*[pa.array(q[part][row, c]) for c in range(len(names))], pa.array(radius[part][row]), pa.array(numbers[cell])],
                                                 [*names, "_radius", "_cell"])

    if len(boxes) > 1:
        bounded = near.filter("_radius is not null").select(*names, "_radius")
        visits = bounded.mapInArrow(others, StructType([*coordinates, StructField("_radius", DoubleType()), StructField("_cell", LongType())]))
        near = near.unionByName(searched(materialize(visits)))
    ranked = near.select(*names, "distance", F.explode("_members").alias(member)).withColumn(
        "rank", F.row_number().over(same.orderBy("distance", member)))
    return ranked.filter(F.col("rank") <= k).select(*names, "rank", "distance", member)
