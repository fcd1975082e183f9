"""Fitting and applying the stage regressor and the status classifier with Spark MLlib.

A model is a `PipelineModel` of a `VectorAssembler` (whose input columns are
the ordered feature list) and a random forest. Scoring is a narrow projection that
runs in the scan's stage; training aggregates split statistics on the executors
and keeps only the trees on the driver.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

import pyarrow as pa
from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier, LinearSVC, LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stageflow.operators import forest
from stageflow.plans.common import work_dir
from stageflow.spec import (
    DEFAULT_BINS,
    DEFAULT_DEPTH,
    DEFAULT_SEED,
    DEFAULT_TREES,
    FEATURE_NAMES,
    LABEL,
    STATUS_NEGATIVE,
    STATUS_POSITIVE,
)

VECTOR = "_features"
#: Bytes that forest training keeps of each row, and more for each tree: how often it drew the row, and the row's last nodes if they are stored.
ROW_BYTES = 140
DRAW_BYTES = 4
NODE_BYTES = 12
#: Trees trained at once even if their rows have to spill, as each group of trees costs passes of its own.
LEAST_AT_ONCE = 25


def assemble_features(df: DataFrame, features: Sequence[str] = FEATURE_NAMES, out: str = VECTOR) -> DataFrame:
    """Pack the feature columns, in the given order, into one vector column."""
    return VectorAssembler(inputCols=list(features), outputCol=out, handleInvalid="error").transform(df)


def _fit(df: DataFrame, estimator, features: Sequence[str]) -> PipelineModel:
    return Pipeline(stages=[VectorAssembler(inputCols=list(features), outputCol=VECTOR), estimator]).fit(df)


def _memory_mb(text: str | None) -> int | None:
    if not text:
        return None
    units = {"k": 1 / 1024, "m": 1, "g": 1024, "t": 1024 * 1024}
    t = text.strip().lower().rstrip("b")
    try:
        return int(float(t[:-1]) * units[t[-1]]) if t[-1] in units else int(t) // (1024 * 1024)
    except (ValueError, IndexError):
        return None


def _heap_mb_per_task(spark) -> float:
    """Heap for each task that runs: the driver's real heap in local mode, an executor's memory on a cluster, divided by its tasks."""
    sc = spark.sparkContext
    conf = sc.getConf()
    if sc.master.startswith("local"):
        heap_mb = int(sc._jvm.java.lang.Runtime.getRuntime().maxMemory()) // (1024 * 1024)
        tasks = sc.defaultParallelism
    else:
        heap_mb = _memory_mb(conf.get("spark.executor.memory", None)) or 1024
        tasks = int(conf.get("spark.executor.cores", "1")) // max(1, int(conf.get("spark.task.cpus", "1")))
    return heap_mb / max(1, tasks)


def stats_budget_mb(spark) -> int:
    """Memory for split statistics per training task and pass.

    Every concurrently running task holds its own statistics, so the budget is a
    quarter of the heap for each task, kept between 64 MB and 1 GB. A larger budget
    grows more nodes per pass over the data, so fewer passes are needed.
    """
    return int(max(64, min(1024, _heap_mb_per_task(spark) * 0.25)))


def rows_budget_mb(spark) -> float:
    """Memory of all running tasks together for the rows of forest training: the part of the heap that Spark keeps for stored data."""
    return _heap_mb_per_task(spark) * spark.sparkContext.defaultParallelism * 0.3


def trees_at_once(n_rows: int, trees: int, budget_mb: float) -> tuple[int, bool]:
    """How many of `trees` to train together on `n_rows` within `budget_mb`, and whether the rows' nodes can be stored too.

    Training keeps a few bytes of each row for each tree. All trees at once are fastest,
    but on many rows they would take many times the size of the table.
    """
    free = budget_mb * 1024 * 1024 / max(n_rows, 1) - ROW_BYTES
    if free >= trees * (DRAW_BYTES + NODE_BYTES):
        return trees, True
    groups = -(-trees // max(LEAST_AT_ONCE, int(free / DRAW_BYTES)))
    return -(-trees // groups), False


def _training_rows(df: DataFrame) -> DataFrame:
    """`df` in no more partitions than tasks run at once.

    Each partition makes statistics of every node of every tree, so with more of them
    these would outgrow the rows.
    """
    return df.coalesce(df.sparkSession.sparkContext.defaultParallelism)


def _forest_settings(spark, depth: int, bins: int, store_nodes: bool) -> dict:
    settings = dict(maxDepth=depth, maxBins=bins, featureSubsetStrategy="all", featuresCol=VECTOR,
                    maxMemoryInMB=stats_budget_mb(spark), cacheNodeIds=store_nodes)
    if spark.sparkContext.getCheckpointDir():
        settings["checkpointInterval"] = 10
    return settings


def fit_stage_model(df: DataFrame, features: Sequence[str] = FEATURE_NAMES, label: str = LABEL,
                    trees: int = DEFAULT_TREES, depth: int = DEFAULT_DEPTH, seed: int = DEFAULT_SEED,
                    bins: int = DEFAULT_BINS, bootstrap: bool = True, at_once: int | None = None) -> PipelineModel:
    """Random-forest regression of the stage on the features, every feature considered at each split.

    Each tree trains on a bootstrap sample of all rows unless `bootstrap` is off, in which case
    every tree sees every row once. Trees are trained `at_once` together, by default as
    many as keep shuffles small; several groups become one model that averages over all trees.
    """
    spark = df.sparkSession
    assembler = VectorAssembler(inputCols=list(features), outputCol=VECTOR)
    rows = assembler.transform(_training_rows(df.select(*features, label))).select(VECTOR, label).persist(StorageLevel.MEMORY_AND_DISK)
    packed = None
    try:
        plain = rows.select(vector_to_array(VECTOR).alias("x"), F.col(label).cast("double").alias("y"))
        sample = rows.limit(1)
        n_rows = rows.count()
        edges = forest.bin_edges(plain, len(features), bins)
        packed = forest.pack_rows(plain, edges, max(n_rows, 1))
        sizes = _group_sizes(trees, at_once or forest.trees_at_once(packed, edges, trees, depth))
        forests = []
        for i, size in enumerate(sizes):
            if forests:
                spark.sparkContext._jvm.System.gc()  # lets Spark remove the shuffle files of the group before
            own_seed = seed + 1_000_003 * i
            estimator = RandomForestRegressor(labelCol=label, predictionCol="_stage" if len(sizes) == 1 else f"_stage_{i}", featuresCol=VECTOR,
                                              numTrees=size, maxDepth=depth, maxBins=bins, featureSubsetStrategy="all", bootstrap=bootstrap, seed=own_seed)
            grown = forest.grow(packed, edges, size, depth, own_seed, bootstrap)
            forests.append(forest.as_model(grown, edges, estimator, sample, work_dir(spark, "forests", uuid.uuid4().hex)))
    finally:
        rows.unpersist()
        if packed is not None:
            packed.unpersist()
    if len(forests) == 1:
        return PipelineModel([assembler, *forests])
    total = " + ".join(f"{size} * _stage_{i}" for i, size in enumerate(sizes))
    return PipelineModel([assembler, *forests, SQLTransformer(statement=f"SELECT *, ({total}) / {trees} AS _stage FROM __THIS__")])


def _group_sizes(trees: int, at_once: int) -> list[int]:
    return [min(at_once, trees - i) for i in range(0, trees, at_once)]


def fit_status_classifier(df: DataFrame, features: Sequence[str] = FEATURE_NAMES, label: str = "label",
                          trees: int = 100, depth: int = 10, seed: int = DEFAULT_SEED,
                          bins: int = DEFAULT_BINS) -> PipelineModel:
    """Random-forest classification of a 0/1 status label on the features."""
    spark = df.sparkSession
    rows = _training_rows(df.select(*features, F.col(label).cast("double").alias(label)))
    _, store_nodes = trees_at_once(rows.count(), trees, rows_budget_mb(spark))
    rf = RandomForestClassifier(labelCol=label, predictionCol="_status", probabilityCol="_probability", rawPredictionCol="_raw",
                                numTrees=trees, seed=seed, **_forest_settings(spark, depth, bins, store_nodes))
    return _fit(rows, rf, features)


def fit_status_tree(df: DataFrame, features: Sequence[str] = FEATURE_NAMES, label: str = "label", depth: int = 6,
                    seed: int = DEFAULT_SEED, bins: int = DEFAULT_BINS) -> PipelineModel:
    """A single decision tree for a 0/1 status label."""
    tree = DecisionTreeClassifier(labelCol=label, featuresCol=VECTOR, predictionCol="_status", probabilityCol="_probability",
                                  rawPredictionCol="_raw", maxDepth=depth, seed=seed, maxBins=bins)
    return _fit(df.select(*features, F.col(label).cast("double").alias(label)), tree, features)


def fit_status_svm(df: DataFrame, features: Sequence[str] = FEATURE_NAMES, label: str = "label",
                   iterations: int = 50, regularization: float = 0.001) -> PipelineModel:
    """A linear support vector machine, on standardised features, for a 0/1 status label."""
    svm = LinearSVC(labelCol=label, featuresCol=VECTOR, predictionCol="_status", rawPredictionCol="_raw",
                    maxIter=iterations, regParam=regularization)
    return _fit(df.select(*features, F.col(label).cast("double").alias(label)), svm, features)


def fit_status_odds(df: DataFrame, features: Sequence[str], label: str = "label", weight: str = "weight",
                    iterations: int = 50, regularization: float = 0.01) -> PipelineModel:
    """Logistic regression, on standardised features and weighted rows, for a 0/1 status label."""
    odds = LogisticRegression(labelCol=label, weightCol=weight, featuresCol=VECTOR, predictionCol="_status", probabilityCol="_probability",
                              rawPredictionCol="_raw", maxIter=iterations, regParam=regularization)
    return _fit(df.select(*features, F.col(label).cast("double").alias(label), weight), odds, features)


def predict_odds(model: PipelineModel, df: DataFrame, out: str = "score") -> DataFrame:
    """Append the probability of class 1 as `out`; other columns pass through."""
    return model.transform(df).withColumn(out, vector_to_array("_probability")[1]).drop(VECTOR, "_status", "_probability", "_raw")


def confusion(df: DataFrame, *by: str, label: str = "label", predicted: str = "predicted", count: str = "n") -> DataFrame:
    """Per group `by`: rows, the confusion matrix of two 0/1 columns, accuracy, precision, recall and F1-score.

    A share whose divisor is zero is null.
    """
    y, p = F.col(label), F.col(predicted)

    def n(cond):
        return F.coalesce(F.sum(F.when(cond, 1).otherwise(0)), F.lit(0)).cast("long")

    matrix = df.groupBy(*by).agg(F.count(F.lit(1)).alias(count), n((y == 1) & (p == 1)).alias("tp"), n((y == 0) & (p == 1)).alias("fp"),
                                 n((y == 0) & (p == 0)).alias("tn"), n((y == 1) & (p == 0)).alias("fn"))
    tp = F.col("tp")
    return matrix.withColumns({
        "accuracy": F.when(F.col(count) > 0, (tp + F.col("tn")) / F.col(count)),
        "precision": F.when(tp + F.col("fp") > 0, tp / (tp + F.col("fp"))),
        "recall": F.when(tp + F.col("fn") > 0, tp / (tp + F.col("fn"))),
    }).withColumn("f1", F.when(tp > 0, 2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall"))))


def model_features(model: PipelineModel) -> list[str]:
    """The ordered feature list a pipeline model was trained on."""
    return list(model.stages[0].getInputCols())


def n_trees(model: PipelineModel) -> int:
    """Number of trees in the model's forest, all groups together."""
    return sum(int(s.getNumTrees) for s in model.stages if hasattr(s, "getNumTrees"))


def predict_stage(model: PipelineModel, df: DataFrame, out: str = "prediction") -> DataFrame:
    """Append the continuous stage (mean over trees) as `out`; other columns pass through."""
    scored = model.transform(df)
    groups = [s.getPredictionCol() for s in model.stages[1:-1]]
    return scored.withColumnRenamed("_stage", out).drop(VECTOR, *groups)


def predict_stages(model: PipelineModel, df: DataFrame, out: str = "prediction") -> DataFrame:
    """Like `predict_stage`, for many rows: they go through each tree together, which is many times faster a row.

    It starts Python workers, so a few rows are better left to `predict_stage`.
    """
    spark = df.sparkSession
    forests = [s for s in model.stages if isinstance(s, RandomForestRegressionModel)]
    for f in forests:
        if not hasattr(f, "packed"):  # kept with the model, as several jobs of a session score with it
            f.packed = spark.sparkContext.broadcast(forest.packed_forest(f, work_dir(spark, "forests", uuid.uuid4().hex)))
    shared, sizes = [f.packed for f in forests], [f.getNumTrees for f in forests]
    n_features = len(model_features(model))

    @F.arrow_udf("double")
    def stage(x: pa.Array) -> pa.Array:
        rows = x.flatten().to_numpy(zero_copy_only=False).reshape(-1, n_features)
        stages = [s.value.predict(rows) for s in shared]
        return pa.array(stages[0] if len(stages) == 1 else sum(n * s for n, s in zip(sizes, stages)) / sum(sizes))

    # Nondeterministic only so that no filter or later column works it out again.
    scored = model.stages[0].transform(df).withColumn(out, stage.asNondeterministic()(vector_to_array(VECTOR)))
    return scored.drop(VECTOR)


def predict_status(model: PipelineModel, df: DataFrame, out: str = "status",
                   class_col: str | None = None) -> DataFrame:
    """Append the status text: class 1 is the positive status, anything else the negative one."""
    scored = model.transform(df)
    cls = F.col("_status")
    scored = scored.withColumn(out, F.when(cls == 1.0, F.lit(STATUS_POSITIVE)).otherwise(F.lit(STATUS_NEGATIVE)))
    if class_col:
        scored = scored.withColumn(class_col, cls.cast("int"))
    return scored.drop(VECTOR, "_status", "_probability", "_raw")
