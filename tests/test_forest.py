"""Forests grown from histograms: blocks of rows, bins, and predictions for many rows."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from stageflow.operators import forest
from stageflow.operators.model import assemble_features, fit_stage_model, predict_stage, predict_stages
from stageflow.plans import visits
from stageflow.spec import LABEL


def test_trees_do_not_depend_on_blocks(spark, sf_small, monkeypatch):
    data = visits.training_table(spark, sf_small)

    def trees() -> list[str]:
        model = fit_stage_model(data, trees=2, depth=4, bootstrap=False)
        return [t.toDebugString.split("\n", 1)[1] for t in model.stages[-1].trees]

    whole = trees()
    monkeypatch.setattr(forest, "BLOCK_ROWS", 150)
    assert trees() == whole and whole[0] == whole[1]


def test_rows_are_stored_once_for_all_trees(spark, sf_small):
    rows = assemble_features(visits.training_table(spark, sf_small)).select(vector_to_array("_features").alias("x"), F.col(LABEL).alias("y"))
    n_rows = rows.count()
    edges = forest.bin_edges(rows, 7, 64)
    packed = forest.pack_rows(rows, edges, n_rows)
    assert max(map(len, edges)) < 64 and packed.rdd.getNumPartitions() == 1
    size = packed.agg(F.sum(F.length("codes") + F.length("labels"))).first()[0]
    assert size == n_rows * (7 + 8)


def test_many_rows_get_the_same_predictions(spark, sf_small):
    data = visits.training_table(spark, sf_small)
    for at_once in (5, 2):
        model = fit_stage_model(data, trees=5, depth=6, at_once=at_once)
        both = predict_stages(model, predict_stage(model, data, "one"), "many").collect()
        assert len({r.one for r in both}) > 10
        assert [r.many for r in both] == pytest.approx([r.one for r in both], abs=1e-12)


def test_a_missing_label_stops_training(spark, sf_small):
    data = visits.training_table(spark, sf_small).withColumn(LABEL, F.when(F.col(LABEL) > 0, F.col(LABEL)))
    with pytest.raises(Exception, match="null or NaN"):
        fit_stage_model(data, trees=1, depth=2)


@pytest.mark.parametrize("labels", [[0.0, 1.5, 2.0, -2.5], [0.1, 0.7, 3.0, 1e9]])
@pytest.mark.parametrize("level", [0, 3, 7])
def test_joint_histograms_count_rows_and_labels_per_feature(labels, level):
    rng, widths = np.random.default_rng(level), [9, 3, 20, 2]
    codes = np.stack([rng.integers(0, w, 5000) for w in widths]).astype(np.uint8)
    y, drawn = rng.choice(labels, 5000), rng.integers(0, 4, 5000).astype(np.uint8)
    inner = 2 ** level - 1
    feature = rng.integers(-1, 4, inner).astype(np.int16)  # -1: a leaf, whose rows go left
    cut = np.array([rng.integers(0, widths[f]) if f >= 0 else 65_535 for f in feature], dtype=np.uint16)
    node = np.zeros(5000, dtype=int)
    for _ in range(level):
        node = np.array([2 * n + 1 + (codes[max(feature[n], 0), i] > cut[n]) for i, n in enumerate(node)])
    wanted = []
    for own, width in zip(codes, widths):
        counts = np.zeros((2, 2 ** level, width))
        np.add.at(counts, (0, node - inner, own), drawn)
        np.add.at(counts, (1, node - inner, own), drawn * y)
        wanted.append(counts.ravel())
    groups = forest.joined(codes, widths, 100)
    assert len(groups) < len(widths)
    found = forest.histograms(codes, groups, y, forest.quarter_steps(y), drawn, feature, cut, level, widths)
    assert found == pytest.approx(np.concatenate(wanted), rel=1e-9, abs=1e-6)


def test_stages_are_told_from_labels_between_quarters():
    least, steps = forest.quarter_steps(np.array([0.5, 2.5, 5.0, -1.0]))
    assert least == -1 and steps.tolist() == [6, 14, 24, 0]
    assert forest.quarter_steps(np.array([0.0, 1 / 3])) is None and forest.quarter_steps(np.array([0.0, 1e300])) is None


@pytest.mark.parametrize("labels", [[0.0, 1.5, 2.0, -2.5], [0.0, 0.25, 2.0 ** 28], [0.1, 0.7, 3.0]])
def test_whole_trees_equal_those_grown_level_by_level(labels):
    rng, widths, depth = np.random.default_rng(5), [9, 3, 20, 2], 7
    codes = np.stack([rng.integers(0, w, 3000) for w in widths]).astype(np.uint8)
    y, drawn = rng.choice(labels, 3000) + (codes[0] > 4), forest.bootstrap_draws(1, 2, 0, 3000)
    quarters, wanted = forest.quarter_steps(y), forest.Trees(1, depth)
    for level in range(depth):
        above = 2 ** level - 1
        found = forest.histograms(codes, forest.joined(codes, widths, 100), y, quarters, drawn, wanted.feature[0, :above], wanted.cut[0, :above], level, widths)
        wanted.split(0, level, forest.best_splits(found, level, widths))
    grown = forest.grow_tree(codes, y, quarters, drawn, depth, widths)
    assert (wanted.feature >= 0).sum() > 20
    assert grown.numbers(0) == pytest.approx(wanted.numbers(0), rel=1e-9)


def test_samples_draw_rows_as_often_as_the_table_of_draws_says():
    numbers = np.random.default_rng([1, 2, 3]).integers(0, 65_536, 150_001, np.uint16)
    assert (forest.bootstrap_draws(1, 2, 3, 150_001) == forest.DRAWS[numbers]).all()


def test_trees_just_grown_are_not_saved_again_to_be_packed(spark, sf_small, scratch):
    model = fit_stage_model(visits.training_table(spark, sf_small), trees=2, depth=3).stages[-1]
    path = os.path.join(scratch, "unused")
    assert len(forest.packed_forest(model, path).depth) == 2 and not os.path.exists(path)
