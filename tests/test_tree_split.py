"""One regression tree of depth 1 without bootstrap against a brute-force best split.

With every feature considered, all rows used and fewer distinct values than
bins, the candidate thresholds are the midpoints between consecutive distinct
values, and the chosen split is the one with the largest drop in squared error.
"""

from __future__ import annotations

import re

import pytest

from stageflow.operators.model import fit_stage_model, predict_stage
from stageflow.plans.visits import training_table

FEATURES = ["updrs_iii", "speech_score", "facial_expression", "tremor_head"]
BINS = 256


def _best_split(rows):
    n = len(rows)
    labels = [r[-1] for r in rows]
    total = sum(labels)
    total_sq = sum(y * y for y in labels)
    parent = total_sq - total * total / n
    best = None
    for j in range(len(FEATURES)):
        values = sorted({r[j] for r in rows})
        for a, b in zip(values, values[1:]):
            t = (a + b) / 2
            left = [r[-1] for r in rows if r[j] <= t]
            sl, nl = sum(left), len(left)
            sr, nr = total - sl, n - nl
            sq_l = sum(y * y for y in left)
            err = (sq_l - sl * sl / nl) + ((total_sq - sq_l) - sr * sr / nr)
            gain = parent - err
            if best is None or gain > best[0] + 1e-9:
                best = (gain, j, t, sl / nl, sr / nr)
    return best


def test_depth_one_tree_matches_brute_force(spark, sf_small):
    df = training_table(spark, sf_small).select(*FEATURES, "hoehn_yahr")
    rows = [tuple(r) for r in df.collect()]
    for j in range(len(FEATURES)):
        if len({r[j] for r in rows}) > BINS - 1:
            pytest.skip("a feature has more distinct values than bins")
    model = fit_stage_model(df, features=FEATURES, trees=1, depth=1, bins=BINS, bootstrap=False)
    tree = model.stages[-1].trees[0].toDebugString
    m = re.search(r"If \(feature (\d+) <= ([-0-9.eE]+)\)", tree)
    preds = [float(x) for x in re.findall(r"Predict: ([-0-9.eE]+)", tree)]
    gain, j, t, left, right = _best_split(rows)
    assert int(m.group(1)) == j
    assert float(m.group(2)) == pytest.approx(t)
    assert preds == pytest.approx([left, right])
    scored = predict_stage(model, df).collect()
    for r in scored:
        assert r.prediction == pytest.approx(left if r[FEATURES[j]] <= t else right)
