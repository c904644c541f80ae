"""The classifiers on a small table made up for the test."""

from __future__ import annotations

import numpy as np
import pytest

from vulnframe.models import blocks, descent, fitting, trees

FOREST = {"n_estimators": 60, "max_depth": None, "min_samples_split": 2}
BOOSTED = {"n_estimators": 20, "max_depth": 3, "learning_rate": 0.3}


@pytest.fixture(scope="module")
def rows(spark):
    """Two numbers and four indicators; the label follows two of them, with noise."""
    rng = np.random.default_rng(8)
    made = []
    for i in range(260):
        v = [*rng.normal(size=2).tolist(), *(rng.random(4) < [0.5, 0.1, 0.3, 0.0]).astype(float).tolist()]
        label = int(v[0] + 2 * v[2] + rng.normal() > 1)
        made.append((f"r{i}", "a", label, v, i % 17 == 0, i % 5))
    return spark.createDataFrame(made, "record string, segment string, label int, vec array<double>, synthetic boolean, fold int").persist()


def scores(df):
    return {(r["set"], r["record"]): r["score"] for r in df.collect()}


@pytest.mark.parametrize("model, sets", [
    ("random_forest", [FOREST, FOREST | {"n_estimators": 30}, FOREST | {"max_depth": 2, "min_samples_split": 40}]),
    ("gradient_boosting", [BOOSTED, BOOSTED | {"n_estimators": 5}]),
])
def test_one_fit_scores_every_set_as_fits_of_their_own_do(rows, model, sets):
    code = fitting.coder(model, rows, 6)
    assert len(fitting.shared_fits(model, dict(enumerate(sets)))) == 1
    together = scores(fitting.cross_validate(model, dict(enumerate(sets)), rows, code, [3]))
    for s, params in enumerate(sets):
        alone = scores(fitting.cross_validate(model, {s: params}, rows, code, [3]))
        assert len(alone) == 52
        for key, score in alone.items():
            assert together[key] == pytest.approx(score, abs=1e-9)


def test_deep_levels_are_weighed_in_parts(rows, monkeypatch):
    """Splits are the same however many nodes are weighed at a time, and so little is held."""
    code, rng = trees.find_bins(rows, 6), np.random.default_rng(3)
    held = rng.random((2, 40, len(code.feature)))
    total = np.add.reduceat(held, code.first, axis=2)[:, :, 0]
    args = held, total, code, trees.Growth(5, features_per_node=2), None
    draws, seen = rng.random((40, 6)), []
    whole = trees._best_splits(*args, lambda some: draws[some])
    monkeypatch.setattr(trees, "WEIGHED", 7 * len(code.feature))
    parts = trees._best_splits(*args, lambda some: seen.append(len(draws[some])) or draws[some])
    assert seen == [7, 7, 7, 7, 7, 5] and all(np.array_equal(a, b) for a, b in zip(whole, parts))


def test_blocks_grow_the_trees_of_the_whole_table(rows):
    code = fitting.coder("gradient_boosting", rows, 6)
    whole, blocks = (fitting.fit("gradient_boosting", BOOSTED | {"n_estimators": 3}, rows, code, n) for n in (1000, 100))
    values = np.array([r.vec for r in rows.collect()])
    assert len(blocks.trees) == 3 and np.allclose(whole.scores(values), blocks.scores(values))


def test_blocks_score_held_out_rows_as_the_whole_table_does(rows, monkeypatch):
    """Boosted models of several blocks need no barrier stage, so more blocks than cores will do."""
    monkeypatch.setattr(blocks, "summed", None)
    sets = {0: BOOSTED | {"n_estimators": 3}, 1: BOOSTED | {"n_estimators": 2}}
    code = fitting.coder("gradient_boosting", rows, 6)
    whole, apart = (scores(fitting.cross_validate("gradient_boosting", sets, rows, code, [3], n)) for n in (1000, 10))
    assert len(whole) == 104 and apart == pytest.approx(whole)


def test_only_cells_are_dealt_out(rows, capsys):
    """The task that packs a block gets no table of all values, most of which are 0."""
    blocks.packed(rows, fitting.coder("gradient_boosting", rows, 6), 1).explain()
    plan = capsys.readouterr().out
    dealt = plan[: plan.index("Exchange")]
    assert "vec" not in dealt and plan.count("MapInArrow") == 2


def test_grouped_nodes_grow_the_same_trees(rows, monkeypatch):
    """Deep levels hold the histograms of few nodes at a time, whatever number of nodes they have."""
    code, sizes = fitting.coder("random_forest", rows, 6), []
    packed = blocks.Rows.unpacked(blocks.packed(rows, code, 1).first()["data"])
    weight = np.ones(len(packed.label))

    def grown() -> np.ndarray:
        growth = trees.Growth(30, least_child=1, features_per_node=2)
        return trees.grow(packed, code, -weight * packed.label, weight, growth, lambda part: sizes.append(part.size) or part)[0]

    whole, most = grown(), max(sizes)
    sizes.clear()
    monkeypatch.setattr(trees, "WEIGHED", len(code.feature))
    assert np.array_equal(grown(), whole) and max(sizes) <= 4 * len(code.feature) < most


def test_a_step_needs_slopes_only_where_features_are_used():
    """The weights of features that are 0 in all rows of a step still move by their earlier slopes."""
    rng = np.random.default_rng(5)
    few, whole = [[rng.normal(size=(50, 7)).astype(np.float32), *np.zeros((2, 50, 7), np.float32)]] * 2
    few, whole = [[a.copy() for a in held] for held in (few, whole)]
    for _ in range(4):
        used = np.flatnonzero(rng.random(50) < 0.2)
        slope = rng.normal(size=(len(used), 7)).astype(np.float32)
        every = np.zeros((50, 7), np.float32)
        every[used] = slope
        descent._move(few[0], used, slope, *few[1:], 0.01)
        descent._move(whole[0], slice(None), every, *whole[1:], 0.01)
    assert all(np.allclose(a, b, atol=1e-7) for a, b in zip(few, whole))
