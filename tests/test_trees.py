"""Tree-table scoring and TreeSHAP against brute-force Shapley values."""

from __future__ import annotations

import itertools
import math

import numpy as np

from riskloom.operators.trees import Tree, TreeModel


def small_tree() -> Tree:
    # node: 0 split f0<=1; 1 split f1<=0 (missing right); 2 split f0<=5 (missing left)
    # 3,4,5,6 leaves.  Feature 0 repeats on one path.
    left = np.array([1, 3, 5, -1, -1, -1, -1])
    right = np.array([2, 4, 6, -1, -1, -1, -1])
    feature = np.array([0, 1, 0, -1, -1, -1, -1])
    threshold = np.array([1.0, 0.0, 5.0, 0, 0, 0, 0])
    missing_left = np.array([True, False, True, False, False, False, False])
    leaf_value = np.array([0, 0, 0, 0.3, -0.2, 0.5, -0.7])
    cover = np.array([100.0, 60.0, 40.0, 25.0, 35.0, 10.0, 30.0])
    return Tree(left, right, feature, threshold, missing_left, leaf_value, cover)


def expectation(tree: Tree, x: np.ndarray, known: set) -> float:
    def rec(node):
        if tree.left[node] < 0:
            return tree.leaf_value[node]
        f = tree.feature[node]
        if f in known:
            v = x[f]
            go_left = tree.missing_left[node] if np.isnan(v) else v <= tree.threshold[node]
            return rec(tree.left[node] if go_left else tree.right[node])
        lc, rc = tree.left[node], tree.right[node]
        return (tree.cover[lc] * rec(lc) + tree.cover[rc] * rec(rc)) / tree.cover[node]
    return rec(0)


def brute_force(tree: Tree, x: np.ndarray, n: int) -> np.ndarray:
    phi = np.zeros(n)
    for i in range(n):
        others = [j for j in range(n) if j != i]
        for r in range(n):
            for s in itertools.combinations(others, r):
                w = math.factorial(r) * math.factorial(n - r - 1) / math.factorial(n)
                phi[i] += w * (expectation(tree, x, set(s) | {i}) - expectation(tree, x, set(s)))
    return phi


def test_predict_routes_missing_and_infinity():
    t = small_tree()
    x = np.array([[0.5, -1.0, 0], [0.5, np.nan, 0], [np.inf, 0, 0], [np.nan, 3.0, 0],
                  [-np.inf, 0.0, 0]])
    assert list(t.predict(x)) == [0.3, -0.2, -0.7, -0.2, 0.3]


def test_shap_equals_brute_force_and_is_additive():
    t = small_tree()
    model = TreeModel(1, ["a", "b", "c"], -2.0, [t, t])
    rng = np.random.default_rng(3)
    x = rng.normal(size=(6, 3)) * 4
    x[0, 1] = np.nan
    x[1, 0] = np.inf
    phi = model.shap(x)
    for row in range(x.shape[0]):
        assert np.allclose(phi[row], 2 * brute_force(t, x[row], 3), atol=1e-12)
    assert np.allclose(model.shap_base_value() + phi.sum(axis=1), model.margin(x), atol=1e-12)


def test_unevaluable_split_routes_the_missing_way():
    t = small_tree()
    # Node 2 loses its threshold: every row takes its missing direction (left).
    threshold = t.threshold.copy()
    threshold[2] = np.nan
    broken = Tree(t.left, t.right, t.feature, threshold, t.missing_left, t.leaf_value, t.cover)
    x = np.array([[4.0, 1.0, 0.0], [9.0, -1.0, 0.0], [np.nan, 2.0, 0.0]])
    assert list(broken.predict(x)) == [0.5, 0.5, -0.2]

    def expectation_fixed(x_row, known):
        def rec(node):
            if broken.left[node] < 0:
                return broken.leaf_value[node]
            if broken.fixed[node]:
                return rec(broken.left[node] if broken.missing_left[node] else broken.right[node])
            f = broken.feature[node]
            if f in known:
                v = x_row[f]
                go = broken.missing_left[node] if np.isnan(v) else v <= broken.threshold[node]
                return rec(broken.left[node] if go else broken.right[node])
            lc, rc = broken.left[node], broken.right[node]
            return (broken.cover[lc] * rec(lc) + broken.cover[rc] * rec(rc)) / broken.cover[node]
        return rec(0)

    model = TreeModel(2, ["a", "b", "c"], 0.0, [broken])
    phi = model.shap(x)
    for row in range(x.shape[0]):
        want = np.zeros(3)
        for i in range(3):
            others = [j for j in range(3) if j != i]
            for r in range(3):
                for s in itertools.combinations(others, r):
                    w = math.factorial(r) * math.factorial(2 - r) / math.factorial(3)
                    want[i] += w * (expectation_fixed(x[row], set(s) | {i})
                                    - expectation_fixed(x[row], set(s)))
        assert np.allclose(phi[row], want, atol=1e-12)
    assert np.allclose(model.shap_base_value() + phi.sum(axis=1), model.margin(x), atol=1e-12)


def test_margins_follow_each_tree():
    rng = np.random.default_rng(3)

    def tree(splits):
        # A random tree: each step splits one of its leaves.
        left, right, leaves = [-1], [-1], [0]
        for _ in range(splits):
            node = leaves.pop(rng.integers(len(leaves)))
            left[node], right[node] = len(left), len(left) + 1
            leaves += [len(left), len(left) + 1]
            left += [-1, -1]
            right += [-1, -1]
        n, inner = len(left), np.array(left) >= 0
        feature = np.where(inner, rng.integers(-1, 3, n), -1)
        threshold = np.where(inner & (rng.random(n) < 0.9), rng.integers(-3, 4, n) / 2, np.nan)
        categories = {int(i): np.array([-1.0, 0.5, 1.0]) for i in np.flatnonzero(inner & (feature == 2))}
        return Tree(np.array(left), np.array(right), feature, threshold, rng.random(n) < 0.5,
                    np.where(inner, 0.0, rng.normal(size=n)), np.ones(n), categories)

    x = np.round(rng.normal(size=(500, 3)) * 2) / 2
    x[rng.random(x.shape) < 0.1] = np.nan
    x[:3] = np.inf, -np.inf, 0.5
    for splits in (0, 1, 7, 31, 32, 63, 64, 150):
        trees = [tree(splits) for _ in range(4)]
        expected = np.full(len(x), 0.25)
        for t in trees:
            expected += t.predict(x)
        assert np.array_equal(TreeModel(1, ["a", "b", "c"], 0.25, trees).margin(x), expected)
