"""Scoring and exact TreeSHAP for saved tree ensembles stored as node tables.

A model is a set of binary trees whose internal nodes route a row left when
``value <= threshold`` (missing values follow ``missing_left``; infinities
compare as numbers) and whose leaves add ``leaf_value`` to the margin.  A
split that cannot be evaluated (its feature or threshold is missing) sends
every row the way missing values go (right when ``missing_left`` is missing
too); a missing leaf value adds nothing.  Node tables may have a column
``left_categories``: where it is set, the listed categories go left and all others right.

Models are small next to the data, so they travel to the executors as a
broadcast variable after a size check; rows are scored in Arrow batches with
NumPy, vectorised over rows (``mapInPandas``).  Beyond the size bound the
trees are broadcast in several batches and the partial margins add up.

Attributions are exact path-dependent TreeSHAP values (cover-weighted
conditional expectations).  For one leaf, the expectation game is a product
over the distinct features on its path of ``a_d`` (the row follows every
split on ``d``) if ``d`` is known and ``b_d`` (the cover share of those
splits) if not; its Shapley values have a closed form computed with a small
polynomial per feature, and trees and leaves add up.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field
from functools import cached_property

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom.session import materialize

MAX_BROADCAST_NODES = 2_000_000
#: Rows that go through all trees together; their input codes stay in a core's cache.
STEP_ROWS = 16_384


class LeafFinder:
    """Finds the leaf that each row reaches, from inputs given as small codes.

    Every input rules out the leaves that its code can't reach, and one leaf is left.  That
    takes one table lookup for each input of a tree, whatever its depth.  ``goes_left`` holds
    for each split a boolean by code.
    """

    def __init__(self, left, right, feature, goes_left):
        order, stack = [], [0]
        while stack:
            node = stack.pop()
            order.append(node)
            if left[node] >= 0:
                stack += [int(left[node]), int(right[node])]
        self.leaves = np.array([n for n in order if left[n] < 0])
        below = {int(n): 1 << i for i, n in enumerate(self.leaves)}
        self.kind, bits = (np.uint32, 32) if len(self.leaves) <= 32 else (np.uint64, 64)
        self.words = range(-(-len(self.leaves) // bits))
        self.bits, full = bits, (1 << bits) - 1
        self.tables: dict[int, np.ndarray] = {}
        for node in reversed(order):
            if left[node] < 0:
                continue
            a, b = below[int(left[node])], below[int(right[node])]
            below[node] = a | b
            goes = goes_left[node]
            table = self.tables.get(int(feature[node]))
            if table is None:
                every = [self.kind((1 << len(self.leaves)) - 1 >> w * bits & full) for w in self.words]
                self.tables[int(feature[node])] = table = np.repeat(every, len(goes)).reshape(-1, len(goes))
            for w in self.words:
                table[w] &= np.where(goes, self.kind(~(b >> w * bits) & full), self.kind(~(a >> w * bits) & full))

    def places(self, codes) -> np.ndarray | int:
        """Each row's place in ``leaves``; ``codes`` gives the codes of an input by its number."""
        if not self.tables:
            return 0
        found = 0
        for w in self.words:
            left = None
            for feature, table in self.tables.items():
                possible = table[w].take(codes[feature])
                left = possible if left is None else np.bitwise_and(left, possible, out=left)
            # The exponent of a power of two is the place of its bit; zero has the exponent -1023.
            place = (left.astype(np.float64).view(np.int64) >> 52) - 1023
            found = place if len(self.words) == 1 else found + np.where(place < 0, 0, place + w * self.bits)
        return found


@dataclass
class Tree:
    left: np.ndarray
    right: np.ndarray
    feature: np.ndarray        # index into the model's inputs; -1 at a leaf
    threshold: np.ndarray
    missing_left: np.ndarray
    leaf_value: np.ndarray
    cover: np.ndarray
    categories: dict[int, np.ndarray] = field(default_factory=dict)  # node: those that go left

    def __post_init__(self):
        # Splits without a feature or threshold route every row the missing way.
        self.fixed = (self.left >= 0) & ((self.feature < 0) | np.isnan(self.threshold))
        self.fixed[[n for n in self.categories if self.feature[n] >= 0]] = False

    @cached_property
    def leaves(self) -> list[tuple[int, list[tuple[int, bool]]]]:
        """Each leaf with the nodes above it and the side taken there."""
        found, stack = [], [(0, [])]
        while stack:
            node, path = stack.pop()
            if self.left[node] < 0:
                found.append((node, path))
            else:
                stack.append((int(self.left[node]), path + [(node, True)]))
                stack.append((int(self.right[node]), path + [(node, False)]))
        return found

    def goes_left(self, x: np.ndarray) -> np.ndarray:
        """(rows, nodes) booleans: would each row go left at each internal node."""
        feats = np.where(self.feature >= 0, self.feature, 0)
        vals = x[:, feats]
        with np.errstate(invalid="ignore"):
            left = vals <= self.threshold[None, :]
        for node, listed in self.categories.items():
            left[:, node] = np.isin(vals[:, node], listed)
        missing = np.isnan(vals) | self.fixed[None, :]
        return np.where(missing, self.missing_left[None, :], left)

    def _reachable(self, path) -> bool:
        """False if the path leaves a fixed split the way no row goes."""
        return all(to_left == bool(self.missing_left[node])
                   for node, to_left in path if self.fixed[node])

    def predict(self, x: np.ndarray) -> np.ndarray:
        gl = self.goes_left(x)
        node = np.zeros(x.shape[0], dtype=np.int64)
        rows = np.arange(x.shape[0])
        for _ in range(len(self.left)):
            leaf = self.left[node] < 0
            if leaf.all():
                break
            nxt = np.where(gl[rows, node], self.left[node], self.right[node])
            node = np.where(leaf, node, nxt)
        return self.leaf_value[node]

    def expected_value(self) -> float:
        total = 0.0
        for leaf, path in self.leaves:
            if not self._reachable(path):
                continue
            share = 1.0
            for node, to_left in path:
                if self.fixed[node]:
                    continue
                child = self.left[node] if to_left else self.right[node]
                share *= self.cover[child] / self.cover[node]
            total += self.leaf_value[leaf] * share
        return total

    def shap(self, x: np.ndarray, n_features: int) -> np.ndarray:
        """(rows, features) path-dependent TreeSHAP values of this tree's output."""
        n = x.shape[0]
        phi = np.zeros((n, n_features))
        gl = self.goes_left(x)
        for leaf, path in self.leaves:
            if not path or not self._reachable(path):
                continue
            v = self.leaf_value[leaf]
            a: dict[int, np.ndarray] = {}
            b: dict[int, float] = {}
            for node, to_left in path:
                if self.fixed[node]:
                    continue
                d = int(self.feature[node])
                child = self.left[node] if to_left else self.right[node]
                follow = gl[:, node] if to_left else ~gl[:, node]
                a[d] = (a[d] if d in a else np.ones(n)) * follow
                b[d] = b.get(d, 1.0) * (self.cover[child] / self.cover[node])
            feats = list(a)
            m = len(feats)
            if m == 0:
                continue
            weights = [math.factorial(s) * math.factorial(m - s - 1) / math.factorial(m)
                       for s in range(m)]
            for i in feats:
                coef = np.zeros((n, m))
                coef[:, 0] = 1.0
                deg = 0
                for j in feats:
                    if j == i:
                        continue
                    coef[:, 1:deg + 2] = coef[:, 1:deg + 2] * b[j] + coef[:, 0:deg + 1] * a[j][:, None]
                    coef[:, 0] = coef[:, 0] * b[j]
                    deg += 1
                total = coef @ np.array(weights)
                phi[:, i] += v * (a[i] - b[i]) * total
        return phi


@dataclass
class TreeModel:
    model_id: int
    feature_names: list[str]
    base_value: float
    trees: list[Tree]

    @cached_property
    def _ends(self) -> list[tuple[np.ndarray, bool]]:
        """By input: the values at which some tree splits, and whether one lists categories."""
        values = [[] for _ in self.feature_names]
        listed = [False] * len(values)
        for t in self.trees:
            for node in np.flatnonzero((t.left >= 0) & ~t.fixed):
                feature = t.feature[node]
                listed[feature] |= node in t.categories
                values[feature].append(t.categories.get(node, t.threshold[node:node + 1]))
        return [(np.unique(np.concatenate([*v, []])), c) for v, c in zip(values, listed)]

    @cached_property
    def _finders(self) -> list[tuple[LeafFinder, np.ndarray]]:
        """Each tree's leaf finder and the values of its leaves."""
        found = []
        for t in self.trees:
            goes = {}
            for node in np.flatnonzero(t.left >= 0):
                ends, listed = self._ends[max(t.feature[node], 0)]
                codes = np.arange((len(ends) + 1) * (1 + listed) + 1)
                if t.fixed[node]:
                    goes[node] = np.full(len(codes), t.missing_left[node])
                    continue
                if node in t.categories:
                    goes[node] = np.isin(codes, 2 * np.searchsorted(ends, t.categories[node]) + 1)
                else:
                    last = np.searchsorted(ends, t.threshold[node])
                    goes[node] = codes <= (2 * last + 1 if listed else last)
                goes[node][-1] = t.missing_left[node]
            finder = LeafFinder(t.left, t.right, np.maximum(t.feature, 0), goes)
            found.append((finder, t.leaf_value[finder.leaves]))
        return found

    def _codes(self, x: np.ndarray) -> list[np.ndarray]:
        """Each input's values as their places among its split values; missing ones have the last code."""
        out = []
        for column, (ends, listed) in zip(x.T, self._ends):
            code = np.searchsorted(ends, column)
            if listed:
                equal = ends[np.minimum(code, len(ends) - 1)] == column if len(ends) else False
                code = 2 * code + equal
            out.append(np.where(np.isnan(column), (len(ends) + 1) * (1 + listed), code))
        return out

    def margin(self, x: np.ndarray) -> np.ndarray:
        out = np.full(x.shape[0], self.base_value, dtype=float)
        for start in range(0, len(x), STEP_ROWS):
            codes, part = self._codes(x[start:start + STEP_ROWS]), out[start:start + STEP_ROWS]
            for finder, values in self._finders:
                part += values[finder.places(codes)]
        return out

    def shap_base_value(self) -> float:
        """Expected margin: the model's base value plus every tree's cover-weighted mean."""
        return self.base_value + sum(t.expected_value() for t in self.trees)

    def shap(self, x: np.ndarray) -> np.ndarray:
        phi = np.zeros((x.shape[0], len(self.feature_names)))
        for t in self.trees:
            phi += t.shap(x, len(self.feature_names))
        return phi


def load_models(manifest: DataFrame, nodes: DataFrame,
                max_nodes: int = MAX_BROADCAST_NODES) -> dict[int, TreeModel]:
    """Collect the used trees (``tree_id < best_iteration``) of the listed models.

    Fails if the node count exceeds ``max_nodes``; :func:`load_batches` has no such limit.
    """
    used = nodes.join(F.broadcast(manifest.select("model_id", "best_iteration")), "model_id") \
        .where(F.col("tree_id") < F.col("best_iteration"))
    n_nodes = used.count()
    if n_nodes > max_nodes:
        raise ValueError(f"{n_nodes} tree nodes exceed the broadcast bound of {max_nodes}")
    man = {r["model_id"]: r for r in manifest.select(
        "model_id", "feature_names", "base_value").collect()}
    columns = ["model_id", "tree_id", "node_id", "left_child", "right_child", "feature",
               "threshold", "missing_left", "leaf_value", "cover"]
    if "left_categories" in nodes.columns:
        columns.append("left_categories")
    table = used.select(*columns).toPandas().sort_values(["model_id", "tree_id", "node_id"])
    models = {}
    for mid, row in man.items():
        names = list(row["feature_names"])
        models[int(mid)] = TreeModel(int(mid), names, float(row["base_value"]),
                                     _trees(int(mid), table[table["model_id"] == mid], names))
    return models


def _trees(model_id: int, nodes: pd.DataFrame, names: list[str]) -> list[Tree]:
    """A model's trees from its nodes, which are in order of tree and node."""
    internal = nodes["left_child"].to_numpy() >= 0
    feature = nodes["feature"].map({n: i for i, n in enumerate(names)}).fillna(-1).to_numpy(np.int64)
    unknown = nodes["feature"][internal & (feature < 0) & nodes["feature"].notna().to_numpy()]
    if len(unknown):
        raise ValueError(f"model {model_id}: split feature {unknown.iloc[0]!r} is not an input")
    number = {c: pd.to_numeric(nodes[c]).to_numpy(float) for c in ("threshold", "leaf_value", "cover")}
    missing_left = nodes["missing_left"].eq(True).to_numpy(bool)
    listed = nodes["left_categories"].to_numpy() if "left_categories" in nodes else np.full(len(nodes), None)
    node = nodes["node_id"].to_numpy(np.int64)
    starts = np.flatnonzero(np.diff(nodes["tree_id"].to_numpy(), prepend=-1))
    trees = []
    for a, b in zip(starts, [*starts[1:], len(nodes)]):
        at, size = node[a:b], int(node[b - 1]) + 1

        def column(values, default):
            out = np.full(size, default)
            out[at] = values[a:b]
            return out

        trees.append(Tree(
            column(nodes["left_child"].to_numpy(np.int64), -1), column(nodes["right_child"].to_numpy(np.int64), -1),
            column(np.where(internal, feature, -1), -1), column(np.where(internal, number["threshold"], np.nan), np.nan),
            column(missing_left, False), column(np.nan_to_num(np.where(internal, 0, number["leaf_value"])), 0.0),
            column(number["cover"], 0.0),
            {int(node[i]): np.asarray(listed[i], float) for i in range(a, b) if listed[i] is not None}))
    return trees


def load_batches(manifest: DataFrame, nodes: DataFrame,
                 max_nodes: int = MAX_BROADCAST_NODES) -> list[dict[int, TreeModel]]:
    """The used trees of all listed models, in batches of at most ``max_nodes`` nodes.

    A model may be spread over several batches: its margin is the sum over them, and
    only the first one carries its base value.
    """
    limits = F.broadcast(manifest.select("model_id", "best_iteration"))  # one row per model
    sizes = nodes.join(limits, "model_id").where(F.col("tree_id") < F.col("best_iteration")) \
        .groupBy("model_id", "tree_id").count().collect()
    trees = {(r["model_id"], -1): 0 for r in manifest.select("model_id").collect()}
    trees |= {(r["model_id"], r["tree_id"]): r["count"] for r in sizes}
    spans: list[dict[int, list[int]]] = [{}]
    held = 0
    for (model, tree), count in sorted(trees.items()):
        if spans[-1] and held + count > max_nodes:
            spans.append({})
            held = 0
        spans[-1].setdefault(model, [tree, tree])[1] = tree
        held += count
    batches, started = [], set()
    for span in spans:
        wanted = manifest.sparkSession.createDataFrame(
            [(m, a, b) for m, (a, b) in span.items()], "model_id long, __first int, __last int")
        part = nodes.join(F.broadcast(wanted), "model_id").where(
            F.col("tree_id").between(F.col("__first"), F.col("__last"))).drop("__first", "__last")
        models = load_models(manifest.where(F.col("model_id").isin(list(span))), part,
                             max(max_nodes, held))
        for m in started & set(models):
            models[m].base_value = 0.0
        started |= set(models)
        batches.append(models)
    return batches


def _matrix(values: pd.Series) -> np.ndarray:
    """Rows of equal-length arrays (None for missing) as a float matrix with NaN."""
    if not len(values):
        return np.zeros((0, 0))
    return np.array(values.tolist(), dtype=float)


SCORE_SCHEMA = T.StructType([
    T.StructField("model_id", T.LongType()), T.StructField("dataset", T.StringType()),
    T.StructField("record_id", T.LongType()), T.StructField("margin", T.DoubleType()),
    T.StructField("probability", T.DoubleType())])

SHAP_SCHEMA = T.StructType([
    T.StructField("model_id", T.LongType()), T.StructField("record_id", T.LongType()),
    T.StructField("feature", T.StringType()), T.StructField("value", T.DoubleType()),
    T.StructField("phi", T.DoubleType()), T.StructField("base_value", T.DoubleType())])


def _spread(rows: DataFrame) -> DataFrame:
    """Hash-spread rows over the shuffle partitions before the Python stage, then sort
    each partition by model so Arrow batches hold long single-model runs.

    Small upstream shuffles may be coalesced into a few partitions; the tree
    work is CPU-bound, so it gets the full partition count.
    """
    n = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    return rows.repartition(n, "model_id", "record_id").sortWithinPartitions("model_id")


def score_rows(rows: DataFrame, models: dict[int, TreeModel]) -> DataFrame:
    """Margins and probabilities for rows (model_id, dataset, record_id, features array)."""
    bc = rows.sparkSession.sparkContext.broadcast(models)

    def run(batches):
        ms = bc.value
        for pdf in batches:
            out = []
            for mid, part in pdf.groupby("model_id"):
                x = _matrix(part["features"])
                margin = ms[int(mid)].margin(x)
                out.append(pd.DataFrame({"model_id": part["model_id"].astype("int64"),
                                         "dataset": part["dataset"],
                                         "record_id": part["record_id"].astype("int64"),
                                         "margin": margin,
                                         "probability": 1.0 / (1.0 + np.exp(-margin))}))
            if out:
                yield pd.concat(out, ignore_index=True)

    return _spread(rows.select("model_id", "dataset", "record_id", "features")) \
        .mapInPandas(run, SCORE_SCHEMA)


def score_fold_models(rows: DataFrame, folds: dict[int, int],
                      batches: list[dict[int, TreeModel]]) -> DataFrame:
    """Score a run: training rows by the models that held them out, test rows by all.

    ``rows`` has one row per record (dataset, record_id, fold, features), so each record
    is moved once, however many models score it; ``folds`` gives the fold each model held
    out.  All models share one input list.
    """
    def partial(models: dict[int, TreeModel]) -> DataFrame:
        shared = rows.sparkSession.sparkContext.broadcast((models, folds))

        def run(frames):
            own, held_out = shared.value
            for pdf in frames:
                x = _matrix(pdf["features"])
                test, fold = (pdf["dataset"] == "test").to_numpy(), pdf["fold"].to_numpy(dtype=float)
                for mid, model in own.items():
                    mine = test | (fold == held_out[mid])
                    if mine.any():
                        yield pd.DataFrame({
                            "model_id": mid, "dataset": pdf["dataset"][mine],
                            "record_id": pdf["record_id"][mine], "margin": model.margin(x[mine])})

        return spread.mapInPandas(run, "model_id long, dataset string, record_id long, margin double")

    n = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    spread = rows.select("dataset", "record_id", "fold", "features").repartition(n, "record_id")
    margins = partial(batches[0])
    for models in batches[1:]:
        margins = margins.unionByName(partial(models))
    if len(batches) > 1:
        margins = margins.groupBy("model_id", "dataset", "record_id").agg(F.sum("margin").alias("margin"))
    return margins.withColumn("probability", 1 / (1 + F.exp(-F.col("margin"))))


def explain_batches(rows: DataFrame, batches: list[dict[int, TreeModel]]) -> DataFrame:
    """:func:`explain_rows` for models in several batches; contributions of trees add up."""
    parts = [explain_rows(rows.where(F.col("model_id").isin(list(models))), models) for models in batches]
    if len(parts) == 1:
        return parts[0]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.groupBy("model_id", "record_id", "feature").agg(
        F.first("value").alias("value"), F.sum("phi").alias("phi"), F.sum("base_value").alias("base_value"))


def explain_rows(rows: DataFrame, models: dict[int, TreeModel]) -> DataFrame:
    """Long table of exact TreeSHAP values for rows (model_id, record_id, features array)."""
    bc = rows.sparkSession.sparkContext.broadcast(models)

    def run(batches):
        ms = bc.value
        for pdf in batches:
            out = []
            for mid, part in pdf.groupby("model_id"):
                model = ms[int(mid)]
                x = _matrix(part["features"])
                phi = model.shap(x)
                k = len(model.feature_names)
                n = len(part)
                out.append(pd.DataFrame({
                    "model_id": np.repeat(part["model_id"].to_numpy(dtype="int64"), k),
                    "record_id": np.repeat(part["record_id"].to_numpy(dtype="int64"), k),
                    "feature": np.tile(np.array(model.feature_names, dtype=object), n),
                    "value": x.reshape(-1),
                    "phi": phi.reshape(-1),
                    "base_value": np.full(n * k, model.shap_base_value())}))
            if out:
                yield pd.concat(out, ignore_index=True)

    return _spread(rows.select("model_id", "record_id", "features")).mapInPandas(run, SHAP_SCHEMA)


def explain_ensemble(rows: DataFrame, batches: list[dict[int, TreeModel]]) -> DataFrame:
    """Explain rows (record_id, features) by the mean of a run's models, which share one input list.

    Returns record_id, features, ``phi`` (mean contributions, one for each feature), ``base_value`` (mean
    expected margin) and ``probability`` (mean over the models).  Every batch adds its trees to the sums
    that a row carries, so a record is moved once, however many models explain it.
    """
    place = {m: i for i, m in enumerate(sorted({m for models in batches for m in models}))}
    inputs = {tuple(m.feature_names) for models in batches for m in models.values()}
    if len(inputs) != 1:
        raise ValueError("the models of a run must share one input list")
    base = sum(m.shap_base_value() for models in batches for m in models.values()) / len(place)
    n = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    state = rows.repartition(n, "record_id").select(
        "record_id", "features", F.array_repeat(F.lit(0.0), len(next(iter(inputs)))).alias("phi"),
        F.array_repeat(F.lit(0.0), len(place)).alias("margins"))
    for models in batches:
        state = _add_explanations(state, models, place)
        if len(batches) > 1:
            state = materialize(state)  # so that a task holds one batch of models at a time
    total = F.aggregate("margins", F.lit(0.0), lambda acc, m: acc + 1 / (1 + F.exp(-m)))
    return state.select("record_id", "features", "phi", F.lit(base).alias("base_value"),
                        (total / len(place)).alias("probability"))


def _add_explanations(state: DataFrame, models: dict[int, TreeModel], place: dict[int, int]) -> DataFrame:
    shared = state.sparkSession.sparkContext.broadcast(models)

    def run(frames):
        for pdf in frames:
            if not len(pdf):
                continue
            x, phi, margins = (_matrix(pdf[c]) for c in ("features", "phi", "margins"))
            for mid, model in shared.value.items():
                phi += model.shap(x) / len(place)
                margins[:, place[mid]] += model.margin(x)
            yield pdf.assign(phi=list(phi), margins=list(margins))

    return state.mapInPandas(run, state.schema)


ENSEMBLE_SCHEMA = T.StructType([
    T.StructField("record_id", T.LongType()), T.StructField("model_run", T.StringType()),
    T.StructField("probability", T.DoubleType()), T.StructField("decision", T.IntegerType())])


def score_ensembles(rows: DataFrame, models: dict[int, TreeModel], runs: dict[str, list[int]],
                    cutoffs: dict[str, float]) -> DataFrame:
    """Mean probability over a run's models and the decision at its cutoff.

    ``rows`` holds record_id, model_run and ``features`` aligned with the
    run's input names (shared by all models of the run).  Works on batch and
    streaming frames alike.
    """
    for run, ids in runs.items():
        names = {tuple(models[i].feature_names) for i in ids}
        if len(names) != 1:
            raise ValueError(f"models of run {run!r} do not share one input list")
    bc = rows.sparkSession.sparkContext.broadcast((models, runs, cutoffs))

    def run(batches):
        ms, rs, cuts = bc.value
        for pdf in batches:
            out = []
            for name, part in pdf.groupby("model_run"):
                x = _matrix(part["features"])
                probs = np.mean([1.0 / (1.0 + np.exp(-ms[i].margin(x))) for i in rs[name]], axis=0)
                out.append(pd.DataFrame({"record_id": part["record_id"].astype("int64"),
                                         "model_run": name, "probability": probs,
                                         "decision": (probs > cuts[name]).astype("int32")}))
            if out:
                yield pd.concat(out, ignore_index=True)

    return rows.select("record_id", "model_run", "features").mapInPandas(run, ENSEMBLE_SCHEMA)

