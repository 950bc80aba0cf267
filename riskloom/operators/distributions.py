"""Where each value of a feature stands among all others, and what follows from that.

All functions first count the rows of each distinct value, so ties collapse before anything is
sorted and no task holds a whole feature.  Most take long rows: one per record and feature, NULL for
a missing value.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.operators.ranking import prefix_sums
from riskloom.operators.stats import MISSING, ordered_codes
from riskloom.session import stage

#: Records whose features are kept together, and rows of a feature that one task ranks, about.
BLOCK_ROWS = 50_000
RANK_ROWS = 2_000_000


def value_counts(long: DataFrame, keys: list[str], counts: dict[str, Column]) -> DataFrame:
    """Per distinct ``value``, each count and ``<name>_below``, the same count over smaller values.

    NULL ranks below every number, then minus infinity.
    """
    per_value = long.groupBy(*keys, "value").agg(*[F.count_if(c).alias(n) for n, c in counts.items()])
    return prefix_sums(per_value, keys, ["value"], {f"{n}_below": F.col(n) for n in counts})


def distribution_distance(long: DataFrame, keys: list[str], first: Column, second: Column) -> DataFrame:
    """Missing shares of two samples and the largest gap between their distribution functions.

    ``first`` and ``second`` tell which rows belong to which sample.  A share is NULL without
    rows, the distance if either sample has no present value.
    """
    present = F.col("value").isNotNull()
    ranked = value_counts(long, keys, {"first": first & present, "second": second & present,
                                       "first_missing": first & ~present, "second_missing": second & ~present})
    names = ["first", "second", "first_missing", "second_missing"]
    totals = ranked.groupBy(*keys).agg(*[F.sum(n).alias(f"{n}_total") for n in names])
    joined = ranked.join(F.broadcast(totals), keys)  # one row per feature

    def share(sample: str) -> Column:
        return F.try_divide(F.col(f"{sample}_below") + F.col(sample), F.col(f"{sample}_total"))

    def missing(sample: str) -> Column:
        gone = F.first(f"{sample}_missing_total")
        return F.try_divide(gone, gone + F.first(f"{sample}_total")).alias(f"{sample}_missing")

    return joined.groupBy(*keys).agg(missing("first"), missing("second"),
                                     F.max(F.abs(share("first") - share("second"))).alias("distance"))


def _packed(counts: np.ndarray) -> bytes:
    """Counts in as few bytes each as the largest one needs."""
    return counts.astype(np.min_scalar_type(int(counts.max(initial=0)))).tobytes()


def _unpacked(packed: bytes, size: int) -> np.ndarray:
    return np.frombuffer(packed, f"u{len(packed) // max(size, 1) or 1}").astype(np.int64)


_BLOCK = pa.schema([("group", pa.string()), ("block", pa.int64()), ("position", pa.int32()), ("part", pa.int32()),
                    ("size", pa.int32()), *[(c, pa.binary()) for c in ("values", "bad", "good", "codes")]])
_RANKED = pa.schema([*list(_BLOCK)[:5], ("ranks", pa.binary()), *[(c, pa.int64()) for c in ("bad", "good", "present")],
                     ("wins", pa.float64())])
_PRODUCTS = pa.schema([("group", pa.string()), ("position", pa.int32()), ("other", pa.int32()), ("product", pa.float64())])


def _ddl(schema: pa.Schema) -> str:
    names = {pa.int32(): "int", pa.int64(): "long", pa.float64(): "double"}
    return ", ".join(f"`{f.name}` {names.get(f.type, str(f.type))}" for f in schema)


def _part_ends(rows: DataFrame, parts: int) -> dict[tuple[str, int], np.ndarray]:
    """Values that cut each feature into parts of about equal numbers of rows, from some of the rows.

    They only share out the work: any ends give the same ranks.
    """
    if parts < 2:
        return {}
    shares = [i / parts for i in range(1, parts)]
    found = rows.sample(min(1.0, 2000 / RANK_ROWS), seed=1).select(
        "group", F.posexplode("features").alias("position", "value")).groupBy("group", "position").agg(
        F.percentile_approx("value", shares).alias("ends")).where(F.col("ends").isNotNull()).collect()
    return {(r["group"], r["position"]): np.unique(ordered_codes(pa.array(r["ends"], pa.float64()))) for r in found}


def _blocks(ends: dict[tuple[str, int], np.ndarray]):
    """Stage that counts each feature's distinct values in a block of records, and keeps which record has which."""
    def block_rows(table: pa.Table, group: str, block: int) -> Iterator[pa.RecordBatch]:
        label = table.column("label").to_numpy()
        flat = ordered_codes(pa.concat_arrays([c.flatten() for c in table.column("features").chunks]))
        for position, column in enumerate(np.ascontiguousarray(flat.reshape(len(table), -1).T)):
            values, codes = np.unique(column, return_inverse=True)
            bad, good = (np.bincount(codes[label == k], minlength=len(values)) for k in (1, 0))
            at = {"group": group, "block": block, "position": position}
            cuts = [0, *np.searchsorted(values, ends.get((group, position), []), side="right").tolist(), len(values)]
            rows = [at | {"part": i, "size": b - a, "values": values[a:b].tobytes(), "bad": _packed(bad[a:b]),
                          "good": _packed(good[a:b])} for i, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a]
            rows.append(at | {"part": -1, "size": len(codes), "codes": _packed(codes)})
            yield pa.RecordBatch.from_pylist(rows, schema=_BLOCK)

    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, list[pa.RecordBatch]] = {}
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for group in pc.unique(batch.column("group")).to_pylist():
                mine = held.setdefault(group, [])
                mine.append(batch.filter(pc.equal(batch.column("group"), group)))
                if sum(map(len, mine)) >= BLOCK_ROWS:
                    yield from block_rows(pa.Table.from_batches(held.pop(group)), group, number)
                    number += 1
        for group, mine in held.items():
            yield from block_rows(pa.Table.from_batches(mine), group, number)
            number += 1
    return make


def _rank(table: pa.Table) -> pa.Table:
    """Twice the mean rank of each block's values within one part of a feature, and the part's totals."""
    rows = table.select(["group", "block", "position", "part", "size"]).to_pylist()
    values, place = np.unique(np.concatenate([np.frombuffer(v.as_buffer(), np.int64) for v in table.column("values")]),
                              return_inverse=True)
    bad, good = (np.bincount(place, np.concatenate([
        _unpacked(v.as_py(), r["size"]) for v, r in zip(table.column(name), rows)]), len(values)).astype(np.int64)
        for name in ("bad", "good"))
    own = bad + good
    ranks = (2 * np.cumsum(own) - own)[place]
    end = 0
    for row in rows:
        row["ranks"] = _packed(ranks[end:end + row["size"]])
        end += row["size"]
    rows[0] |= {"bad": int(bad.sum()), "good": int(good.sum()), "present": int(own[values != MISSING].sum()),
                "wins": float((bad * (np.cumsum(good) - good / 2)).sum())}
    return pa.Table.from_pylist(rows, schema=_RANKED)


def _products(table: pa.Table) -> pa.Table:
    """Sums of products of all features' ranks over one block of records."""
    codes, ranks = {}, {}
    for r in sorted(table.to_pylist(), key=lambda r: (r["position"], r["part"])):
        if r["part"] < 0:
            codes[r["position"]] = _unpacked(r["codes"], r["size"])
        else:
            ranks.setdefault(r["position"], []).append(
                (_unpacked(r["ranks"], r["size"]) + 2 * r["below"] - r["records"]) / max(r["records"], 1))
    x = np.stack([np.concatenate(ranks[i])[codes[i]] for i in sorted(codes)])
    total = x @ x.T
    position, other = np.indices(total.shape, np.int32)
    return pa.table([pa.array([table.column("group")[0].as_py()] * total.size), position.ravel(), other.ravel(),
                     total.ravel()], schema=_PRODUCTS)


def rank_features(records: DataFrame, size: int) -> tuple[DataFrame, DataFrame]:
    """How well each feature's ranks separate the labels, and how they correlate, by group.

    ``records`` has (group string, label, features array<double>), about ``size`` rows.  Returns (group,
    position, present, auc), and (group, position, other, correlation) for every ordered pair of features.
    Missing values rank lowest, equal ones share their mean rank; the correlation is Pearson's, NULL
    where a feature is constant.

    Records stay together in blocks.  Only a block's distinct values travel to be ranked, each feature's
    in parts of neighbouring values, and only their ranks come back.
    """
    rows = records.select("group", F.col("label").cast("double"), F.col("features").cast("array<double>"))
    ends = _part_ends(rows, size // RANK_ROWS + 1)
    blocks = stage(rows.mapInArrow(_blocks(ends), _ddl(_BLOCK)), "feature_blocks")
    ranked = stage(blocks.where("part >= 0").groupBy("group", "position", "part").applyInArrow(
        _rank, _ddl(_RANKED)), "feature_ranks")
    # One row per part of a feature.
    feature = Window.partitionBy("group", "position")
    before = feature.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = ranked.where(F.col("wins").isNotNull()).select(
        "group", "position", "part", "bad", "good", "present", "wins",
        F.coalesce(F.sum(F.col("bad") + F.col("good")).over(before), F.lit(0)).alias("below"),
        F.coalesce(F.sum("good").over(before), F.lit(0)).alias("good_below"),
        F.sum(F.col("bad") + F.col("good")).over(feature).alias("records"))
    separation = parts.groupBy("group", "position").agg(
        F.sum("present").alias("present"),
        F.try_divide(F.sum(F.col("wins") + F.col("bad") * F.col("good_below")),
                     F.sum("bad").cast("double") * F.sum("good")).alias("auc"))
    placed = ranked.select("group", "block", "position", "part", "size", "ranks").join(
        F.broadcast(parts.select("group", "position", "part", "below", "records")), ["group", "position", "part"])
    total = (blocks.where("part < 0").select("group", "block", "position", "part", "size", "codes")
             .unionByName(placed, allowMissingColumns=True).groupBy("group", "block").applyInArrow(_products, _ddl(_PRODUCTS))
             .groupBy("group", "position", "other").agg(F.sum("product").alias("product")))
    total = stage(total, "rank_products")  # one row per pair of features
    norms = total.where(F.col("position") == F.col("other")).select("group", "position", F.sqrt("product").alias("norm"))
    return separation, total.join(norms, ["group", "position"]).join(
        norms.select("group", F.col("position").alias("other"), F.col("norm").alias("other_norm")), ["group", "other"]) \
        .where(F.col("position") != F.col("other")) \
        .select("group", "position", "other",
                F.try_divide("product", F.col("norm") * F.col("other_norm")).alias("correlation"))
