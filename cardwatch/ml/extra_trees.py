"""Extremely randomized trees (Geurts, Ernst and Wehenkel 2006) trained on Spark.

MLlib has no such model, so all trees are grown together, one level at a
time, without bootstrap: every tree sees every training row.

Each row carries an array with its node in every tree (heap numbering, root
1, children ``2n`` and ``2n + 1``; 0 means the row does not train that tree).
One level costs two passes over the rows, each ending in a small aggregate:

1. per (tree, node): row count, positives, and each feature's min and max;
2. for ``max_features`` candidate features of each open node, a threshold
   drawn uniformly in the node's range; per candidate, the rows and positives
   falling left (``x <= threshold``).

Only these per-node statistics reach the driver (at most trees x 2^depth
nodes, a bound set by the parameters, not by the data). The driver keeps the
candidate with the largest Gini decrease and the rows move to their child
nodes by a map lookup inside a projection, so no row is ever shuffled.

Several models can be grown in the same passes (for example the folds of a
cross-validation and the final model): each is a group of trees with its own
row membership.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardwatch.session import checkpoint_root

NODE_SCHEMA = T.StructType([
    T.StructField("tree", T.IntegerType()), T.StructField("node", T.LongType()),
    T.StructField("feature", T.IntegerType()), T.StructField("threshold", T.DoubleType()),
    T.StructField("n", T.LongType()), T.StructField("positives", T.LongType()),
])


def array_literal(values: list, element_type: str) -> Column:
    """Numbers as a constant array, sent to the JVM as one text rather than by a call for each of them."""
    return F.split(F.lit(",".join(map(repr, values))), ",").cast(f"array<{element_type}>")


@dataclass
class ExtraTreesModel:
    """Fitted trees. ``splits[t][node] = (feature, threshold)``; ``leaves[t][node] = (n, positives)``."""

    features: list[str]
    n_trees: int
    splits: list[dict] = field(default_factory=list)
    leaves: list[dict] = field(default_factory=list)

    def _depth(self) -> int:
        deepest = max([node for t in range(self.n_trees) for node in list(self.splits[t]) + list(self.leaves[t])]
                      + [1])
        return deepest.bit_length() - 1

    def probability(self, columns: list[Column] | None = None) -> Column:
        """Mean leaf fraud share over the trees (features as doubles, no NULLs).

        The trees are flattened into three array literals indexed by
        ``tree * span + node`` (split feature or -1 at a leaf, threshold, leaf
        share). Each row walks every tree with ``aggregate`` over the levels,
        so the expression has the same small size for any number of nodes.
        """
        cols = columns or [F.col(c) for c in self.features]
        depth = self._depth()
        span = 1 << (depth + 1)
        feat = [-1] * (self.n_trees * span)
        thr = [0.0] * (self.n_trees * span)
        val = [0.0] * (self.n_trees * span)
        for t in range(self.n_trees):
            for node, (f, threshold) in self.splits[t].items():
                feat[t * span + node] = int(f)
                thr[t * span + node] = float(threshold)
            for node, (n, pos) in self.leaves[t].items():
                val[t * span + node] = pos / n if n else 0.0
        feat_a, thr_a, val_a = array_literal(feat, "int"), array_literal(thr, "double"), array_literal(val, "double")
        x = F.array(*[c.cast("double") for c in cols])

        def leaf_of(t: Column) -> Column:
            def step(node: Column, _: Column) -> Column:
                at = t * F.lit(span) + node + F.lit(1)
                f = F.element_at(feat_a, at)
                right = F.try_element_at(x, f + F.lit(1)) > F.element_at(thr_a, at)
                return F.when(f < F.lit(0), node).otherwise(node * F.lit(2) + right.cast("int"))
            return F.aggregate(F.sequence(F.lit(1), F.lit(depth)), F.lit(1), step) if depth > 0 else F.lit(1)

        total = F.aggregate(F.sequence(F.lit(0), F.lit(self.n_trees - 1)), F.lit(0.0),
                            lambda acc, t: acc + F.element_at(val_a, t * F.lit(span) + leaf_of(t) + F.lit(1)))
        return total / F.lit(float(self.n_trees))

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """One row per node: splits carry feature and threshold, leaves their counts."""
        rows = []
        for t in range(self.n_trees):
            for node, (f, thr) in self.splits[t].items():
                rows.append((t, node, f, thr, None, None))
            for node, (n, pos) in self.leaves[t].items():
                rows.append((t, node, None, None, n, pos))
        return spark.createDataFrame(rows, NODE_SCHEMA)

    def save(self, spark: SparkSession, path: str) -> None:
        self.to_frame(spark).coalesce(1).write.mode("errorifexists").parquet(f"{path}/nodes")
        spark.createDataFrame([(i, name) for i, name in enumerate(self.features)], "position int, feature string") \
            .coalesce(1).write.mode("errorifexists").parquet(f"{path}/features")

    @staticmethod
    def load(spark: SparkSession, path: str) -> "ExtraTreesModel":
        names = [r["feature"] for r in spark.read.parquet(f"{path}/features").orderBy("position").collect()]
        nodes = spark.read.parquet(f"{path}/nodes").collect()
        n_trees = max(r["tree"] for r in nodes) + 1
        model = ExtraTreesModel(names, n_trees, [dict() for _ in range(n_trees)], [dict() for _ in range(n_trees)])
        for r in nodes:
            if r["feature"] is not None:
                model.splits[r["tree"]][r["node"]] = (r["feature"], r["threshold"])
            else:
                model.leaves[r["tree"]][r["node"]] = (r["n"], r["positives"])
        return model


def _gini_loss(n, pos):
    """n times the Gini impurity of a node with ``pos`` positives out of ``n``."""
    n = np.asarray(n, dtype=float)
    pos = np.asarray(pos, dtype=float)
    with np.errstate(invalid="ignore", divide="ignore"):
        p = np.where(n > 0, pos / n, 0.0)
    return n * (1.0 - p * p - (1.0 - p) * (1.0 - p))


def fit_extra_trees(df: DataFrame, features: list[str], label: str = "label", groups: list[Column] | None = None,
                    n_trees: int = 60, max_depth: int = 6, seed: int = 42,
                    max_features: int | None = None) -> list[ExtraTreesModel]:
    """Fit one extra-trees model per membership column in ``groups``.

    ``features`` are double columns without NULLs, ``label`` is 0/1. Each
    entry of ``groups`` is a boolean column choosing the rows that train that
    model (default: one model on all rows). Nodes stop splitting at
    ``max_depth``, when pure, below two rows, or when every feature is
    constant. ``max_features`` defaults to floor(sqrt(number of features)).
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    groups = groups or [F.lit(True)]
    k_feat = max_features or max(1, int(math.floor(math.sqrt(len(features)))))
    n_slots = len(groups) * n_trees
    span = 1 << (max_depth + 1)
    member = [F.when(g, F.lit(1).cast("long")).otherwise(F.lit(0).cast("long")) for g in groups]
    rows = df.select(F.array(*[F.col(c).cast("double") for c in features]).alias("x"),
                     F.col(label).cast("long").alias("y"),
                     F.concat(*[F.array_repeat(m, n_trees) for m in member]).alias("nodes")).checkpoint(eager=True)

    splits = [dict() for _ in range(n_slots)]
    stale = None
    for depth in range(max_depth):
        level = rows.select(F.posexplode("nodes").alias("slot", "node"), "x", "y") \
            .filter(F.col("node") >= F.lit(1 << depth))
        stats = level.groupBy("slot", "node").agg(
            F.count(F.lit(1)).alias("n"), F.sum("y").alias("pos"),
            *[F.min(F.col("x")[j]).alias(f"lo{j}") for j in range(len(features))],
            *[F.max(F.col("x")[j]).alias(f"hi{j}") for j in range(len(features))]).collect()
        if stale is not None:
            # The statistics pass has just filled the cache of this level's rows.
            stale.unpersist()
            stale = None
        candidates, node_stats = [], {}
        for r in stats:
            n, pos = r["n"], r["pos"]
            if n < 2 or pos == 0 or pos == n:
                continue
            varying = [j for j in range(len(features)) if r[f"hi{j}"] > r[f"lo{j}"]]
            if not varying:
                continue
            rng = np.random.default_rng([seed, r["slot"] % n_trees, r["node"]])
            chosen = rng.permutation(varying)[:k_feat]
            node_stats[(r["slot"], r["node"])] = (n, pos)
            for j in chosen:
                lo, hi = r[f"lo{j}"], r[f"hi{j}"]
                thr = float(lo + rng.random() * (hi - lo))
                if thr >= hi:
                    thr = float(np.nextafter(hi, lo))
                candidates.append((int(r["slot"]), int(r["node"]), int(j), thr))
        if not candidates:
            break
        cand = spark.createDataFrame(candidates, "slot int, node long, feature int, threshold double")
        left = F.col("x")[F.col("feature")] <= F.col("threshold")
        counts = level.join(F.broadcast(cand), ["slot", "node"]).groupBy("slot", "node", "feature", "threshold").agg(
            F.count_if(left).alias("nl"), F.sum(F.when(left, F.col("y")).otherwise(F.lit(0))).alias("pl")).collect()
        best = {}
        for r in counts:
            n, pos = node_stats[(r["slot"], r["node"])]
            nl, pl = r["nl"], r["pl"]
            gain = float(_gini_loss(n, pos) - _gini_loss(nl, pl) - _gini_loss(n - nl, pos - pl))
            key = (r["slot"], r["node"])
            # Ties keep the lower feature index, so the choice does not depend on row order.
            if nl == 0 or nl == n:
                continue
            if key not in best or gain > best[key][0] or (gain == best[key][0] and r["feature"] < best[key][1]):
                best[key] = (gain, r["feature"], r["threshold"])
        if not best:
            break
        keys, feats, thrs = [], [], []
        for (slot, node), (_, f, thr) in best.items():
            splits[slot][node] = (f, thr)
            keys.append(slot * span + node)
            feats.append(f)
            thrs.append(thr)
        fmap = F.map_from_arrays(F.lit(keys).cast("array<bigint>"), F.lit(feats).cast("array<int>"))
        tmap = F.map_from_arrays(F.lit(keys).cast("array<bigint>"), F.lit(thrs).cast("array<double>"))

        def step(node: Column, slot: Column) -> Column:
            key = slot.cast("long") * F.lit(span) + node
            f = F.try_element_at(fmap, key)
            thr = F.try_element_at(tmap, key)
            go_right = F.when(F.col("x")[f] <= thr, F.lit(0)).otherwise(F.lit(1)).cast("long")
            return F.when(f.isNull(), node).otherwise(node * F.lit(2) + go_right)

        # Kept in memory (spilling to disk) between levels, filled by the next
        # statistics pass; a lost block is rebuilt from the saved rows of level
        # 0 by the few projections since.
        moved = rows.select("x", "y", F.transform("nodes", step).alias("nodes")).persist(StorageLevel.MEMORY_AND_DISK)
        if depth > 0:
            stale = rows
        rows = moved

    leaf_rows = rows
    leaf_stats = leaf_rows.select(F.posexplode("nodes").alias("slot", "node"), "y").filter(F.col("node") >= 1) \
        .groupBy("slot", "node").agg(F.count(F.lit(1)).alias("n"), F.sum("y").alias("pos")).collect()
    leaves = [dict() for _ in range(n_slots)]
    for r in leaf_stats:
        leaves[r["slot"]][r["node"]] = (int(r["n"]), int(r["pos"]))
    leaf_rows.unpersist()
    if stale is not None:
        stale.unpersist()
    models = []
    for g in range(len(groups)):
        sl = range(g * n_trees, (g + 1) * n_trees)
        models.append(ExtraTreesModel(list(features), n_trees, [splits[s] for s in sl], [leaves[s] for s in sl]))
    return models
