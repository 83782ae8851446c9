"""Model parameter tables: packing, checking and sharing with scoring tasks.

Models are data.  A tree ensemble is a table of nodes, a segment network a
table of gate weight rows plus a scaler row.  Packing turns each model into
one row, small enough to broadcast to every task that scores.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lagcast import N_FEATURES

NODE_FIELDS = ["tree_id", "node_id", "feature", "threshold", "left_id", "right_id", "value"]
LAYER_FIELDS = ["layer", "gate", "unit", "weights", "bias", "activation"]


def _zero_scale_as_one(x_scale: str = "x_scale"):
    return F.transform(x_scale, lambda v: F.when(v == 0, F.lit(1.0)).otherwise(v))


def scan_model_tables(tree_models: DataFrame, tree_nodes: DataFrame,
                      network_weights: DataFrame, scalers: DataFrame) -> DataFrame:
    """One row per model: trees with their sorted nodes, networks with their sorted
    layers and scaler (a zero scale stored as 1)."""
    nodes = (tree_nodes.groupBy("model_id")
             .agg(F.sort_array(F.collect_list(F.struct(*NODE_FIELDS))).alias("nodes")))
    trees = (tree_models.select("model_id", "base_score", "left_on_equal")
             .join(nodes, "model_id", "left")
             .select("model_id", F.lit("tree").alias("kind"), "base_score", "left_on_equal", "nodes",
                     F.lit(None).cast("array<struct<layer:int,gate:string,unit:int,weights:array<double>,"
                                      "bias:double,activation:string>>").alias("layers"),
                     F.lit(None).cast("array<double>").alias("x_center"),
                     F.lit(None).cast("array<double>").alias("x_scale"),
                     F.lit(None).cast("double").alias("y_center"),
                     F.lit(None).cast("double").alias("y_scale")))
    layers = (network_weights.groupBy("model_id")
              .agg(F.sort_array(F.collect_list(F.struct(*LAYER_FIELDS))).alias("layers")))
    nets = (layers.join(scalers, "model_id", "left")
            .select("model_id", F.lit("lstm").alias("kind"),
                    F.lit(None).cast("double").alias("base_score"),
                    F.lit(None).cast("boolean").alias("left_on_equal"),
                    F.lit(None).cast(trees.schema["nodes"].dataType).alias("nodes"),
                    "layers", "x_center", _zero_scale_as_one().alias("x_scale"),
                    "y_center", "y_scale"))
    return trees.unionByName(nets)


def pack_networks(network_weights: DataFrame, scalers: DataFrame, prefix: str = "m_") -> DataFrame:
    """One row per network model with gate rows split out, ready to broadcast.

    Columns: ``model_id`` and, prefixed with ``prefix``: ``layers`` (per recurrent
    layer, in order, its gate rows ``i``, ``g`` and ``o`` sorted by unit), ``head``
    (the dense row), ``x_center``, ``x_scale`` (zeros stored as 1), ``y_center``,
    ``y_scale``.  Models without a scaler are left out, as they cannot be served.
    """
    rows = network_weights.dropDuplicates(["model_id", "layer", "gate", "unit"])
    own = F.struct(*LAYER_FIELDS)

    def gate(name):
        return F.sort_array(F.collect_list(F.when(F.col("gate") == name, own))).alias(name)

    layers = (rows.where(F.col("gate").isin("i", "g", "o")).groupBy("model_id", "layer").agg(gate("i"), gate("g"), gate("o"))
              .groupBy("model_id").agg(F.sort_array(F.collect_list(F.struct("layer", "i", "g", "o"))).alias("layers")))
    heads = rows.where("gate = 'dense'").groupBy("model_id").agg(F.min(own).alias("head"))
    p = prefix
    return (layers.join(heads, "model_id", "left").join(scalers, "model_id")
            .select("model_id", F.col("layers").alias(p + "layers"), F.col("head").alias(p + "head"),
                    F.col("x_center").alias(p + "x_center"),
                    _zero_scale_as_one().alias(p + "x_scale"),
                    F.col("y_center").alias(p + "y_center"), F.col("y_scale").alias(p + "y_scale")))


def validate_model_tables(tree_models: DataFrame, tree_nodes: DataFrame,
                          network_weights: DataFrame, scalers: DataFrame,
                          n_features: int = N_FEATURES) -> DataFrame:
    """Structural faults per model and check; ``ok`` when a check finds none.

    Trees: ``root`` (trees without node 0), ``children`` (inner nodes whose
    child is null or not a node of the same tree), ``leaves`` (leaves without a
    value), ``features`` (inner nodes reading a slot outside the feature row or
    without a threshold).  Networks: ``gates`` (gates whose unit count differs
    from gate i's), ``inputs`` (layer-0 rows not of the feature length),
    ``head`` (dense rows whose length is not the unit count), ``scaler`` (no
    scaler row or arrays of the wrong length), ``zero_scale`` (zero scales).
    """
    nodes = tree_nodes.dropDuplicates(["model_id", "tree_id", "node_id"])
    ids = nodes.select("model_id", "tree_id", F.col("node_id").alias("child_id"))
    inner = nodes.where(F.col("feature") != -1)
    left = ids.withColumnRenamed("child_id", "left_id").withColumn("left_ok", F.lit(True))
    right = ids.withColumnRenamed("child_id", "right_id").withColumn("right_ok", F.lit(True))
    bad_children = (inner.join(left, ["model_id", "tree_id", "left_id"], "left")
                    .join(right, ["model_id", "tree_id", "right_id"], "left")
                    .groupBy("model_id")
                    .agg(F.count_if(F.col("left_ok").isNull() | F.col("right_ok").isNull())
                         .alias("children")))
    per_tree = (nodes.groupBy("model_id", "tree_id")
                .agg(F.max(F.when(F.col("node_id") == 0, 1).otherwise(0)).alias("has_root"))
                .groupBy("model_id").agg(F.count_if(F.col("has_root") == 0).alias("root")))
    node_checks = (nodes.groupBy("model_id").agg(
        F.count_if((F.col("feature") == -1) & F.col("value").isNull()).alias("leaves"),
        F.count_if((F.col("feature") != -1)
                   & ((F.col("feature") < 0) | (F.col("feature") >= n_features)
                      | F.col("threshold").isNull())).alias("features")))
    trees = (tree_models.select("model_id")
             .join(per_tree, "model_id", "left")
             .join(bad_children, "model_id", "left")
             .join(node_checks, "model_id", "left")
             .select("model_id", F.explode(F.array(*[
                 F.struct(F.lit(c).alias("check"), F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias("bad"))
                 for c in ["root", "children", "leaves", "features"]])).alias("c")))

    w = network_weights.dropDuplicates(["model_id", "layer", "gate", "unit"])
    units = (w.where((F.col("layer") == 0) & F.col("gate").isin("i", "g", "o"))
             .groupBy("model_id").pivot("gate", ["i", "g", "o"]).agg(F.countDistinct("unit")))
    n_units = F.coalesce(F.col("i"), F.lit(0))
    gates = units.select("model_id", n_units.alias("n_units"),
                         ((F.coalesce(F.col("g"), F.lit(0)) != n_units).cast("int")
                          + (F.coalesce(F.col("o"), F.lit(0)) != n_units).cast("int")).alias("gates"))
    rows = (w.join(gates.select("model_id", "n_units"), "model_id", "left")
            .groupBy("model_id").agg(
                F.count_if((F.col("layer") == 0) & (F.size("weights") != n_features)).alias("inputs"),
                F.count_if((F.col("gate") == "dense")
                           & (F.size("weights") != F.coalesce(F.col("n_units"), F.lit(0)))).alias("head")))
    sc = scalers.select(
        "model_id",
        F.when((F.size("x_center") == n_features) & (F.size("x_scale") == n_features), 0)
        .otherwise(1).alias("scaler_bad"),
        F.size(F.filter("x_scale", lambda v: v == 0)).alias("zero_scale"))
    nets = (w.select("model_id").distinct()
            .join(gates, "model_id", "left").join(rows, "model_id", "left").join(sc, "model_id", "left")
            .select("model_id", F.explode(F.array(
                F.struct(F.lit("gates").alias("check"), F.coalesce("gates", F.lit(0)).cast("bigint").alias("bad")),
                F.struct(F.lit("inputs").alias("check"), F.coalesce("inputs", F.lit(0)).cast("bigint").alias("bad")),
                F.struct(F.lit("head").alias("check"), F.coalesce("head", F.lit(0)).cast("bigint").alias("bad")),
                F.struct(F.lit("scaler").alias("check"), F.coalesce("scaler_bad", F.lit(1)).cast("bigint").alias("bad")),
                F.struct(F.lit("zero_scale").alias("check"), F.coalesce("zero_scale", F.lit(0)).cast("bigint").alias("bad")),
            )).alias("c")))
    return (trees.unionByName(nets)
            .select("model_id", F.col("c.check").alias("check"), F.col("c.bad").alias("bad"))
            .withColumn("ok", F.col("bad") == 0))
