"""Fitting tree ensembles with Spark MLlib and exporting them as tree tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lagcast import N_LAGS


def fit_gbt(train: DataFrame, work_dir: str, max_iter: int = 40, max_depth: int = 5,
            step_size: float = 0.1, seed: int = 7) -> DataFrame:
    """Fit MLlib's ``GBTRegressor`` on ``features`` / ``revenue`` rows and return
    it in the tree-node layout (``base_score`` 0, ``<`` comparisons)."""
    from pyspark.ml.regression import GBTRegressor

    gbt = GBTRegressor(featuresCol="fv", labelCol="label", maxIter=max_iter, maxDepth=max_depth,
                       stepSize=step_size, seed=seed, maxBins=64)
    return _fit_and_export(gbt, train, f"{work_dir}/gbt", F.col("weight"))


def fit_forest(train: DataFrame, work_dir: str, n_trees: int = 12, max_depth: int = 6, seed: int = 7) -> DataFrame:
    """Fit MLlib's ``RandomForestRegressor`` on ``features`` / ``revenue`` rows and return
    it in the tree-node layout.  All trees grow together, one pass over the rows per level."""
    from pyspark.ml.regression import RandomForestRegressor

    forest = RandomForestRegressor(featuresCol="fv", labelCol="label", numTrees=n_trees, maxDepth=max_depth,
                                   seed=seed, maxBins=64)
    return _fit_and_export(forest, train, f"{work_dir}/forest", F.lit(1.0 / n_trees))


def _fit_and_export(estimator, train: DataFrame, path: str, weight: Column) -> DataFrame:
    """Fit ``estimator`` and return its nodes, leaf values multiplied by ``weight``.

    The fitted model is saved at ``path`` and its node table read back as a
    DataFrame, so no tree is walked on the Spark driver.  MLlib sends a row
    left when ``x <= threshold``; the exported threshold is the next double
    up, which sends exactly the same rows left under ``x < threshold``.
    """
    from pyspark.ml.functions import array_to_vector

    estimator.fit(train.select(array_to_vector("features").alias("fv"), F.col("revenue").alias("label"))
                  ).write().overwrite().save(path)
    spark = train.sparkSession
    weights = (spark.read.parquet(f"{path}/treesMetadata")
               .select(F.col("_1").alias("tree_id"), F.col("_3").alias("weight")))
    nodes = spark.read.parquet(f"{path}/data")
    leaf = F.col("nodeData.leftChild") < 0
    return (nodes.join(weights, F.col("treeID") == F.col("tree_id"))
            .select(F.lit("fitted").alias("model_id"), F.lit(0.0).alias("base_score"),
                    F.col("tree_id").cast("int"),
                    F.col("nodeData.id").cast("int").alias("node_id"),
                    F.when(leaf, -1).otherwise(F.col("nodeData.split.featureIndex")).cast("int")
                    .alias("feature"),
                    F.when(~leaf, next_up(F.get(F.col("nodeData.split.leftCategoriesOrThreshold"), 0)))
                    .alias("threshold"),
                    F.when(~leaf, F.col("nodeData.leftChild")).cast("int").alias("left_id"),
                    F.when(~leaf, F.col("nodeData.rightChild")).cast("int").alias("right_id"),
                    F.when(leaf, F.col("nodeData.prediction") * weight).alias("value")))


def usual_days(rows: DataFrame, times: float = 10, least: float = 1000) -> DataFrame:
    """Feature rows whose revenue is at most ``times`` the median of its 30 lags.

    A few days are entered many times too large; squared errors would bend every tree
    towards them.  Medians below ``least`` count as ``least``.
    """
    lags = F.array_sort(F.transform(F.sequence(F.lit(1), F.lit(N_LAGS)), lambda i: F.abs(F.get("features", 2 * i - 1))))
    return rows.where(F.abs("revenue") <= times * F.greatest(F.element_at(lags, N_LAGS // 2), F.lit(float(least))))


def next_up(x):
    """The smallest double above ``x`` (IEEE 754 ``nextafter`` towards +infinity)."""
    return _next_up_udf()(x.cast("double"))


def _next_up_udf():
    import pandas as pd
    from pyspark.sql.functions import pandas_udf

    @pandas_udf("double")
    def up(v: pd.Series) -> pd.Series:
        import numpy as np
        return pd.Series(np.nextafter(v.to_numpy(dtype=float), np.inf))

    return up
