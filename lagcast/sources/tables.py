"""Input tables with explicit schemas, bound to columns by name.

Parquet files are read with the schema given here, so a file whose columns
come in another order, or carry more columns, still binds correctly.  CSV
exports are read as text with their header and cast column by column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

REVENUE_FACTS = T.StructType([
    T.StructField("row_id", T.LongType()),
    T.StructField("series_id", T.StringType()),
    T.StructField("report_date", T.StringType()),
    T.StructField("revenue", T.DoubleType()),
    T.StructField("flag", T.BooleanType()),
    T.StructField("subscription_type", T.IntegerType()),
    T.StructField("offer_name", T.StringType()),
    T.StructField("loaded_at", T.TimestampType()),
])

RECIPIENTS = T.StructType([
    T.StructField("recipient_id", T.LongType()),
    T.StructField("email", T.StringType()),
    T.StructField("display_name", T.StringType()),
    T.StructField("series_id", T.StringType()),
    T.StructField("added_at", T.TimestampType()),
])

FLAG_PLANS = T.StructType([
    T.StructField("series_id", T.StringType()),
    T.StructField("as_of", T.DateType()),
    T.StructField("step", T.IntegerType()),
    T.StructField("flag", T.BooleanType()),
    T.StructField("revision", T.IntegerType()),
    T.StructField("revised_at", T.TimestampType()),
])

RUN_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("as_of", T.DateType()),
    T.StructField("series_id", T.StringType()),
    T.StructField("horizon", T.IntegerType()),
    T.StructField("lag_offset", T.IntegerType()),
    T.StructField("baseline", T.StringType()),
    T.StructField("forecaster", T.StringType()),
    T.StructField("model_id", T.StringType()),
    T.StructField("requested_at", T.TimestampType()),
])

OUTBOX_LOG = T.StructType([
    T.StructField("entry_id", T.LongType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("as_of", T.DateType()),
    T.StructField("series_id", T.StringType()),
    T.StructField("recipient_id", T.LongType()),
    T.StructField("email", T.StringType()),
    T.StructField("written_at", T.TimestampType()),
])

REPORT_TEMPLATES = T.StructType([
    T.StructField("template_id", T.StringType()),
    T.StructField("lang", T.StringType()),
    T.StructField("subject", T.StringType()),
    T.StructField("body", T.StringType()),
])

TREE_MODELS = T.StructType([
    T.StructField("model_id", T.StringType()),
    T.StructField("base_score", T.DoubleType()),
    T.StructField("left_on_equal", T.BooleanType()),
    T.StructField("lag_offset", T.IntegerType()),
    T.StructField("n_features", T.IntegerType()),
])

TREE_NODES = T.StructType([
    T.StructField("model_id", T.StringType()),
    T.StructField("tree_id", T.IntegerType()),
    T.StructField("node_id", T.IntegerType()),
    T.StructField("feature", T.IntegerType()),
    T.StructField("threshold", T.DoubleType()),
    T.StructField("left_id", T.IntegerType()),
    T.StructField("right_id", T.IntegerType()),
    T.StructField("value", T.DoubleType()),
])

NETWORK_WEIGHTS = T.StructType([
    T.StructField("model_id", T.StringType()),
    T.StructField("layer", T.IntegerType()),
    T.StructField("gate", T.StringType()),
    T.StructField("unit", T.IntegerType()),
    T.StructField("weights", T.ArrayType(T.DoubleType())),
    T.StructField("bias", T.DoubleType()),
    T.StructField("activation", T.StringType()),
])

SCALERS = T.StructType([
    T.StructField("model_id", T.StringType()),
    T.StructField("x_center", T.ArrayType(T.DoubleType())),
    T.StructField("x_scale", T.ArrayType(T.DoubleType())),
    T.StructField("y_center", T.DoubleType()),
    T.StructField("y_scale", T.DoubleType()),
])

SCHEMAS = {
    "revenue_facts": REVENUE_FACTS,
    "recipients": RECIPIENTS,
    "flag_plans": FLAG_PLANS,
    "run_requests": RUN_REQUESTS,
    "outbox_log": OUTBOX_LOG,
    "report_templates": REPORT_TEMPLATES,
    "tree_models": TREE_MODELS,
    "tree_nodes": TREE_NODES,
    "network_weights": NETWORK_WEIGHTS,
    "scalers": SCALERS,
}


def read_table(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet",
               **csv_options) -> DataFrame:
    """Read one table with an explicit schema, binding columns by name.

    ``fmt`` is ``parquet`` (the default) or ``csv``; a CSV export must have a
    header row, its text is cast to the schema's types, and text that does not
    fit a type becomes null rather than failing the job.  ``csv_options``
    (such as ``nullValue``) go to the CSV reader; white space is kept.
    """
    if fmt == "parquet":
        return spark.read.schema(schema).parquet(path)
    if fmt == "csv":
        raw = (spark.read.option("header", True).option("inferSchema", False)
               .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
               .options(**csv_options).csv(path))
        present = set(raw.columns)
        cols = []
        for field in schema.fields:
            if field.name in present:
                cols.append(F.col(field.name).try_cast(field.dataType).alias(field.name))
            else:
                cols.append(F.lit(None).cast(field.dataType).alias(field.name))
        return raw.select(*cols)
    raise ValueError(f"unsupported format {fmt!r}")


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return read_table(spark, f"{data_dir.rstrip('/')}/{name}.parquet", SCHEMAS[name])
