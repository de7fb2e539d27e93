"""Table profiles and load reconciliation, each a single aggregation pass with map-side combine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the distinct-count sketches: 2% keeps the error under 5% with
# more than 95% probability (two standard deviations are 4%).
SKETCH_RSD = 0.02


def column_profile(df: DataFrame, rsd: float = SKETCH_RSD) -> DataFrame:
    """One row per column: row count, NULL count, approximate distinct non-NULL values.

    All columns are profiled in one scan; the per-column results are unpivoted with ``stack``.
    """
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for i, c in enumerate(df.columns):
        col = F.col(f"`{c}`")
        aggs.append(F.count_if(col.isNull()).alias(f"__n{i}"))
        aggs.append(F.approx_count_distinct(col, rsd).alias(f"__d{i}"))
    wide = df.agg(*aggs)
    pairs = ", ".join(f"'{c}', __n{i}, __d{i}" for i, c in enumerate(df.columns))
    long = wide.selectExpr("__rows", f"stack({len(df.columns)}, {pairs}) AS (column_name, nulls, approx_distinct)")
    return long.select(
        "column_name",
        F.col("__rows").cast("long").alias("rows"),
        F.col("nulls").cast("long").alias("nulls"),
        F.col("approx_distinct").cast("double").alias("approx_distinct"),
    )


def load_summary(df: DataFrame, file_column: str = "source_file_name", key_column: str = "row_id") -> DataFrame:
    """Per delivered file: rows, distinct non-NULL keys, NULL keys, exact replays, first load time.

    Three aggregations, each combined on the map side: whole rows (collapsing exact replays),
    (file, key), then file. A file or key holding a large share of rows is reduced before every
    shuffle, never gathered into one task.
    """
    cols = df.columns
    whole = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("__copies"))
    per_key = whole.groupBy(file_column, key_column).agg(
        F.sum("__copies").alias("__rows"),
        F.count(F.lit(1)).alias("__distinct_rows"),
        F.min("load_date").alias("__load_date"),
        F.min("ingestion_timestamp").alias("__first"),
    )
    return per_key.groupBy(file_column).agg(
        F.min("__load_date").alias("load_date"),
        F.sum("__rows").cast("long").alias("rows"),
        F.count(F.col(key_column)).cast("long").alias("distinct_lines"),
        F.coalesce(F.sum(F.when(F.col(key_column).isNull(), F.col("__rows"))), F.lit(0)).cast("long").alias("null_row_ids"),
        (F.sum("__rows") - F.sum("__distinct_rows")).cast("long").alias("replayed_rows"),
        F.min("__first").alias("first_ingested"),
    )
