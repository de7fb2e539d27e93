"""Keep one row per key: the first under an ordering (N1).

Ties on the ordering are broken by every other column, so the survivor never depends on
partitioning or on the run. The plan is ``row_number() == 1`` over a window, which Spark turns
into a partial per-partition top-1 (WindowGroupLimit) before the shuffle: a hot key, even the NULL
key, sends at most one row per input partition across the network.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StructType

_RANK = "__strata_rank"


def _orderable(df: DataFrame, name: str) -> bool:
    dtype = df.schema[name].dataType
    if isinstance(dtype, MapType):
        return False
    if isinstance(dtype, StructType):
        return all(not isinstance(f.dataType, MapType) for f in dtype.fields)
    return True


def _order_column(name: str, direction: str | None) -> Column:
    # Direction defaults to descending; any other word means ascending.
    if (direction or "desc").lower() == "desc":
        return F.col(name).desc_nulls_last()
    return F.col(name).asc_nulls_first()


def deduplicate(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Iterable[Mapping[str, str] | tuple[str, str] | str],
    strategy: str = "row_number",
    keep: str | None = None,
) -> DataFrame:
    """First row per composite key under ``order_by``; NULL keys form one group.

    ``order_by`` items are ``{"column": c, "direction": "desc"}`` dicts, ``(column, direction)``
    pairs or bare column names (descending). ``keep`` is accepted for spec compatibility and ignored.
    """
    if strategy != "row_number":
        raise ValueError(f"unknown deduplication strategy: {strategy!r}")
    if not keys:
        raise ValueError("deduplication needs at least one key column")
    orders: list[Column] = []
    used = set(keys)
    for item in order_by:
        if isinstance(item, str):
            name, direction = item, "desc"
        elif isinstance(item, Mapping):
            name, direction = item["column"], item.get("direction", "desc")
        else:
            name, direction = item
        orders.append(_order_column(name, direction))
        used.add(name)
    # Deterministic tie-break on the remaining columns.
    orders += [F.col(c).asc_nulls_first() for c in df.columns if c not in used and _orderable(df, c)]
    w = Window.partitionBy(*keys).orderBy(*orders)
    return df.withColumn(_RANK, F.row_number().over(w)).filter(F.col(_RANK) == 1).drop(_RANK)


def latest_per_key(df: DataFrame, keys: Sequence[str], timestamp_column: str = "ingestion_timestamp") -> DataFrame:
    """The row with the greatest timestamp per key (the usual raw-to-curated dedup)."""
    return deduplicate(df, keys, [{"column": timestamp_column, "direction": "desc"}])
