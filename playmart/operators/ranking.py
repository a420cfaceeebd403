"""Global and per-group top-N selection. Each task applies the limit locally before the shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import asc_nulls_last, desc, expr, row_number


def ranking_order(measure: str, *tiebreakers: str) -> list[Column]:
    """Return the sort order used by all rankings: `measure` descending, then `tiebreakers` ascending, nulls last."""
    return [desc(measure), *map(asc_nulls_last, tiebreakers)]


def top_n(df: DataFrame, order_by: Sequence[Column], n: int) -> DataFrame:
    """Return the top `n` rows with a 1-based `rank`. The unpartitioned window only processes those `n` rows."""
    return (
        df.orderBy(*order_by)
        .limit(n)
        .withColumn("rank", row_number().over(Window.orderBy(*order_by)))
    )


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], n: int
) -> DataFrame:
    """Return the top `n` rows of each group with a 1-based `rank`.

    Spark applies the limit on both sides of the shuffle, so a skewed group contributes at most `n` rows per input task.
    """
    ranked = df.withColumn(
        "rank", row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.filter(f"rank <= {n}")


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return the latest row per key according to `order_by` (nulls sort lowest), plus any extra aggregates."""
    value_columns = ", ".join(f"`{name}`" for name in df.columns if name not in keys)
    latest = expr(
        f"max_by(struct({value_columns}), struct({', '.join(order_by)})) AS _latest"
    )
    grouped = df.groupBy(*keys).agg(latest, *extra_aggs)
    return grouped.select(*keys, "_latest.*", *grouped.columns[len(keys) + 1 :])


def top_n_with_share(
    df: DataFrame, keys: Sequence[str], measure: str, tiebreakers: Sequence[str], n: int
) -> DataFrame:
    """Return the top `n` rows of each group by `measure`, with their `rank` and `share` of the group total."""
    totals = df.groupBy(*keys).agg(expr(f"sum({measure}) AS _total"))
    top_rows = top_n_per_group(df, keys, ranking_order(measure, *tiebreakers), n).join(
        totals, list(keys)
    )
    return top_rows.withColumn("share", expr(f"{measure} / _total")).drop("_total")
