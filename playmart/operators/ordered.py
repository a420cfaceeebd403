"""Skew-resistant window functions for groups that may be too large for one task.

A standard window sends each group to a single task, and one shared account or long-running session can hold a third
of all events. This module draws a bounded sample and range-partitions each group into slices, using the sampled rows
as boundaries. Large groups get many boundaries and most small ones get none, so no slice is much larger than its
share of the table. Windows run within slices, and two corrections make the results identical to an unsliced window:

* boundary rows are duplicated into both adjacent slices, so lead and lag see the correct neighbour;
* running aggregates are offset by the totals of the group's preceding slices.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    greatest,
    lag,
    lead,
    lit,
    xxhash64,
)

from playmart.operators.sampling import bounded_sample, sample_size


@dataclass(frozen=True)
class OrderedGroups:
    """Window builder for ordered groups. Chain the `with_` methods, which share one shuffle, then read `rows`."""

    _sliced: DataFrame
    _keys: tuple[str, ...]
    _order: tuple[str, ...]

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> OrderedGroups:
        """Group `df` by `keys` and sort each group ascending by `order_by`.

        The key and ordering columns must be non-null and together identify a row uniquely. Without keys, the whole
        table is one group. `df` is read more than once.
        """
        sort_key = f"struct({', '.join(order_by)})"
        sample = bounded_sample(df.select(*keys, *order_by), xxhash64(*keys, *order_by))
        bounds = sample.groupBy(*keys).agg(
            expr(f"sort_array(collect_list({sort_key})) AS _cuts")
        )
        sliced = (
            df.join(broadcast(bounds), list(keys), "left")
            if keys
            else df.withColumn("_cuts", bounds.scalar())
        )

        # Binary search for the number of boundaries at or before the row, unrolled so that it stays in generated code.
        sliced = sliced.withColumn("_slice", lit(0))
        for bit in reversed(range(sample_size(df.sparkSession).bit_length())):
            step = 1 << bit
            next_slice_sql = (
                f"_slice + if(get(_cuts, _slice + {step - 1}) <= {sort_key}, {step}, 0)"
            )
            sliced = sliced.withColumn("_slice", expr(next_slice_sql))

        flags = [
            "_cuts IS NOT NULL AS _in_cut_group",
            f"get(_cuts, _slice - 1) <=> {sort_key} AS _is_cut",
        ]
        return cls(
            sliced.selectExpr("* EXCEPT (_cuts)", *flags), tuple(keys), tuple(order_by)
        )

    @property
    def rows(self) -> DataFrame:
        return self._sliced.drop("_slice", "_is_cut", "_in_cut_group")

    def with_next(self, *columns: str) -> OrderedGroups:
        """Add `next_<column>` from the following row of the group. Must come first in a chain."""
        return self._with_neighbour(columns, "next", lead, kept_side=0)

    def with_previous(self, *columns: str) -> OrderedGroups:
        """Add `previous_<column>` from the preceding row of the group. Must come first in a chain."""
        return self._with_neighbour(columns, "previous", lag, kept_side=-1)

    def with_running_sum(self, name: str, value: Column) -> OrderedGroups:
        """Add the running sum of `value` within the group, including the current row. `value` must not be null."""
        return self._with_running(
            name,
            value,
            F.sum,
            lambda slice_sum, offset: slice_sum + coalesce(offset, lit(0)),
        )

    def with_running_max(self, name: str, value: Column) -> OrderedGroups:
        """Add the running maximum of `value` within the group, including the current row and ignoring nulls."""
        return self._with_running(name, value, F.max, greatest)

    def _within_slice(self) -> WindowSpec:
        return Window.partitionBy(*self._keys, "_in_cut_group", "_slice").orderBy(
            *self._order
        )

    def _with_neighbour(
        self,
        columns: Sequence[str],
        prefix: str,
        shift_fn: Callable[[str], Column],
        kept_side: int,
    ) -> OrderedGroups:
        overlapping = self._sliced.selectExpr(
            "*", "explode(if(_is_cut, array(-1, 0), array(0))) AS _side"
        )
        overlapping = overlapping.withColumn("_slice", expr("_slice + _side"))
        window = self._within_slice()
        shifted = overlapping.withColumns(
            {f"{prefix}_{name}": shift_fn(name).over(window) for name in columns}
        )
        return replace(
            self,
            _sliced=shifted.filter(f"NOT _is_cut OR _side = {kept_side}").drop(
                "_side", "_is_cut"
            ),
        )

    def _with_running(
        self,
        name: str,
        value: Column,
        agg_fn: Callable[[Column | str], Column],
        combine_fn: Callable[[Column, Column], Column],
    ) -> OrderedGroups:
        slice_keys = [*self._keys, "_slice"]
        preceding_slices = (
            Window.partitionBy(*self._keys)
            .orderBy("_slice")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        # Each sampled row adds at most two slices to the split groups, which bounds the window and broadcast sizes.
        offsets = (
            self._sliced.filter("_in_cut_group")
            .groupBy(*slice_keys)
            .agg(agg_fn(value).alias("_total"))
            .select(
                *slice_keys, agg_fn("_total").over(preceding_slices).alias("_carried")
            )
        )
        window = self._within_slice().rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        partials = self._sliced.withColumn(name, agg_fn(value).over(window)).join(
            broadcast(offsets), slice_keys, "left"
        )
        return replace(
            self,
            _sliced=partials.withColumn(
                name, combine_fn(col(name), col("_carried"))
            ).drop("_carried"),
        )
