"""Running sums along one order of a whole table, without a task that sees all of it."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bankmart.llm.staging import staged

#: ``monotonically_increasing_id`` holds the partition above this bit and the row's place below it.
_ROW_BITS = 33


def prefix_sums(rows: DataFrame, order: Sequence[str], sums: Mapping[str, Column], group: Sequence[str] = ()) -> DataFrame:
    """Adds, for each ``name: value`` of ``sums``, ``name`` (the sum of ``value``, a whole number, over
    all rows before this one) and ``name_total`` (over all rows); with ``group``, over its rows only.

    Rows are cut into ranges by ``group`` and ``order``, which should tell all rows apart, nulls
    first. Each range adds up its own rows; only the ranges' totals are summed across tasks.
    """
    by = [*group, *order]
    values = {f"_{name}": value.cast("long") for name, value in sums.items()}
    ranges = staged(rows.withColumns(values).repartitionByRange(*by).sortWithinPartitions(*by)
                    .withColumn("_at", F.monotonically_increasing_id()), "ordered")
    ranges = ranges.withColumn("_range", F.shiftright("_at", _ROW_BITS))
    # Null groups must meet in the join below, so groups are named by structs, which are never null.
    ranges = ranges.withColumn("_group", F.to_json(F.struct(F.lit(0).alias("_"), *group)))
    totals = ranges.groupBy("_group", "_range").agg(*(F.sum(value).alias(value) for value in values))
    whole = Window.partitionBy("_group")
    before = whole.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select("_group", "_range", *(
        x for name in sums for x in (F.coalesce(F.sum(f"_{name}").over(before), F.lit(0)).alias(f"_{name}_before"),
                                     F.sum(f"_{name}").over(whole).alias(f"{name}_total"))))
    inside = Window.partitionBy("_group", "_range").orderBy("_at").rowsBetween(Window.unboundedPreceding, -1)
    return (ranges.withColumns({name: F.coalesce(F.sum(f"_{name}").over(inside), F.lit(0)) for name in sums})
            .join(totals, ["_group", "_range"])
            .select(*rows.columns, *(x for name in sums for x in (
                (F.col(name) + F.col(f"_{name}_before")).alias(name), f"{name}_total"))))
