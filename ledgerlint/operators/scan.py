"""Ordered prefix sums per key, split into time chunks.

A plain ``Window.partitionBy(key).orderBy(ts)`` puts every row of a key into
one task; one device may hold a third of all readings. Here each key's rows
are cut into chunks that are contiguous in the order (for example one hour
of ``polled_at``). Sums run inside each (key, chunk) partition, chunk totals
are aggregated (one row per chunk), turned into running offsets with a
window over the small chunk table, and joined back. The largest task then
holds one chunk of one key, whatever the key's total size.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def chunked_prefix_sums(df: DataFrame, keys: Sequence[str], chunk: str, order: Sequence,
                        sums: Mapping[str, Column]) -> DataFrame:
    """Add inclusive running sums ``sums`` (name -> integer Column) per
    ``keys`` in ``order``. ``chunk`` must not decrease along ``order``."""
    staged = df.select("*", *[expr.cast("long").alias(f"_v_{name}") for name, expr in sums.items()])
    local = Window.partitionBy(*keys, chunk).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    for name in sums:
        staged = staged.withColumn(f"_l_{name}", F.sum(f"_v_{name}").over(local))
    totals = staged.groupBy(*keys, chunk).agg(*[F.sum(f"_v_{name}").alias(f"_t_{name}") for name in sums])
    before = Window.partitionBy(*keys).orderBy(chunk).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*keys, chunk, *[F.coalesce(F.sum(f"_t_{name}").over(before), F.lit(0))
                                            .alias(f"_o_{name}") for name in sums])
    joined = staged.join(offsets, [*keys, chunk])
    out = joined.select(*df.columns, *[(F.col(f"_l_{name}") + F.col(f"_o_{name}")).alias(name) for name in sums])
    return out

