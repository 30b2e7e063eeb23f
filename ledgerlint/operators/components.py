"""Connected components: groups of records that any chain of links holds together.

One record may have a large share of all links, so no step gathers the links of
a record. Group values are aggregated before the shuffle. They return to the rows
in two ways: for the few keys with very many rows by a broadcast, for all others
by a shuffle join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlint.session import materialize

# A key with more than this share of all rows is hot. There are fewer than
# 1 / HOT_SHARE of them, so their group values are small enough to broadcast.
HOT_SHARE = 1 / 2000


def join_group_values(rows: DataFrame, key: str, total: int, **values: Column) -> DataFrame:
    """``rows`` with aggregates over all rows of the same ``key``.

    ``total`` is the number of rows. Rows without a key are left out.
    """
    size = "_rows_of_key"
    groups = rows.groupBy(key).agg(F.count(F.lit(1)).alias(size), *[c.alias(n) for n, c in values.items()])
    is_hot = F.col(size) > max(total * HOT_SHARE, 1)
    hot = F.broadcast(groups.where(is_hot))
    of_hot = rows.join(hot, key)
    of_others = rows.join(hot.select(key), key, "left_anti").join(groups.where(~is_hot), key)
    return of_hot.unionByName(of_others).drop(size)


def star_links(members: DataFrame, group: str, member: str) -> DataFrame:
    """Links (a, b), a > b, that tie all members of a group to its smallest.

    A group of n members gives n - 1 links instead of one for each pair.
    """
    members = materialize(members.select(group, member).distinct())
    least = join_group_values(members, group, members.count(), least=F.min(member))
    return least.where(F.col(member) > F.col("least")).select(F.col(member).alias("a"), F.col("least").alias("b")).distinct()


def _measure(links: DataFrame) -> tuple[int, object]:
    """Number of links and a checksum that tells whether a pass changed any."""
    return tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).head())


def connected_components(links: DataFrame) -> DataFrame:
    """(member, component) for every linked record; the component is its smallest.

    ``links`` are rows (a, b) with a > b. Each pass hangs the larger neighbours of
    a record below the smallest one around it, then does the same with the smaller
    neighbours. Components are unchanged by that, and become flatter until each
    record hangs directly below the smallest of its component. The number of
    passes grows with the logarithm of the longest chain, about.
    """
    links = materialize(links.select("a", "b").distinct())
    now = _measure(links)
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        near = join_group_values(both, "a", 2 * now[0], least=F.min("b")).withColumn("least", F.least("a", "least"))
        upper = materialize(near.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("least").alias("b"))
                            .distinct())
        lower = join_group_values(upper, "a", upper.count(), least=F.min("b"))
        flat = lower.select("a", F.col("least").alias("b")).unionByName(
            lower.where(F.col("b") > F.col("least")).select(F.col("b").alias("a"), F.col("least").alias("b")))
        links, before = materialize(flat.distinct()), now
        now = _measure(links)
        if now == before:
            # each record once: it hangs below the smallest alone
            return links.select(F.col("a").alias("member"), F.col("b").alias("component")).unionByName(
                links.select(F.col("b").alias("member"), F.col("b").alias("component")).distinct())
