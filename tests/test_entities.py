"""Legal entities: connected components against union-find, also with a number that very many share."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from ledgerlint.operators import components


def union_find(groups: dict[str, set[str]], members) -> dict[str, str]:
    """Smallest member that each member is connected to through shared groups."""
    parent = {m: m for m in members}

    def root(m):
        while parent[m] != m:
            m = parent[m]
        return m
    for own in groups.values():
        first, *others = sorted(own)
        for other in others:
            low, high = sorted((root(first), root(other)))
            parent[high] = low
    return {m: root(m) for m in members}


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_components_match_union_find(spark, monkeypatch, seed):
    monkeypatch.setattr(components, "HOT_SHARE", 1 / 20)
    pick = random.Random(seed)
    members = [f"P{k:03d}" for k in range(300)]
    pick.shuffle(members)
    groups = {f"pair{k}": set(pick.sample(members[:200], 2)) for k in range(110)}
    # a long chain, and one number that a third of all share
    groups |= {f"chain{k}": set(members[200 + k:202 + k]) for k in range(60)}
    if seed > 1:
        groups["hot"] = set(members[:100])
    rows = spark.createDataFrame([(g, m) for g, own in groups.items() for m in own for _ in range(2)], "g string, m string")
    found = components.connected_components(components.star_links(rows, "g", "m")).collect()
    want = union_find(groups, members)
    assert len(found) == len({r.member for r in found})
    assert {m: m for m in members} | {r.member: r.component for r in found} == want


def test_no_links_give_no_components(spark):
    assert components.connected_components(spark.createDataFrame([], "a string, b string")).count() == 0


def test_group_values_of_a_hot_key_need_no_shuffle(spark):
    rows = spark.range(9000).select(F.when(F.col("id") < 3000, 0).otherwise(F.col("id")).alias("k"), "id")
    joined = components.join_group_values(rows, "k", 9000, n=F.count(F.lit(1)))
    assert joined.count() == 9000 and joined.where("n = 3000").count() == 3000
    assert "BroadcastHashJoin" in joined._jdf.queryExecution().executedPlan().toString()
