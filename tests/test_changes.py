"""Keyed changes: outcomes, versions and inserts; role grants from several sources."""
from ledgerlint.operators.changes import apply_changes


def _apply(spark, insert):
    target = spark.createDataFrame([("a", "old", "v1"), ("b", "old", "v1")], "k string, x string, version string")
    changes = spark.createDataFrame([("a", "new", "v1"), ("b", "new", "v0"), ("c", "new", "v1")],
                                    "k string, x string, version string")
    table, outcomes = apply_changes(target, changes, ["k"], ["x"], version_col="version", insert=insert)
    return {r.k: r.x for r in table.collect()}, {r.k: r.status for r in outcomes.collect()}


def test_change_to_a_missing_row_is_reported(spark):
    table, outcomes = _apply(spark, insert=False)
    assert table == {"a": "new", "b": "old"}
    assert outcomes == {"a": "APPLIED", "b": "CONFLICT", "c": "MISSING"}


def test_versioned_insert_keeps_its_values(spark):
    table, outcomes = _apply(spark, insert=True)
    assert table == {"a": "new", "b": "old", "c": "new"}
    assert outcomes["c"] == "INSERTED"
