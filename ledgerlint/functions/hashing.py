"""Iterated digests."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def iterated_sha512(text: Column, rounds: Column) -> Column:
    """SHA-512 applied ``rounds`` times; each round hashes the previous
    round's lower-case hex text. ``rounds`` below 1 count as 1.

    A single JVM-side fold (no Python), so the cost is ``rounds`` digests per
    distinct input; callers de-duplicate inputs before hashing.
    """
    n = F.greatest(F.coalesce(rounds, F.lit(1)), F.lit(1))
    return F.aggregate(F.sequence(F.lit(1), n), text, lambda acc, _: F.sha2(acc, 512))
