"""Registry sync jobs over a folder of business tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ledgerlint.operators import registry as op
from ledgerlint.session import materialize
from ledgerlint.sources.store import write_snapshot
from ledgerlint.sources.tables import read_table

AS_OF = dt.datetime(2026, 9, 15, tzinfo=dt.timezone.utc)
TTL_DAYS = 30
