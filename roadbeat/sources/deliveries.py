"""Deliveries: the batches in which a feed was ingested into the archive, identified by ingestion time."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def delivery_number(cutoffs: Sequence[datetime]) -> Column:
    """Return each row's delivery number: 1 if ingested before the first cutoff, 2 before the second, and so on."""
    return sum(
        ((F.col("landed_at") >= F.lit(cutoff)).cast("int") for cutoff in cutoffs),
        F.lit(1),
    )


def split_deliveries(df: DataFrame, cutoffs: Sequence[datetime]) -> list[DataFrame]:
    """Split ``df`` into one DataFrame per delivery, leaving rows unchanged. The filters are pushed down to the scan."""
    deliveries = []
    for cutoff in sorted(cutoffs):
        deliveries.append(df.filter(F.col("landed_at") < F.lit(cutoff)))
        df = df.filter(F.col("landed_at") >= F.lit(cutoff))
    return [*deliveries, df]
