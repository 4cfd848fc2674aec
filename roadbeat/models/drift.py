"""Feature drift between live data and a model's training data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BINS = 10
_SPEED_SPLITS = tuple(10.0 * step for step in range(1, BINS))
SPLITS = {
    "current_speed": _SPEED_SPLITS,
    "free_flow_speed": _SPEED_SPLITS,
    "congestion_ratio": tuple(step / 10 for step in range(1, BINS)),
}


def stability_indices(archive_df: DataFrame, live_df: DataFrame) -> DataFrame:
    """Compute each feature's population stability index (PSI) between two sets of cleaned readings; 0 means no drift.

    Values equal to a split fall in the upper bin, and NaN falls in the last bin. Add-one smoothing keeps the index
    finite when a bin is empty.
    """

    def bin_index(name: str) -> Column:
        return sum((F.col(name) >= split).cast("int") for split in SPLITS[name]).alias(
            name
        )

    def count_by_bin(df: DataFrame, count_col: str) -> DataFrame:
        return df.groupBy(*map(bin_index, SPLITS)).agg(F.count("*").alias(count_col))

    def smoothed_proportion(count_col: str) -> Column:
        return (F.col(count_col) + 1) / (
            F.sum(count_col).over(Window.partitionBy("feature_name")) + BINS
        )

    count_cols = ("archive_rows", "live_rows")
    all_bins_df = archive_df.sparkSession.range(BINS).select(
        *(F.col("id").alias(name) for name in SPLITS)
    )
    expected, actual = map(smoothed_proportion, count_cols)
    return (
        all_bins_df.unionByName(
            count_by_bin(archive_df, "archive_rows"), allowMissingColumns=True
        )
        .unionByName(count_by_bin(live_df, "live_rows"), allowMissingColumns=True)
        .unpivot(list(count_cols), list(SPLITS), "feature_name", "bin")
        .groupBy("feature_name", "bin")
        .agg(
            *(
                F.zeroifnull(F.sum(count_col)).alias(count_col)
                for count_col in count_cols
            )
        )
        .withColumn("term", (actual - expected) * F.log(actual / expected))
        .groupBy("feature_name")
        .agg(
            *(F.sum(count_col).alias(count_col) for count_col in count_cols),
            F.sum("term").alias("stability_index"),
        )
    )
