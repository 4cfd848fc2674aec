"""Coverage and congestion metrics at network, grid cell and district level."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadbeat.functions import clock, geo
from roadbeat.functions.clock import WINDOW
from roadbeat.functions.numbers import weighted_mean
from roadbeat.functions.traffic import CLOSED, CONGESTED_BELOW, HEAVY, STAND_STILL
from roadbeat.sources.schemas import UNKNOWN

ALL = "ALL"

# 2^15 registers give a standard error of 0.6%.
_HLL_LG_CONFIG_K = 15


def estimate_active_points(valid: DataFrame) -> DataFrame:
    """Estimate distinct active and congested points per UTC day and over the trailing 7 days.

    Builds daily HyperLogLog sketches and unions them for the 7-day counts.
    """
    sketch_inputs = {
        "active_points": F.col("point"),
        "congested_points": F.when(
            F.col("congestion_ratio") < CONGESTED_BELOW, F.col("point")
        ),
    }
    daily_sketches = valid.groupBy(clock.utc_date("event_time").alias("day")).agg(
        F.count("*").alias("readings"),
        *(
            F.hll_sketch_agg(point, _HLL_LG_CONFIG_K).alias(name)
            for name, point in sketch_inputs.items()
        ),
    )
    is_same_day = F.col("day") == F.col("event_date")
    return (
        daily_sketches.withColumn(
            "days_later", F.explode(F.sequence(F.lit(0), F.lit(6)))
        )
        .withColumn("event_date", F.date_add("day", F.col("days_later")))
        .groupBy("event_date")
        .agg(
            F.max(F.when(is_same_day, F.col("readings"))).alias("readings"),
            *(
                F.max(F.when(is_same_day, F.hll_sketch_estimate(name))).alias(name)
                for name in sketch_inputs
            ),
            *(
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(f"{name}_7d")
                for name in sketch_inputs
            ),
        )
        .filter(F.col("readings").isNotNull())
    )


def build_congestion_heatmap(valid: DataFrame) -> DataFrame:
    """Aggregate congestion by 0.01-degree grid cell and UTC hour, excluding points with invalid coordinates."""
    point_stats = valid.groupBy(
        "point", clock.utc_hour("event_time").alias("hour")
    ).agg(
        F.count("*").alias("readings"),
        F.sum("congestion_ratio").alias("ratio_sum"),
        F.count_if(F.col("congestion_ratio") < CONGESTED_BELOW).alias("congested"),
    )
    cell = F.struct(
        geo.floor_hundredths(geo.latitude_text("point")).alias("cell_lat"),
        geo.floor_hundredths(geo.longitude_text("point")).alias("cell_lon"),
    )
    # Use a generator: a filter would be pushed down below the aggregate and evaluate the regex once per reading.
    return (
        point_stats.select(
            "*", F.inline(F.when(geo.is_valid_location("point"), F.array(cell)))
        )
        .groupBy("cell_lat", "cell_lon", "hour")
        .agg(
            F.count("*").alias("points"),
            F.sum("readings").alias("readings"),
            (F.sum("ratio_sum") / F.sum("readings")).alias("avg_ratio"),
            (F.sum("congested") / F.sum("readings")).alias("congested_share"),
        )
    )


def with_segment_reading_stats(segments: DataFrame, valid: DataFrame) -> DataFrame:
    """Add each segment's ``readings`` count and mean congestion ``ratio``; both are null if it has no readings."""
    point_stats = valid.groupBy("point").agg(
        F.count("*").alias("readings"), F.avg("congestion_ratio").alias("ratio")
    )
    return segments.join(point_stats, "point", "left")


def rollup_by_district(valid: DataFrame, segments: DataFrame) -> DataFrame:
    """Roll up polling coverage and length-weighted congestion by district and road class, by district and overall."""
    dimensions = ["district", "road_class"]
    grain = F.when(F.grouping("district") == 1, "total").when(
        F.grouping("road_class") == 1, "district"
    )
    rolled_up = (
        with_segment_reading_stats(segments.fillna(UNKNOWN, dimensions), valid)
        .rollup(*dimensions)
        .agg(
            grain.otherwise("class").alias("grain"),
            F.count("*").alias("segments"),
            F.count("readings").alias("polled_segments"),
            F.zeroifnull(F.sum("readings")).alias("readings"),
            weighted_mean(
                "ratio", F.when(F.col("length_m") > 0, F.col("length_m"))
            ).alias("weighted_ratio"),
        )
    )
    return rolled_up.fillna(ALL, dimensions).select(
        "grain", *rolled_up.drop("grain").columns
    )


def district_index(
    cleaned: DataFrame, districts: DataFrame, duration: timedelta = WINDOW
) -> DataFrame:
    """Compute a congestion index per district and window using a point-to-district lookup. Supports streaming input.

    Pre-aggregating by point makes the point count exact and prevents hot points or districts from skewing the join
    and the second shuffle.
    """
    condition = F.col("traffic_condition")
    point_stats = cleaned.groupBy(
        "point", F.window("event_time", clock.format_duration(duration))
    ).agg(
        F.count("*").alias("readings"),
        F.sum("congestion_ratio").alias("ratio_sum"),
        F.count_if(condition.isin(HEAVY, STAND_STILL)).alias("congested_readings"),
        F.count_if(condition == CLOSED).alias("closed_readings"),
    )
    congestion_index = (
        point_stats.join(districts, "point", "left")
        .groupBy(F.coalesce("district", F.lit(UNKNOWN)).alias("district"), "window")
        .agg(
            F.count("*").alias("points"),
            F.sum("readings").alias("readings"),
            (F.sum("ratio_sum") / F.sum("readings")).alias("avg_ratio"),
            F.sum("congested_readings").alias("congested_readings"),
            F.sum("closed_readings").alias("closed_readings"),
        )
    )
    return congestion_index.withColumn(
        "window", F.col("window.start")
    ).withColumnRenamed("window", "window_start")
