"""Speed profiles, baselines and anomaly detection for points and road classes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadbeat.functions import clock
from roadbeat.functions.traffic import CONGESTED_BELOW
from roadbeat.operators.cleaning import road_class
from roadbeat.operators.quantiles import medians, value_counts
from roadbeat.operators.sequences import (
    readings_by_point,
    runs,
    time_slice,
    with_row_number,
)
from roadbeat.operators.validation import drop_copies, filter_valid, valid_readings
from roadbeat.sources.storage import stage

SLOT_KEYS = ["point", "is_weekend", "hour"]
DAY_PART_COLUMNS = ("morning_ratio", "evening_ratio", "other_ratio")

NO_BASELINE = "NO_BASELINE"
SLOW = "SLOW"
USUAL = "USUAL"


def with_time_slot(valid_df: DataFrame, time_col: str = "event_time") -> DataFrame:
    """Add ``is_weekend`` and the UTC ``hour``, which define the time slot used to compare traffic across days."""
    return valid_df.withColumns(
        {"is_weekend": clock.is_weekend(time_col), "hour": clock.utc_hour(time_col)}
    )


def compute_road_class_percentiles(
    valid_df: DataFrame, relative_error: float = 0.001
) -> DataFrame:
    """Compute the approximate 15th, 50th and 85th speed percentiles per road class and UTC hour."""
    percentiles = (15, 50, 85)
    approx_speeds = F.percentile_approx(
        "current_speed", [pct / 100 for pct in percentiles], int(1 / relative_error)
    )
    return valid_df.groupBy(
        road_class().alias("frc"), clock.utc_hour("event_time").alias("hour")
    ).agg(
        F.count("*").alias("readings"),
        *(
            approx_speeds[index].alias(f"p{pct}_speed")
            for index, pct in enumerate(percentiles)
        ),
    )


def build_speed_profiles(valid_df: DataFrame) -> DataFrame:
    """Compute speed statistics and count mostly congested days per point and time slot, excluding road closures."""
    ratio = F.col("congestion_ratio")
    daily_keys = [*SLOT_KEYS, "event_date"]
    open_road_df = with_time_slot(valid_df.filter(~F.col("road_closure"))).withColumn(
        "event_date", clock.utc_date("event_time")
    )
    extra_aggs = F.sum(ratio).alias("ratio_sum"), F.count_if(
        ratio < CONGESTED_BELOW
    ).alias("congested")
    daily_counts_df = stage(
        value_counts(open_road_df, daily_keys, "current_speed", *extra_aggs),
        "daily-speeds",
    )
    speed_counts_df = daily_counts_df.groupBy(*SLOT_KEYS, "value").agg(
        F.sum("weight").alias("weight")
    )
    slot_stats_df = (
        daily_counts_df.groupBy(*daily_keys)
        .agg(
            F.sum("weight").alias("readings"),
            F.sum(F.col("value") * F.col("weight")).alias("speed_sum"),
            F.sum("ratio_sum").alias("ratio_sum"),
            (2 * F.sum("congested") > F.sum("weight")).alias("is_congested"),
        )
        .groupBy(*SLOT_KEYS)
        .agg(
            (F.sum("speed_sum") / F.sum("readings")).alias("avg_speed"),
            (F.sum("ratio_sum") / F.sum("readings")).alias("avg_ratio"),
            F.count("*").alias("observed_days"),
            F.count_if("is_congested").alias("congested_days"),
        )
    )
    return slot_stats_df.join(
        medians(speed_counts_df, SLOT_KEYS, "median_speed"), SLOT_KEYS
    ).select(
        *SLOT_KEYS,
        "readings",
        "avg_speed",
        "median_speed",
        "avg_ratio",
        "observed_days",
        "congested_days",
    )


def compute_day_part_ratios(valid_df: DataFrame) -> DataFrame:
    """Compute each point's mean weekday speed ratio for UTC hours 6 to 9, 16 to 19 and all other hours.

    Road closures are excluded. A day part with no readings falls back to the point's all-day mean.
    """
    ratio = F.col("congestion_ratio")
    is_morning = F.col("hour").between(6, 9)
    is_evening = F.col("hour").between(16, 19)
    day_parts = zip(
        DAY_PART_COLUMNS, (is_morning, is_evening, ~is_morning & ~is_evening)
    )
    return (
        with_time_slot(valid_df)
        .filter(~F.col("is_weekend") & ~F.col("road_closure"))
        .groupBy("point")
        .agg(
            *(
                F.coalesce(F.avg(F.when(condition, ratio)), F.avg(ratio)).alias(name)
                for name, condition in day_parts
            )
        )
    )


def detect_speed_anomalies(
    readings_df: DataFrame, threshold: float = 5.0, min_readings: int = 10
) -> DataFrame:
    """Return readings over ``threshold`` median absolute deviations (MAD) from their point and slot's median speed.

    Takes raw readings so that the detection pass only has to deduplicate the few rows it flags.
    """
    speed_counts_df = stage(
        value_counts(
            with_time_slot(valid_readings(readings_df)), SLOT_KEYS, "current_speed"
        ),
        "slot-speeds",
    )
    medians_df = (
        medians(speed_counts_df, SLOT_KEYS, "median_speed")
        .filter(F.col("readings") >= min_readings)
        .drop("readings")
    )
    group_keys = [*SLOT_KEYS, "median_speed"]
    deviations_df = (
        speed_counts_df.join(medians_df, SLOT_KEYS)
        .groupBy(
            *group_keys, F.abs(F.col("value") - F.col("median_speed")).alias("value")
        )
        .agg(F.sum("weight").alias("weight"))
    )
    mad_df = medians(deviations_df, group_keys, "median_deviation").filter(
        F.col("median_deviation") > 0
    )
    deviation = F.col("current_speed") - F.col("median_speed")
    return (
        with_time_slot(filter_valid(readings_df))
        .join(stage(mad_df, "speed-norms"), SLOT_KEYS)
        .filter(F.abs(deviation) > threshold * F.col("median_deviation"))
        .withColumn("score", deviation / F.col("median_deviation"))
        .select(
            "reading_id",
            "point",
            "event_time",
            "current_speed",
            "median_speed",
            "median_deviation",
            "score",
        )
        .transform(drop_copies)
    )


def compute_week_over_week_change(valid_df: DataFrame) -> DataFrame:
    """Compare each point's mean speed with the previous week's, using only time slots present in both weeks."""
    slot_window = Window.partitionBy(*SLOT_KEYS).orderBy("week_start")
    is_consecutive_week = (
        F.datediff("week_start", F.lag("week_start").over(slot_window)) == 7
    )
    return (
        with_time_slot(valid_df)
        .groupBy(*SLOT_KEYS, clock.week_start("event_time").alias("week_start"))
        .agg(F.avg("current_speed").alias("speed"))
        .withColumn(
            "speed_before",
            F.when(is_consecutive_week, F.lag("speed").over(slot_window)),
        )
        .filter(F.col("speed_before").isNotNull())
        .groupBy("point", "week_start")
        .agg(
            F.count("*").alias("matched_slots"),
            F.avg("speed").alias("avg_speed"),
            F.avg("speed_before").alias("previous_avg_speed"),
        )
        .withColumn("speed_factor", F.try_divide("avg_speed", "previous_avg_speed"))
    )


def aggregate_window_speeds(valid_df: DataFrame) -> DataFrame:
    """Compute reading count and mean speed per point and 10-minute ``window_no`` (at most 144 windows a day)."""
    return valid_df.groupBy(
        "point", clock.period_index("event_time").alias("window_no")
    ).agg(F.count("*").alias("readings"), F.avg("current_speed").alias("avg_speed"))


def interpolate_speed_gaps(
    valid_df: DataFrame, max_empty_windows: int = 6
) -> DataFrame:
    """Return each point's 10-minute mean speeds, filling short gaps by linear interpolation."""
    point_window = Window.partitionBy("point").orderBy("window_no")
    distance = F.col("distance")
    step = F.col("step")
    speed = F.col("avg_speed")
    windows_to_fill = F.when(distance - 1 <= max_empty_windows, distance - 1).otherwise(
        0
    )
    is_filled = step > 0
    return (
        aggregate_window_speeds(valid_df)
        .withColumn(
            "distance", F.lead("window_no").over(point_window) - F.col("window_no")
        )
        .withColumn("rise", F.lead("avg_speed").over(point_window) - speed)
        .withColumn("step", F.explode(F.sequence(F.lit(0), windows_to_fill)))
        .select(
            "point",
            clock.period_start_from_index(F.col("window_no") + step).alias(
                "window_start"
            ),
            F.when(is_filled, 0).otherwise(F.col("readings")).alias("readings"),
            F.when(is_filled, speed + F.col("rise") * step / distance)
            .otherwise(speed)
            .alias("avg_speed"),
            is_filled.alias("is_filled"),
        )
    )


def build_free_flow_history(valid_df: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of free-flow speed and travel time per point. Current rows have a null ``valid_to``."""
    tracked_cols = ["free_flow_speed", "free_flow_travel_time"]
    versions_df = stage(runs(valid_df, tracked_cols), "free-flow-runs")
    return with_row_number(
        versions_df, readings_by_point(time_slice(valid_df)), "version_no"
    ).select(
        "point",
        F.col("version_no").cast("int"),
        *tracked_cols,
        F.col("event_time").alias("valid_from"),
        F.col("next_time").alias("valid_to"),
        "readings",
    )


def compute_hourly_baseline(valid_df: DataFrame) -> DataFrame:
    """Compute the median speed per point and UTC hour across all days, excluding road closures."""
    group_keys = ["point", "hour"]
    speed_counts_df = value_counts(
        with_time_slot(valid_df.filter(~F.col("road_closure"))),
        group_keys,
        "current_speed",
    )
    return medians(speed_counts_df, group_keys, "typical_speed").withColumnRenamed(
        "readings", "baseline_readings"
    )


def compare_to_baseline(
    features_df: DataFrame, baseline_df: DataFrame, slow_threshold: float = 0.75
) -> DataFrame:
    """Compare batch or streaming feature windows with :func:`compute_hourly_baseline`, joined on point and hour."""
    speed_status = (
        F.when(F.col("typical_speed").isNull(), NO_BASELINE)
        .when(F.col("avg_speed_10min") < slow_threshold * F.col("typical_speed"), SLOW)
        .otherwise(USUAL)
    )
    return (
        features_df.withColumn("hour", clock.utc_hour("window_start"))
        .join(baseline_df, ["point", "hour"], "left")
        .withColumns(
            {
                "baseline_readings": F.zeroifnull("baseline_readings"),
                "verdict": speed_status,
            }
        )
        .select(
            "point",
            "window_start",
            "avg_speed_10min",
            "typical_speed",
            "baseline_readings",
            "verdict",
        )
    )
