"""A numeric index of road classes that is fitted once and saved with a model."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.feature import StringIndexerModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadbeat.errors import DataError
from roadbeat.operators.sequences import Ordering, with_row_number
from roadbeat.sources.storage import stage, stage_and_count, write_table

MAX_STAGE_BYTES = 64 << 20
_BYTES_PER_CLASS = 64


@dataclass(frozen=True)
class RoadClassIndex:
    """A zero-based index of known road classes in code-point order. Unseen classes map to ``size``.

    ``frc`` is free text, so its cardinality is unbounded. The index is therefore kept as a lookup table and applied
    with a join, which Spark broadcasts whenever the table's measured size allows.
    """

    table: DataFrame
    size: int

    @classmethod
    def fit(cls, df: DataFrame) -> RoadClassIndex:
        classes = (
            df.select("frc")
            .distinct()
            .repartitionByRange("frc")
            .withColumn("part", F.spark_partition_id())
        )
        ranked_df = with_row_number(
            stage(classes, "road-classes"),
            Ordering([], ["frc"], F.col("part")),
            "position",
        )
        table = ranked_df.select("frc", (F.col("position") - 1.0).alias("frc_index"))
        return cls(*stage_and_count(table, "road-class-index"))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> RoadClassIndex:
        """Load a snapshot of the saved index, so that overwriting it does not affect a running job."""
        table = spark.read.schema("frc string, frc_index double").parquet(path)
        return cls(*stage_and_count(table, "road-class-index"))

    def save(self, path: str) -> None:
        write_table(self.table, path)

    def apply(self, df: DataFrame) -> DataFrame:
        """Add ``frc_index`` to a batch or streaming DataFrame."""
        index = F.coalesce("frc_index", F.lit(float(self.size))).alias("frc_index")
        return df.join(self.table, "frc", "left").select(*df.columns, index)

    def as_stage(self) -> StringIndexerModel:
        """Convert the index to an MLlib pipeline stage. The stage is held in memory, so its size is checked first."""
        size_bytes = self.table.agg(
            F.sum(F.octet_length("frc") + _BYTES_PER_CLASS)
        ).first()[0]
        if size_bytes > MAX_STAGE_BYTES:
            raise DataError(
                f"{self.size} road classes are too many for a model; clean the frc column first."
            )
        classes = self.table.toArrow().sort_by("frc_index")["frc"].to_pylist()
        return StringIndexerModel.from_labels(
            classes, "frc", "frc_index", handleInvalid="keep"
        )
