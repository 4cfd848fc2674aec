"""Streaming computations that depend on event order, such as trailing history, alerts and post-standstill analysis.

Spark's built-in options are per-key state, which sends all rows of a hot key to one task, and stream-stream joins,
which match every pair of rows that are close in time. Instead, this module writes each micro-batch once, sorted and
partitioned by event day. When a time range is ready to emit, the partitions that cover it go through the regular
batch operator, so skewed points are handled exactly as they are in a batch job.
"""

from __future__ import annotations

import logging
import posixpath
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from roadbeat.functions.clock import DAY, to_micros, period_index
from roadbeat.session import (
    PARQUET_TIMESTAMP_SETTINGS,
    ARROW_BATCH_SETTINGS,
    unless_set,
)
from roadbeat.sources.storage import BlueGreenFolder, Version, exists, write_table
from roadbeat.streaming.running import Trigger, start

logger = logging.getLogger(__name__)

# 0001-01-01, Spark's earliest timestamp, in microseconds since the epoch.
_MIN_TIMESTAMP_MICROS = -62_135_596_800_000_000


@dataclass(frozen=True)
class OrderedRule:
    """A computation over rows in event-time order.

    ``compute`` transforms input rows into results. A result at ``event_time`` t may depend on the rows from
    ``t - lookback`` to ``t + lookahead``. If it depends on the full history, ``carry`` compacts that history into a few
    state rows. For rules with one result per input row, ``row_key`` lists the columns that identify that row.
    """

    compute: Callable[[DataFrame], DataFrame]
    lookback: timedelta = timedelta(0)
    lookahead: timedelta = timedelta(0)
    carry: Callable[[DataFrame], DataFrame] | None = None
    row_key: Sequence[str] = ()


class _Progress(NamedTuple):
    """Checkpointed progress of a sink.

    ``settled`` is the watermark: input before it is assumed complete. Results before ``written`` have been emitted.
    ``parts`` holds the batch ID, day, and min and max event time of each stored partition that is still needed.
    ``late_rows`` counts the rows that have arrived behind the watermark since the step of the last ``revision``.
    """

    batch_id: int = -1
    newest: int = _MIN_TIMESTAMP_MICROS
    settled: int = _MIN_TIMESTAMP_MICROS
    written: int = _MIN_TIMESTAMP_MICROS
    parts: Sequence[Sequence[int]] = ()
    late_rows: int = 0
    revision: int | None = None


@dataclass(frozen=True)
class OrderedSink:
    """A sink that appends a rule's results exactly once to the Parquet folder ``path``, partitioned by ``step``.

    An event time is finalized once the latest event is more than ``lateness`` ahead of it. Emitted results are
    immutable, so late rows do not affect them; :meth:`finish` reconciles those rows. Input rows and progress are
    stored in ``checkpoint``. An interrupted step is retried from the last committed progress on restart.
    """

    spark: SparkSession
    schema: StructType
    rule: OrderedRule
    path: str
    checkpoint: str
    lateness: timedelta

    def writer(self, df: DataFrame) -> DataStreamWriter:
        return df.writeStream.foreachBatch(self.take_batch)

    def progress(self) -> _Progress:
        current_version = self._state.current()
        return _Progress(**current_version.details) if current_version else _Progress()

    def take_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Store a micro-batch and append the results that are ready to emit. A replayed batch is a no-op."""
        previous = self.progress()
        if batch_id <= previous.batch_id:
            return
        # Rows that are too old for any future step go to the null day partition.
        day = F.when(
            ~_is_before(previous.written - to_micros(self.rule.lookback)),
            period_index("event_time", DAY),
        )
        sorted_df = (
            batch_df.withColumn("day", day)
            .hint("rebalance", "day")
            .sortWithinPartitions("day", "event_time")
        )
        with unless_set(batch_df.sparkSession, PARQUET_TIMESTAMP_SETTINGS):
            stored_df = write_table(
                sorted_df, self._stored(f"batch={batch_id}"), split_by="day"
            )
        event_micros = F.unix_micros("event_time")
        day_stats = (
            stored_df.groupBy("day")
            .agg(
                F.min(event_micros).alias("first"),
                F.max(event_micros).alias("last"),
                F.count_if(event_micros < previous.settled).alias("late"),
            )
            .collect()
        )
        if late_count := sum(stats.late for stats in day_stats):
            logger.warning(
                "%d rows came over %s late; only finishing takes them in",
                late_count,
                self.lateness,
            )

        max_event_time = max([previous.newest, *(stats.last for stats in day_stats)])
        watermark = max(previous.settled, max_event_time - to_micros(self.lateness))
        emit_until = max(previous.written, watermark - to_micros(self.rule.lookahead))
        partitions = [
            *previous.parts,
            *((batch_id, *stats[:3]) for stats in day_stats if stats.day is not None),
        ]
        late_count += previous.late_rows
        self._step(
            previous,
            _Progress(
                batch_id,
                max_event_time,
                watermark,
                emit_until,
                partitions,
                late_count,
                previous.revision,
            ),
        )

    def finish(self) -> None:
        """Flush all pending results.

        If any rows arrived late, the full result is then recomputed from the stored rows and written to ``revised`` in
        the checkpoint. From then on, :meth:`results` reads that revision instead of the earlier steps. If the rule has
        a ``row_key``, the late rows' results are also appended, so that no row is missing from the output folder.
        """
        previous = self.progress()
        updated = previous._replace(
            settled=previous.newest + 1, written=previous.newest + 1
        )
        if updated != previous:
            self._step(previous, updated)
        if updated.late_rows:
            next_version = self._state.successor(self._state.current())
            input_df = self._read([self._stored()])
            with unless_set(self.spark, ARROW_BATCH_SETTINGS):
                revised_df = write_table(
                    self.rule.compute(input_df), self._revised(next_version.number)
                )
            if key_columns := list(self.rule.row_key):
                missing_keys = revised_df.select(key_columns).exceptAll(
                    self.spark.read.parquet(self.path).select(key_columns)
                )
                self._append(
                    next_version,
                    revised_df.dropDuplicates(key_columns)
                    .join(missing_keys, key_columns)
                    .select(revised_df.columns),
                )
            logger.warning(
                "The result with the %d late rows is in %s",
                updated.late_rows,
                self._revised(next_version.number),
            )
            self._commit(
                next_version,
                input_df,
                updated._replace(late_rows=0, revision=next_version.number),
            )

    def results(self) -> DataFrame:
        """Return all results so far. They do not yet reflect the ``late_rows`` reported by :meth:`progress`."""
        steps_df = self.spark.read.parquet(self.path)
        revision = self.progress().revision
        if revision is None:
            return steps_df.drop("step")
        post_revision_df = steps_df.filter(F.col("step") > revision).drop("step")
        return self.spark.read.parquet(self._revised(revision)).unionByName(
            post_revision_df
        )

    def _step(self, previous: _Progress, updated: _Progress) -> None:
        current_version = self._state.current()
        next_version = self._state.successor(current_version)
        lookback_start = previous.written - to_micros(self.rule.lookback)
        ready_partitions = [
            (batch_id, day)
            for batch_id, day, min_time, _ in updated.parts
            if min_time < updated.settled
        ]
        input_df = self._read(
            [
                self._stored(f"batch={batch_id}", f"day={day}")
                for batch_id, day in ready_partitions
            ]
        )
        input_df = input_df.filter(
            ~_is_before(lookback_start) & _is_before(updated.settled)
        )
        if self.rule.carry and current_version:
            input_df = input_df.unionByName(self._read([current_version.path]))

        # Write the first step even if it is empty, so that the output folder is readable.
        if updated.written > previous.written or not current_version:
            in_output_range = ~_is_before(previous.written) & _is_before(
                updated.written
            )
            self._append(
                next_version, self.rule.compute(input_df).filter(in_output_range)
            )
        self._commit(next_version, input_df, updated)

    def _append(self, version: Version, results: DataFrame) -> None:
        """Write a step's results. Skip a step that is already fully written, as another stream may have read its files."""
        step_path = posixpath.join(self.path, f"step={version.number}")
        if not exists(self.spark, posixpath.join(step_path, "_SUCCESS")):
            with unless_set(self.spark, ARROW_BATCH_SETTINGS):
                write_table(results, step_path)

    def _commit(
        self, version: Version, input_df: DataFrame, progress: _Progress
    ) -> None:
        if self.rule.carry:
            write_table(
                self.rule.carry(input_df.filter(_is_before(progress.written))),
                version.path,
            )
        retained_partitions = [
            partition
            for partition in progress.parts
            if partition[-1] >= progress.written - to_micros(self.rule.lookback)
        ]
        self._state.commit(
            version, **progress._replace(parts=retained_partitions)._asdict()
        )

    def _read(self, paths: list[str]) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(
            *paths, recursiveFileLookup=True
        )

    @property
    def _state(self) -> BlueGreenFolder:
        return BlueGreenFolder(self.spark, posixpath.join(self.checkpoint, "progress"))

    def _stored(self, *subfolders: str) -> str:
        return posixpath.join(self.checkpoint, "rows", *subfolders)

    def _revised(self, step: int) -> str:
        return posixpath.join(self.checkpoint, "revised", str(step))


@dataclass(frozen=True)
class OrderedQuery:
    """A running query and its :class:`OrderedSink`. Stopping ``query`` preserves buffered rows for a restart."""

    query: StreamingQuery
    sink: OrderedSink

    def finish(self) -> DataFrame:
        """Wait for a bounded stream to end and return the same results as a batch run, regardless of arrival order."""
        self.query.awaitTermination()
        self.sink.finish()
        return self.sink.results()


def start_ordered_query(
    df: DataFrame,
    rule: OrderedRule,
    path: str,
    checkpoint: str,
    lateness: timedelta,
    trigger: Trigger,
) -> OrderedQuery:
    """Start a query that applies ``rule`` to a stream. Every row must have a non-null ``event_time``."""
    sink = OrderedSink(df.sparkSession, df.schema, rule, path, checkpoint, lateness)
    return OrderedQuery(start(df, sink, checkpoint, trigger), sink)


def _is_before(unix_micros: int) -> Column:
    return F.col("event_time") < F.timestamp_micros(F.lit(unix_micros))
