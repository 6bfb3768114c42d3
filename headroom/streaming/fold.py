"""Streaming sinks that merge micro-batches into a table with exactly-once semantics.

Reports arrive weeks late and out of order, so no watermark could safely evict a key, and Spark's
state store would grow without bound. The sink table is therefore the only state: each
micro-batch is aggregated and committed with its batch ID.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from headroom.cluster import materialize, scratch_path
from headroom.operators.frames import union_by_name
from headroom.sources.versioned import VersionedTable

Transform = Callable[[DataFrame], DataFrame]
BatchWriter = Callable[[DataFrame, int], None]

# Part count at which an append sink starts compacting small parts.
MAX_PARTS = 16


def get_sink_table(spark: SparkSession, path: str | None) -> VersionedTable:
    """Return the table at `path` to resume from, or a new scratch table if no path is given."""
    return VersionedTable(spark, path or scratch_path(spark, "stream"))


def start_stream(
    stream_df: DataFrame,
    table: VersionedTable,
    write_batch: BatchWriter,
    every: str | None = None,
) -> StreamingQuery:
    """Start a `foreachBatch` query with trigger interval `every`, or `availableNow` if unset.

    The checkpoint is stored in the table's folder so that it stays in sync with the data.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream_df.writeStream.option("checkpointLocation", f"{table.path}/_stream")
        .foreachBatch(write_batch)
        .trigger(**trigger)
        .start()
    )


@dataclass(frozen=True)
class PartitionUpsertSink:
    """A sink that upserts each micro-batch by rewriting the affected partitions.

    Attributes:
        table: The target table.
        summarise: Aggregates a single micro-batch into rows with the target schema.
        combine: Merges the union of existing rows and batch aggregates into replacement rows.
    """

    table: VersionedTable
    summarise: Transform
    combine: Transform

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch idempotently, skipping a committed batch replayed after a restart."""
        label = f"batch {batch_id}"
        if not self.table.written_by(label):
            self._store(self.summarise(batch_df), label)

    def _store(self, rows: DataFrame, label: str) -> None:
        if not self.table.is_new:
            rows = materialize(rows)
            rows = self.combine(
                union_by_name([self.table.read(partitions_of=rows), rows])
            )
        self.table.replace_partitions(rows, label)

    def start(self, stream_df: DataFrame, every: str | None = None) -> StreamingQuery:
        return start_stream(stream_df, self.table, self.write, every)


class AppendSink(PartitionUpsertSink):
    """A merge-on-read sink that appends batch aggregates for readers to `combine`.

    Write cost scales with batch size. Small parts are compacted periodically to keep reads fast.
    """

    def _store(self, rows: DataFrame, label: str) -> None:
        self.table.append(rows, label)
        if parts_to_compact := select_parts_to_compact(self.table.part_sizes()):
            self.table.append(
                self.combine(self.table.read_parts(parts_to_compact)),
                label,
                replacing=parts_to_compact,
            )


def select_parts_to_compact(part_sizes: Mapping[str, int]) -> list[str]:
    """Select the N smallest parts, choosing N to maximize the ratio of total to largest size.

    The ratio must be at least 2, so each row is rewritten only a logarithmic number of times.
    """
    if len(part_sizes) < MAX_PARTS:
        return []
    sorted_parts = sorted(part_sizes, key=part_sizes.get)
    sorted_sizes = [max(part_sizes[part], 1) for part in sorted_parts]
    size_ratios = [
        total_size / largest_size
        for total_size, largest_size in zip(accumulate(sorted_sizes), sorted_sizes)
    ]
    return (
        sorted_parts[: size_ratios.index(max(size_ratios)) + 1]
        if max(size_ratios) >= 2
        else []
    )
