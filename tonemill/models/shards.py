"""Sharded training examples, cached for iterative training."""

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import cached_property
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, bit_xor, col, expr, lit, pmod, xxhash64

ROWS_PER_SHARD = 4096

_SHARDS_PER_TASK = 64
_FAN_IN = 32
_MAX_AGGREGATE_BYTES = 256 << 20
_MAX_FETCH_BYTES = 2 << 20
_PARTIAL_SUM_SCHEMA = "part int, total binary"

BatchReducer = Callable[[pa.RecordBatch], np.ndarray]
PartitionReducer = Callable[[Iterator[pa.RecordBatch]], np.ndarray]


@dataclass(frozen=True)
class Shards:
    """Examples hash-partitioned into small shards, each cached as one serialized Arrow block.

    Hashing the key mixes labels even if the source table is clustered by label, and keeps shard
    contents deterministic across clusters and after executor loss. Each pass applies a function
    to the shards and returns only the sum of its results to the driver.

    Use an instance as a context manager to unpersist the shards on exit.
    """

    n_rows: int
    n_shards: int
    _blocks: DataFrame
    _n_tasks: int

    @classmethod
    def deal(
        cls,
        examples: DataFrame,
        key: str = "id",
        rows_per_shard: int | None = None,
        group: Column | None = None,
    ) -> Self:
        """Shard examples in a single shuffle. Each block holds rows of only one integer group."""
        key_hash = xxhash64(lit("shard"), key)
        n_rows = examples.count()
        n_shards = max(1, math.ceil(n_rows / (rows_per_shard or ROWS_PER_SHARD)))
        cores = examples.sparkSession.sparkContext.defaultParallelism
        n_tasks = max(min(n_shards, cores), math.ceil(n_shards / _SHARDS_PER_TASK))

        def serialize_shard(rows: pa.Table) -> pa.Table:
            block = _to_block(rows.drop_columns("group").sort_by(key))
            shard_keys = rows.select(["shard", "group"])[:1]
            return shard_keys.append_column("block", pa.array([block], pa.binary()))

        blocks = (
            examples.withColumn("shard", pmod(key_hash, lit(n_shards)).cast("int"))
            .withColumn("group", lit(0) if group is None else group.cast("int"))
            .repartitionById(n_tasks, "shard")
            .groupBy("shard", "group")
            .applyInArrow(serialize_shard, "shard int, group int, block binary")
        )
        return cls(
            n_rows, n_shards, blocks.persist(StorageLevel.MEMORY_AND_DISK), n_tasks
        )

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_exc_info: object) -> None:
        self._blocks.unpersist()

    @property
    def spark(self) -> SparkSession:
        """The Spark session that owns the shards."""
        return self._blocks.sparkSession

    def fingerprint(self) -> int:
        """Return a hash of all examples, used to verify that a checkpoint matches the data."""
        return self._blocks.select(bit_xor(xxhash64("block"))).first()[0] or 0

    def map(self, transform: Callable[[pa.RecordBatch], pa.RecordBatch]) -> Self:
        """Return new cached shards with ``transform`` applied. It may change columns, not rows."""

        @arrow_udf("binary")
        def transform_blocks(blocks: pa.Array) -> pa.Array:
            return pa.array(
                [_to_block(transform(from_block(block))) for block in blocks]
            )

        blocks = self._blocks.withColumn("block", transform_blocks("block"))
        return replace(self, _blocks=blocks.persist(StorageLevel.MEMORY_AND_DISK))

    def total(
        self, reducer: BatchReducer, shape: tuple[int, ...], group: int | None = None
    ) -> np.ndarray:
        """Sum the results of ``reducer`` over all shards, or over the shards of one group."""
        blocks = (
            self._blocks if group is None else self._blocks.filter(f"group = {group:d}")
        )

        def sum_partition(shards: Iterator[pa.RecordBatch]) -> np.ndarray:
            return sum(map(reducer, shards), np.zeros(shape))

        return _tree_aggregate(blocks, self._n_tasks, sum_partition, shape)

    @contextmanager
    def in_rounds(self, workers: int, n_rounds: int) -> Iterator["Rounds"]:
        """Split the examples evenly across rounds and workers, cached until the context exits.

        Splits are contiguous ranges of the concatenated shards, so a split may cover part of one
        shard or span many.
        """
        n_splits = workers * n_rounds
        n_shards = self.n_shards

        def split_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for rows in (
                from_block(block) for batch in batches for block in batch["block"]
            ):
                shard = rows["shard"][0].as_py()
                positions = np.random.default_rng(shard).permutation(len(rows))
                split_ids = (
                    (shard * len(rows) + positions) * n_splits // (n_shards * len(rows))
                )
                for split_id in np.unique(split_ids).tolist():
                    keys = np.array([[*divmod(split_id, workers), shard]], np.int32).T
                    block = [_to_block(rows.filter(split_ids == split_id))]
                    yield pa.record_batch(
                        [*keys, block], ["round", "worker", "shard", "block"]
                    )

        blocks = (
            self._blocks.mapInArrow(
                split_shards, "round int, worker int, shard int, block binary"
            )
            .repartitionById(workers, "worker")
            .sortWithinPartitions("round", "shard")
            .persist(StorageLevel.MEMORY_AND_DISK)
        )
        try:
            yield Rounds(workers, blocks)
        finally:
            blocks.unpersist()


@dataclass(frozen=True)
class Rounds:
    """Blocks of examples by ``round``, with one partition for each of the ``workers``."""

    workers: int
    blocks: DataFrame

    @cached_property
    def sizes(self) -> dict[int, int]:
        """The number of examples in each round."""

        @arrow_udf("bigint")
        def count_rows(blocks: pa.Array) -> pa.Array:
            return pa.array([len(from_block(block)) for block in blocks], pa.int64())

        return dict(
            self.blocks.groupBy("round").agg(F.sum(count_rows("block"))).collect()
        )

    def blocks_of(self, number: int) -> DataFrame:
        """Return the ``worker, shard, block`` rows for one round."""
        return self.blocks.filter(col("round") == number).drop("round")

    def total(
        self, number: int, reducer: PartitionReducer, shape: tuple[int, ...]
    ) -> np.ndarray:
        """Apply ``reducer`` to each worker's blocks for one round and sum the results."""
        return _tree_aggregate(self.blocks_of(number), self.workers, reducer, shape)


def _tree_aggregate(
    blocks: DataFrame, n_tasks: int, reducer: PartitionReducer, shape: tuple[int, ...]
) -> np.ndarray:
    """Reduce each partition to one array, then sum the arrays with a tree aggregation.

    The fan-in of each step is bounded, and lower for large arrays. The driver collects large
    arrays as a single sum, regardless of the number of tasks.
    """
    n_bytes = 8 * math.prod(shape)
    fan_in = int(np.clip(_MAX_AGGREGATE_BYTES // n_bytes, 2, _FAN_IN))
    max_collected = int(np.clip(_MAX_FETCH_BYTES // n_bytes, 1, fan_in))

    def reduce_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = reducer(
            from_block(block) for batch in batches for block in batch["block"]
        )
        yield from _partial_sum_table(
            TaskContext.get().partitionId(), total
        ).to_batches()

    def merge_partials(partials: pa.Table) -> pa.Table:
        return _partial_sum_table(
            partials["part"][0].as_py() // fan_in, _sum_partials(partials, shape)
        )

    sums = blocks.mapInArrow(reduce_partition, _PARTIAL_SUM_SCHEMA)
    n_sums = n_tasks
    while n_sums > max_collected:
        sums = sums.groupBy(expr(f"part div {fan_in}")).applyInArrow(
            merge_partials, _PARTIAL_SUM_SCHEMA
        )
        n_sums = math.ceil(n_sums / fan_in)
    return _sum_partials(sums.toArrow(), shape)


def _to_block(rows: pa.Table | pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, rows.schema) as writer:
        writer.write(pa.table(rows).combine_chunks())
    return sink.getvalue().to_pybytes()


def from_block(block: pa.BinaryScalar) -> pa.RecordBatch:
    """Deserialize an Arrow IPC block into a record batch of examples."""
    return pa.ipc.open_stream(block.as_buffer()).read_next_batch()


def _partial_sum_table(part: int, total: np.ndarray) -> pa.Table:
    return pa.table({"part": pa.array([part], pa.int32()), "total": [total.tobytes()]})


def _sum_partials(partials: pa.Table, shape: tuple[int, ...]) -> np.ndarray:
    """Add partial sums in a fixed order so that results are bitwise reproducible."""
    totals = partials.sort_by("part")["total"].to_pylist()
    return sum(
        (np.frombuffer(total).reshape(shape) for total in totals), np.zeros(shape)
    )
