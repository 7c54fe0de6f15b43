"""Subtree sums by time-forward processing (Chiang et al., 1995).

Spark sorts each shard's nodes deepest first, spilling to disk if needed. A task then scans them
once. Each node pops its children's totals from a priority queue and pushes its own, keyed by its
parent's sort key. The tree is never loaded into memory, and the queue spills to disk when full.
"""

import heapq
import itertools
import operator
import uuid
from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tonemill.sources import files
from tonemill.sources.scratch import scratch_folder

QUEUE_CAPACITY = 200_000

_MESSAGES_PER_READ = 1024


class SpillingQueue:
    """A priority queue of tuples that spills a sorted run to ``folder`` whenever it is full."""

    def __init__(self, folder: str, capacity: int):
        self._folder, self._capacity = folder, capacity
        self._fresh: list[tuple] = []
        self._runs: list[tuple[tuple, str, Iterator[tuple]]] = []

    def push(self, message: tuple) -> None:
        """Add a message to the queue."""
        heapq.heappush(self._fresh, message)
        if len(self._fresh) >= self._capacity:
            name = uuid.uuid4().hex
            run = _spill_run(sorted(self._fresh), self._folder, name)
            heapq.heappush(self._runs, (next(run), name, run))
            self._fresh = []

    def pop_all(self, key: bytes) -> Iterator[tuple]:
        """Pop and yield all payloads for ``key``. The queue must not contain a smaller key."""
        while self._fresh and self._fresh[0][0] == key:
            yield heapq.heappop(self._fresh)[1:]
        while self._runs and self._runs[0][0][0] == key:
            message, name, run = heapq.heappop(self._runs)
            if next_message := next(run, None):
                heapq.heappush(self._runs, (next_message, name, run))
            yield message[1:]


def subtree_sums(
    nodes: DataFrame, value_cols: Sequence[str], queue_capacity: int = QUEUE_CAPACITY
) -> DataFrame:
    """Add ``n_children`` and a subtree sum column ``NAME_below`` for each of ``value_cols``.

    Both are limited to the node's ``shard``, a connected subgraph identified by its root node.
    The ``node`` key is binary and must sort before its ``parent``.
    """
    folder = files.qualify_path(
        nodes.sparkSession, scratch_folder(nodes.sparkSession, "queues")
    )
    input_cols = ["node", "parent", "shard", *value_cols]
    output_cols = ["n_children", *(f"{name}_below" for name in value_cols)]

    def accumulate_totals(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        queue = SpillingQueue(folder, queue_capacity)
        for batch in batches:
            results = []
            rows = zip(
                *(
                    batch[col].to_numpy(zero_copy_only=False).tolist()
                    for col in input_cols
                )
            )
            for node, parent, shard, *totals in rows:
                n_children = 0
                for message in queue.pop_all(node):
                    n_children = n_children + 1
                    totals = list(map(operator.add, totals, message))
                if node != shard:
                    queue.push((parent, *totals))
                results.append((n_children, *totals))
            for name, values in zip(output_cols, zip(*results)):
                batch = batch.append_column(name, pa.array(values, pa.int64()))
            yield batch

    schema = nodes.withColumns(
        dict.fromkeys(output_cols, lit(None).cast("bigint"))
    ).schema
    sorted_nodes = nodes.repartition("shard").sortWithinPartitions("shard", "node")
    return sorted_nodes.mapInArrow(accumulate_totals, schema)


def _spill_run(messages: list[tuple], folder: str, name: str) -> Iterator[tuple]:
    """Write messages to a spill file and return an iterator that reads them back in batches."""
    filesystem, path = files.resolve_in_task(folder)
    filesystem.create_dir(path)
    table = pa.table(dict(zip(map(str, itertools.count()), zip(*messages))))
    with filesystem.open_output_stream(f"{path}/{name}") as file:
        with pa.ipc.new_stream(file, table.schema) as writer:
            writer.write_table(table, _MESSAGES_PER_READ)
    batches = pa.ipc.open_stream(filesystem.open_input_stream(f"{path}/{name}"))
    return (row for batch in batches for row in zip(*batch.to_pydict().values()))
