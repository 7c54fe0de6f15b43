"""Lineage of artifacts and models: producer jobs and upstream ancestors."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_min,
    array_remove,
    broadcast,
    col,
    collect_list,
    concat_ws,
    desc,
    explode,
    first,
    lit,
    octet_length,
    posexplode,
    row_number,
    substring_index,
    try_element_at,
    when,
)

from tonemill.operators.joins import salted_join
from tonemill.operators.ordering import head
from tonemill.session import run_concurrently
from tonemill.sources.scratch import materialize

INPUT = "Input"
OUTPUT = "Output"

_SHORTCUTS_PER_JOB = 16
# Also keep shortcuts slightly shorter than a job's longest, since they reveal non-shortest paths.
_SHORTCUT_LENGTHS = 3
_MAX_BROADCAST_BYTES = 32 << 20
_BYTES_PER_ROW = 48

_EdgeJoin = Callable[[DataFrame], DataFrame]


def lineage_table(runs: DataFrame) -> DataFrame:
    """List each workflow step's artifacts, linking each input to the first other job to write it."""
    artifacts = (
        runs.filter(col("execution_id").isNotNull())
        .select("*", posexplode("artifacts").alias("pos", "artifact"))
        .filter(col("artifact").isNotNull())
        .withColumn("job_name", substring_index("job_ref", "/", -1))
        .select("job_id", "pos", "execution_id", "step_name", "job_name", "artifact.*")
    )
    # Keep the second writer as a fallback for a job that is the first writer of its own input.
    first_writers = (
        head(_job_artifacts(runs, OUTPUT).drop("kind"), ["uri"], ["job_id"], 2)
        .groupBy("uri")
        .agg(collect_list("job_id").alias("writers"))
    )
    other_writer = array_min(array_remove("writers", col("job_id")))
    producer = when(col("direction") == INPUT, other_writer).alias("producer_job_id")
    return salted_join(artifacts, first_writers, "uri", "job_id").select(
        *artifacts.columns, producer
    )


def output_uri(name: str, last: bool = True) -> Column:
    """Return the URI of a job's named output: the last match, or the first if ``last`` is false."""

    def is_named_output(artifact: Column) -> Column:
        return (
            (artifact["direction"] == OUTPUT)
            & (artifact["name"] == name)
            & artifact["uri"].isNotNull()
        )

    return try_element_at(
        F.filter("artifacts", is_named_output), lit(-1 if last else 1)
    )["uri"]


def ancestors(runs: DataFrame, origins: DataFrame) -> DataFrame:
    """Return all jobs upstream of those in ``origins``, as ``origin, job_id, kind, distance``.

    The search uses path doubling. Each iteration extends all known paths along shortcut edges and
    self-joins the shortcuts, so a chain of n jobs takes about log2(n) iterations. Shortcuts are
    capped per job to keep their table linear in size. They are only an optimization: each iteration
    also expands the frontier by one hop until no distance improves, which alone guarantees shortest
    distances. Traversal goes from jobs to artifacts and then to their writers, avoiding a cross
    product of a hot artifact's readers and writers.
    """
    spark = runs.sparkSession
    reads = _job_artifacts(runs, INPUT).drop("kind")
    writes = _job_artifacts(runs, OUTPUT)
    initial_paths = runs.join(
        origins.select("job_id").distinct(), "job_id", "left_semi"
    ).selectExpr(
        "job_id AS origin", "job_id", "kind", "0 AS distance", "true AS improved"
    )

    def build_one_hop_paths() -> DataFrame:
        capped_writers = head(writes, ["uri"], ["job_id"], _SHORTCUTS_PER_JOB).drop(
            "place"
        )
        readers = reads.selectExpr("job_id AS origin", "uri", "1 AS distance")
        return _materialize_edge_join(capped_writers, "uri")(readers)

    join_inputs, join_writers, reached, shortcuts = run_concurrently(
        spark,
        lambda: _materialize_edge_join(reads, "job_id"),
        lambda: _materialize_edge_join(writes, "uri"),
        lambda: materialize(initial_paths),
        lambda: _Shortcuts(build_one_hop_paths()),
    )
    while not (frontier := reached.filter("improved")).isEmpty():
        next_distance = (F.min("distance") + 1).alias("distance")
        next_hop = join_writers(
            join_inputs(frontier).groupBy("origin", "uri").agg(next_distance)
        )
        found = next_hop.drop("uri").unionByName(
            shortcuts.jump(reached, longest_only=True)
        )
        reached, shortcuts = run_concurrently(
            spark,
            lambda: materialize(_least_distances(reached, found)),
            shortcuts.doubled,
        )
    return reached.drop("improved")


def model_ancestry(versions: DataFrame, runs: DataFrame) -> DataFrame:
    """Return each registered model version's evaluation job and all of its upstream jobs."""
    packages = versions.select("package_id", col("job_id").alias("origin"))
    return packages.join(ancestors(runs, versions), "origin").select(
        "package_id", col("job_id").alias("ancestor_job_id"), "kind", "distance"
    )


class _Shortcuts:
    """Edges to each job's few farthest ancestors, from ``origin, job_id, kind, distance`` paths."""

    def __init__(self, paths: DataFrame):
        distance_window = Window.partitionBy("origin").orderBy(
            desc("distance"), "job_id"
        )
        self._paths = materialize(
            paths.filter("origin != job_id")
            .repartition("origin")
            .groupBy("origin", "job_id", "kind")
            .agg(F.min("distance").alias("distance"))
            .withColumn("place", row_number().over(distance_window))
            .withColumn(
                "shorter_by", first("distance").over(distance_window) - col("distance")
            )
            .filter(
                f"place <= {_SHORTCUTS_PER_JOB} AND shorter_by < {_SHORTCUT_LENGTHS}"
            )
            .drop("place")
        )
        edges = self._paths.toDF(
            "job_id", "target", "target_kind", "length", "shorter_by"
        )
        self._along = _make_edge_join(edges, "job_id")

    def jump(self, paths: DataFrame, longest_only: bool = False) -> DataFrame:
        """Extend each path along the shortcut edges of its last job."""
        joined = self._along(paths.select("origin", "job_id", "distance"))
        return (joined.filter("shorter_by = 0") if longest_only else joined).selectExpr(
            "origin",
            "target AS job_id",
            "target_kind AS kind",
            "distance + length AS distance",
        )

    def doubled(self) -> "_Shortcuts":
        """Self-join the shortcuts to build ones up to twice as long."""
        return _Shortcuts(self._paths.drop("shorter_by").union(self.jump(self._paths)))


def _least_distances(reached: DataFrame, found: DataFrame) -> DataFrame:
    distance = F.min("distance")
    prev_distance = F.min("earlier")
    return (
        reached.withColumn("earlier", col("distance"))
        .unionByName(found, allowMissingColumns=True)
        .groupBy("origin", "job_id", "kind")
        .agg(
            distance.alias("distance"),
            (~distance.eqNullSafe(prev_distance)).alias("improved"),
        )
    )


def _materialize_edge_join(edges: DataFrame, key: str) -> _EdgeJoin:
    return _make_edge_join(materialize(edges), key)


def _make_edge_join(edges: DataFrame, key: str) -> _EdgeJoin:
    """Return a function that joins a DataFrame with an ``origin`` column to materialized edges.

    The edges are broadcast if their measured size is within the limit. Otherwise hot keys are
    salted. They are re-estimated on every call, since all ancestors of a hot job are equally hot.
    """
    row_bytes = octet_length(concat_ws("", *edges.columns)) + _BYTES_PER_ROW
    if (edges.agg(F.sum(row_bytes)).first()[0] or 0) <= _MAX_BROADCAST_BYTES:
        return lambda df: df.join(broadcast(edges), key)
    return lambda df: salted_join(materialize(df), edges, key, "origin", how="inner")


def _job_artifacts(runs: DataFrame, direction: str) -> DataFrame:
    """Return one ``job_id, kind, uri`` row per job and distinct artifact in ``direction``."""
    uris = F.filter("artifacts", lambda artifact: artifact["direction"] == direction)[
        "uri"
    ]
    return runs.select(
        "job_id", "kind", explode(array_distinct(uris)).alias("uri")
    ).dropna()
