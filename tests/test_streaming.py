"""Streaming jobs: landings arrive in several files, with a restart in between."""

import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from tessera.operators import graph, matrix
from tessera.plans import folder_queries
from tessera.sources import text_files
from tessera.streaming.incremental import (
    IncrementalComponents,
    IncrementalDistances,
    IncrementalProduct,
    LandingCounts,
    run_batches,
)
from tessera.streaming.ingest import await_all, ingest_lines, landed_lines_stream


def land(spark, data_root, folder, parts):
    """Split the smallest landed-lines table into ``parts`` files in landing order; return writers."""
    raw = spark.read.parquet(f"{data_root}/sf0.001/raw_lines.parquet")
    ranked = raw.withColumn("part", F.ntile(parts).over(Window.orderBy("landed_at", "line_id")))

    def write(k):
        ranked.where(F.col("part") == k).drop("part").coalesce(1).write.parquet(os.path.join(folder, "landed", f"part-{k}"))

    return raw, write


def stream(spark, folder):
    return landed_lines_stream(spark, os.path.join(folder, "landed", "*"))


def test_ingest_exactly_once_across_restart(spark, data_root, folder):
    raw, write = land(spark, data_root, folder, 3)
    paths = [os.path.join(folder, p) for p in ("table", "quarantine", "checkpoints")]
    write(1)
    await_all(ingest_lines(stream(spark, folder), "matrix", *paths))
    write(2)
    write(3)
    await_all(ingest_lines(stream(spark, folder), "matrix", *paths))
    await_all(ingest_lines(stream(spark, folder), "matrix", *paths))
    got = spark.read.parquet(paths[0])
    expected = text_files.parse_matrix_lines(raw.where(F.col("dataset").isin("m", "n")))
    assert got.count() == got.select("line_id").distinct().count() == expected.count()
    assert got.exceptAll(expected.select(*got.columns)).count() == 0
    bad = text_files.malformed_lines(raw.where(F.col("dataset").isin("m", "n")))
    assert spark.read.parquet(paths[1]).count() == bad.count()


def test_incremental_jobs_equal_batch_results(spark, data_root, folder):
    raw, write = land(spark, data_root, folder, 4)
    jobs = {
        "product": IncrementalProduct(spark, os.path.join(folder, "product"), compact_every=1),
        "components": IncrementalComponents(spark, os.path.join(folder, "components"), compact_every=1),
        "distances": IncrementalDistances(spark, os.path.join(folder, "distances"), compact_every=1),
        "counts": LandingCounts(spark, os.path.join(folder, "counts")),
    }
    for k in (1, 2, 3, 4):
        write(k)
        if k % 2:
            continue
        for name, job in jobs.items():
            run_batches(stream(spark, folder), job.process, os.path.join(folder, f"ckpt-{name}")).awaitTermination()

    cells = text_files.parse_matrix_lines(raw.where(F.col("dataset").isin("m", "n")))
    m = cells.where(F.col("dataset") == "m").select("i", "j", "v")
    n = cells.where(F.col("dataset") == "n").select("i", "j", "v")
    want = {(r.i, r.j): r.v for r in matrix.matrix_multiply(m, n).collect()}
    got = {(r.i, r.j): r.v for r in jobs["product"].product().collect()}
    assert got.keys() == want.keys() and all(abs(got[k] - want[k]) < 1e-6 * (1 + abs(want[k])) for k in want)
    stats = jobs["product"].stats().first()
    assert stats.n_cells == len(want)

    adjacency = text_files.parse_adjacency_lines(raw.where(F.col("dataset") == "adjacency"))
    sizes = graph.component_sizes(spark, graph.adjacency_to_edges(adjacency), vertices=adjacency.select("id"))
    assert sorted(map(tuple, jobs["components"].sizes().collect())) == sorted(map(tuple, sizes.collect()))
    # The state is the labels that changed, without tables of all labels from every round of spreading them.
    assert set(os.listdir(os.path.join(folder, "components"))) == {"label_changes", "label_changes_compacted"}

    edges = text_files.parse_link_lines(raw.where(F.col("dataset") == "links"))
    batch = graph.shortest_paths(spark, edges)
    assert sorted(map(tuple, jobs["distances"].distances().collect())) == sorted(map(tuple, batch.collect()))

    counts = folder_queries.landing_line_counts_batch(raw)
    assert sorted(map(tuple, jobs["counts"].counts().collect())) == sorted(map(tuple, counts.collect()))
