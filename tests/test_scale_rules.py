"""Properties that matter once tables grow: balanced tasks, folders of part files, resumable runs."""

import os

import pytest
from pyspark.sql import functions as F

from tessera.operators import graph, matrix
from tessera.plans import folder_queries, jobs
from tessera.sources import text_files
from tessera.streaming import folder_streams


def landed(spark, lines):
    rows = [(k, dataset, f"{dataset}/a.txt", line) for k, (dataset, line) in enumerate(lines)]
    table = spark.createDataFrame(rows, "line_id BIGINT, dataset STRING, file STRING, line STRING")
    return table.withColumn("landed_at", F.timestamp_seconds(F.lit(1_772_500_000) + F.col("line_id")))


def test_hot_index_is_spread_over_tasks(spark):
    hot = spark.range(1500).select(F.col("id").alias("i"), F.lit(7).alias("j"), F.lit(1.0).alias("v"))
    rest = spark.range(500).select(F.col("id").alias("i"), (F.col("id") + 100).alias("j"), F.lit(1.0).alias("v"))
    m = hot.unionByName(rest)
    n = m.select(F.col("j").alias("i"), F.col("i").alias("j"), "v")
    products = matrix.partial_products(m, n)
    tasks = [r["count"] for r in products.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(tasks) == 1500 * 1500 + 500
    assert max(tasks) <= 2 * sum(tasks) / 8
    assert products.select("i", "k", "j").distinct().count() == sum(tasks)


def test_streams_read_one_file_and_folders_of_part_files(spark, folder):
    lines = landed(spark, [("links", "0,2,1"), ("links", "1,3,2"), ("links", "bad"), ("adjacency", "1,2"), ("m", "0,0,2"),
                           ("n", "0,0,3")])
    lines.repartition(4).write.parquet(f"{folder}/parts/raw_lines.parquet")
    lines.coalesce(1).write.parquet(f"{folder}/written")
    os.makedirs(f"{folder}/single")
    part = next(f for f in os.listdir(f"{folder}/written") if f.startswith("part-"))
    os.link(f"{folder}/written/{part}", f"{folder}/single/raw_lines.parquet")
    for query in (folder_streams.stream_shortest_paths, folder_streams.stream_product_stats,
                  folder_streams.stream_ingest_link_lines, folder_streams.landing_line_counts):
        parts, single = (sorted(map(tuple, query(spark, f"{folder}/{d}").collect())) for d in ("parts", "single"))
        assert parts == single and parts


def test_ordered_output_is_sorted_by_its_writing_tasks(spark, folder):
    cells = spark.range(2000).select((F.col("id") * 7919 % 2000).alias("i"), F.lit(0).alias("j"), F.lit(1.0).alias("v"))
    for single in (True, False):
        path = f"{folder}/{single}"
        text_files.write_matrix(cells.repartition(5), path, single_file=single)
        parts = sorted(f for f in os.listdir(path) if f.startswith("part-"))
        read = [int(line.split(",")[0]) for f in parts for line in open(f"{path}/{f}")]
        assert read == list(range(2000))
        assert len(parts) == 1 or not single


def test_component_sizes_are_written_by_several_tasks(spark, monkeypatch):
    labels = spark.range(2000).select("id", F.col("id").alias("component"))
    monkeypatch.setattr(folder_queries, "_undirected_labels", lambda *_: labels)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        files = sorted(folder_queries.write_component_sizes_text(spark, "").inputFiles())
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    written = [int(r.line.split("\t")[0]) for f in files for r in spark.read.text(f).toDF("line").collect()]
    assert len(files) > 1 and written == list(range(2000))


def test_carriage_returns_within_lines_are_malformed(spark, folder):
    os.makedirs(f"{folder}/in")
    with open(f"{folder}/in/a.txt", "wb") as f:
        f.write(b"1,2,3\r\n7,8,9\r\r\n4,5,6\r1,1,1\n")
    assert [tuple(r) for r in text_files.read_matrix(spark, f"{folder}/in", strict=False).collect()] == [(1, 2, 3.0)]
    with pytest.raises(text_files.MalformedLineError):
        text_files.read_matrix(spark, f"{folder}/in")


def test_jobs_fail_on_malformed_lines_unless_told_otherwise(spark, folder):
    os.makedirs(f"{folder}/in")
    with open(f"{folder}/in/a.txt", "w") as f:
        f.write("0,1,1\nbad\n")
    for job in ("shortest_paths", "component_sizes"):
        with pytest.raises(text_files.MalformedLineError):
            jobs.run_job(spark, job, [f"{folder}/in"], f"{folder}/{job}")


def links(spark, rows):
    return spark.createDataFrame(rows, "src BIGINT, weight BIGINT, dst BIGINT")


def test_large_negative_weights_out_of_reach(spark):
    huge = -6 * 10**18
    found = graph.shortest_paths(spark, links(spark, [(0, 2, 1), (5, huge, 6), (7, huge, 8)]))
    assert {tuple(r) for r in found.collect()} == {(0, 0), (1, 2)}


def test_resume_respects_limits_and_refuses_other_runs(spark, folder):
    chain = links(spark, [(k, 1, k + 1) for k in range(6)])
    run = lambda edges, hops: {r.id: r.distance for r in graph.shortest_paths(
        spark, edges, max_hops=hops, state_folder=f"{folder}/state").collect()}
    assert len(run(chain, 4)) == 5
    assert len(run(chain, 2)) == 3
    assert len(run(chain, 5)) == 6
    with pytest.raises(ValueError, match="another run"):
        run(chain, None)
    with pytest.raises(ValueError, match="edges"):
        run(chain.limit(3), 4)


@pytest.mark.parametrize("rows", [500, 3000])
def test_estimates_never_exceed_the_rows(spark, folder, rows):
    table = spark.range(rows).select((F.col("id") * 7919).alias("src"), F.lit(1).cast("long").alias("weight"),
                                     (F.col("id") * 104729 + 3).alias("dst"))
    table.write.parquet(f"{folder}/links.parquet")
    found = folder_queries.approx_distinct_vertices(spark, folder).first()
    assert 0.95 * rows <= found.n_sources <= rows and found.n_vertices <= 2 * rows
