"""Whole jobs from input files to output files.

Each job takes its input paths, an output path and options, so the same code
runs on a laptop folder or a cluster file system.  ``run_job`` dispatches by
name, and ``python -m tessera.plans.jobs`` runs a job from the command line.

Jobs:

* ``multiply``: M and N ``i,j,v`` text to the product as one ordered
  ``i,j,v`` file.  Strict by default: a malformed line stops the job before
  anything is written.  Lenient runs store malformed lines in a quarantine.
* ``product_table``: load M and N text into typed catalog tables, store their
  product as a table, and return its cell count and mean value.
* ``component_sizes``: adjacency text to ``label<TAB>size`` lines; by default
  five rounds of smallest-declared-id spreading along listed edges.
* ``shortest_paths``: ``src,weight,dst`` text to ``vertex distance`` lines
  in one file ordered by vertex; by default walks of at most four edges.

Graph jobs keep every round under ``state_folder``; rerunning a job with the
same folder resumes after the last finished round.
"""

from __future__ import annotations

import argparse
import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.dates import utc_day
from tessera.operators import graph, matrix
from tessera.operators.growth import component_growth
from tessera.plans.stored_product import StoredProduct
from tessera.session import scratch_folder
from tessera.sources import catalog
from tessera.sources.snapshots import snapshot
from tessera.sources.text_files import (
    check_lines,
    malformed_lines,
    parse_adjacency_lines,
    parse_link_lines,
    parse_matrix_lines,
    read_lines,
    write_matrix,
    write_vertex_values,
)


def _valid_lines(lines: DataFrame, strict: bool, quarantine_path: str | None) -> DataFrame:
    if strict:
        check_lines(lines)
    elif quarantine_path is not None:
        malformed_lines(lines).write.mode("errorifexists").parquet(quarantine_path)
    return lines


def matrix_operands(m_lines: DataFrame, n_lines: DataFrame, strict: bool = True,
                    quarantine_path: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Typed M and N cells from lines tables, checked or quarantined first."""
    both = m_lines.withColumn("dataset", F.lit("m")).unionByName(n_lines.withColumn("dataset", F.lit("n")))
    _valid_lines(both, strict, quarantine_path)
    cells = parse_matrix_lines(both)
    m = cells.where(F.col("dataset") == "m").select("i", "j", "v")
    n = cells.where(F.col("dataset") == "n").select("i", "j", "v")
    return m, n


def multiply_lines(m_lines: DataFrame, n_lines: DataFrame, output_path: str, strict: bool = True,
                   quarantine_path: str | None = None, mode: str = "errorifexists",
                   broadcast_max_rows: int | None = None) -> DataFrame:
    """Multiply M and N given as lines tables and write the product file."""
    m, n = matrix_operands(m_lines, n_lines, strict, quarantine_path)
    product = matrix.matrix_multiply(m, n, broadcast_max_rows=broadcast_max_rows)
    write_matrix(product, output_path, mode=mode)
    return product


def multiply_matrix_files(spark: SparkSession, m_path: str, n_path: str, output_path: str,
                          strict: bool = True, quarantine_path: str | None = None,
                          mode: str = "errorifexists", broadcast_max_rows: int | None = None) -> None:
    """Read M and N text, multiply, and write ordered header-less ``i,j,v`` lines.

    For an N much smaller than M, ``broadcast_max_rows`` sends N to M's rows if it has at most that many.
    """
    multiply_lines(read_lines(spark, m_path), read_lines(spark, n_path), output_path,
                   strict=strict, quarantine_path=quarantine_path, mode=mode, broadcast_max_rows=broadcast_max_rows)


def product_table_and_stats(spark: SparkSession, m_path: str, n_path: str, m_table: str = "m",
                            n_table: str = "n", product_table: str = "mn", strict: bool = True,
                            quarantine_path: str | None = None, table_folder: str | None = None) -> DataFrame:
    """Load M and N text into tables, store their product, and report ``(n_cells, avg_value)``.

    ``table_folder``: a new folder to hold the tables' files (one subfolder
    per table); by default the catalog's warehouse holds them.
    """
    return product_table_from_lines(
        spark, read_lines(spark, m_path), read_lines(spark, n_path), m_table, n_table, product_table,
        strict, quarantine_path, table_folder,
    )


def product_table_from_lines(spark: SparkSession, m_lines: DataFrame, n_lines: DataFrame, m_table: str = "m",
                             n_table: str = "n", product_table: str = "mn", strict: bool = True,
                             quarantine_path: str | None = None, table_folder: str | None = None) -> DataFrame:
    """The table flow on lines tables; see ``product_table_and_stats``."""
    m, n = matrix_operands(m_lines, n_lines, strict, quarantine_path)

    def where(name: str) -> str | None:
        return None if table_folder is None else f"{table_folder}/{name}-{uuid.uuid4().hex}"

    for name, cells in ((m_table, m), (n_table, n)):
        catalog.create_matrix_table(spark, name, where(name))
        catalog.load_matrix_table(spark, name, cells)
    product = catalog.create_product_table(spark, product_table, m_table, n_table, where(product_table))
    return matrix.matrix_stats(product)


def refresh_product(spark: SparkSession, product_folder: str, m: DataFrame, new_lines: DataFrame,
                    strict: bool = True, quarantine_path: str | None = None) -> DataFrame:
    """Add newly landed N lines to the stored product of M and N; see ``StoredProduct.merge``.

    The lines' own numbers and contents name the batch, so a rerun on the same lines changes nothing.
    """
    _valid_lines(new_lines.withColumn("dataset", F.lit("n")), strict, quarantine_path)
    marks = new_lines.agg(F.count(F.lit(1)), F.sum(F.xxhash64("line_id", "line").cast("decimal(38,0)"))).first()
    return StoredProduct(spark, product_folder).merge(
        f"{marks[0]} lines, {marks[1] or 0}", m, parse_matrix_lines(new_lines).select("i", "j", "v"))


def component_growth_lines(spark: SparkSession, lines: DataFrame, strict: bool = True,
                           quarantine_path: str | None = None) -> DataFrame:
    """Vertices, components and the largest component by landing day, from adjacency lines with ``landed_at``."""
    _valid_lines(lines.withColumn("dataset", F.lit("adjacency")), strict, quarantine_path)
    days = lines.select("line_id", utc_day(F.col("landed_at")).alias("day"))
    landed = snapshot(parse_adjacency_lines(lines).join(days, "line_id").select("id", "neighbors", "day"),
                      f"{scratch_folder(spark, 'landed')}/adjacency")
    edges = landed.select(F.col("id").alias("a"), F.explode("neighbors").alias("b"), "day")
    vertices = landed.select("id", "day").unionByName(edges.select(F.col("b").alias("id"), "day"))
    return component_growth(spark, edges, vertices)


def component_sizes_lines(spark: SparkSession, lines: DataFrame, output_path: str, state_folder: str,
                          rounds: int | None = 5, strict: bool = True, quarantine_path: str | None = None,
                          mode: str = "errorifexists", stop_after_rounds: int | None = None) -> DataFrame | None:
    """Component sizes from adjacency lines; see ``component_sizes_file_job``."""
    _valid_lines(lines.withColumn("dataset", F.lit("adjacency")), strict, quarantine_path)
    adjacency = parse_adjacency_lines(lines)
    edges = graph.adjacency_to_edges(adjacency)
    seeds = graph.seed_labels(graph.declared_vertices(adjacency))
    labels = graph.spread_labels(spark, edges, seeds, max_rounds=rounds, state_folder=state_folder,
                                 stop_after_rounds=stop_after_rounds)
    if labels is None:
        return None
    sizes = graph.count_by_label(labels)
    write_vertex_values(sizes, "component", "size", output_path, sep="\t", mode=mode)
    return sizes


def component_sizes_file_job(spark: SparkSession, graph_path: str, output_path: str,
                             state_folder: str | None = None, rounds: int | None = 5, strict: bool = True,
                             quarantine_path: str | None = None, mode: str = "errorifexists",
                             stop_after_rounds: int | None = None) -> DataFrame | None:
    """Adjacency text to ``label<TAB>size`` lines ordered by label.

    Labels spread from each declared id along listed edges for ``rounds``
    rounds (None: to convergence); a vertex no seed reaches has no label.
    """
    return component_sizes_lines(
        spark, read_lines(spark, graph_path), output_path,
        state_folder or scratch_folder(spark, "component-rounds"), rounds, strict, quarantine_path, mode,
        stop_after_rounds,
    )


def shortest_paths_lines(spark: SparkSession, lines: DataFrame, output_path: str, state_folder: str,
                         max_hops: int | None = 4, source: int = 0, strict: bool = True,
                         quarantine_path: str | None = None, mode: str = "errorifexists",
                         stop_after_rounds: int | None = None) -> DataFrame | None:
    """Distances from edge lines; see ``shortest_paths_file_job``."""
    _valid_lines(lines.withColumn("dataset", F.lit("links")), strict, quarantine_path)
    links = parse_link_lines(lines)
    distances = graph.shortest_paths(spark, links, source=source, max_hops=max_hops,
                                     state_folder=state_folder, stop_after_rounds=stop_after_rounds)
    if distances is None:
        return None
    write_vertex_values(distances, "id", "distance", output_path, sep=" ", mode=mode, single_file=True)
    return distances


def shortest_paths_file_job(spark: SparkSession, edges_path: str, output_path: str,
                            state_folder: str | None = None, max_hops: int | None = 4, source: int = 0,
                            strict: bool = True, quarantine_path: str | None = None,
                            mode: str = "errorifexists", stop_after_rounds: int | None = None) -> DataFrame | None:
    """``src,weight,dst`` text to ``vertex distance`` lines in one file ordered by vertex.

    Distances are least total weights from ``source`` over walks of at most
    ``max_hops`` edges (None: to convergence, failing on a reachable negative
    cycle).
    """
    return shortest_paths_lines(
        spark, read_lines(spark, edges_path), output_path,
        state_folder or scratch_folder(spark, "distance-rounds"), max_hops, source, strict, quarantine_path,
        mode, stop_after_rounds,
    )


JOBS = {
    "multiply": multiply_matrix_files,
    "product_table": product_table_and_stats,
    "component_sizes": component_sizes_file_job,
    "shortest_paths": shortest_paths_file_job,
}


def run_job(spark: SparkSession, job: str, inputs: list[str], output: str | None = None, **options):
    """Run a whole job by name on caller-given paths.

    ``inputs``: M and N paths for ``multiply`` and ``product_table``, the graph
    path for ``component_sizes`` and ``shortest_paths``.  ``output``: the
    output folder (not used by ``product_table``, which stores tables).
    """
    if job not in JOBS:
        raise ValueError(f"unknown job {job!r}; choose one of {sorted(JOBS)}")
    if job == "product_table":
        return product_table_and_stats(spark, *inputs, **options)
    return JOBS[job](spark, *inputs, output, **options)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m tessera.plans.jobs", description=__doc__.split("\n")[0])
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("inputs", nargs="+", help="input paths")
    parser.add_argument("--output", help="output folder")
    parser.add_argument("--options", default="{}", help="job options as a JSON object")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"tessera-{args.job}").getOrCreate()
    result = run_job(spark, args.job, args.inputs, args.output, **json.loads(args.options))
    if isinstance(result, DataFrame) and args.job == "product_table":
        result.show()


if __name__ == "__main__":
    main()
