"""Named queries over a folder of Parquet tables.

Every function here takes a session and the folder holding the tables
(``m_cells``, ``n_cells``, ``adjacency``, ``links``, ``raw_lines``, each as
``<name>.parquet``) and returns a DataFrame.  They are the catalogue of
ready-made reports and jobs; each reads whole tables and leaves the work to
the operators.  Queries that write files put them in a new folder under the
session's checkpoint folder and return what they read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.dates import utc_day
from tessera.functions.text import line_is_valid
from tessera.operators import graph, matrix, network
from tessera.operators.factors import leading_factors
from tessera.operators.regression import fit_column_weights as column_weights
from tessera.operators.spanning_forest import minimum_spanning_forest as spanning_forest
from tessera.operators.strong_components import strongly_connected_components as strong_components
from tessera.plans import jobs
from tessera.plans.stored_product import StoredProduct
from tessera.session import scratch_folder
from tessera.sources import catalog, text_files


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def _m(spark, data_dir):
    return matrix.cells(table(spark, data_dir, "m_cells"))


def _n(spark, data_dir):
    return matrix.cells(table(spark, data_dir, "n_cells"))


def _adjacency(spark, data_dir):
    return table(spark, data_dir, "adjacency").select("id", "neighbors")


def _links(spark, data_dir):
    return table(spark, data_dir, "links").select("src", "weight", "dst")


def _raw(spark, data_dir, *datasets):
    raw = table(spark, data_dir, "raw_lines")
    return raw.where(F.col("dataset").isin(*datasets)) if datasets else raw


# ---------------------------------------------------------------- matrices


def matrix_multiply(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sparse product M x N, zero sums kept."""
    return matrix.matrix_multiply(_m(spark, data_dir), _n(spark, data_dir))


def matrix_product_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cell count and mean value of M x N."""
    return matrix.matrix_product_stats(_m(spark, data_dir), _n(spark, data_dir))


def matrix_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored rows and mean value of M."""
    return matrix.matrix_stats(_m(spark, data_dir))


def sum_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """M with repeated coordinates merged."""
    return matrix.sum_cells(_m(spark, data_dir))


def partial_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every matched pair of an M cell and an N cell with its product."""
    return matrix.partial_products(_m(spark, data_dir), _n(spark, data_dir))


def tagged_cell_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """M and N rows in one table, tagged 0 and 1."""
    return matrix.union_tagged(_m(spark, data_dir), _n(spark, data_dir))


def matrix_self_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """M x M."""
    m = _m(spark, data_dir)
    return matrix.matrix_multiply(m, m)


def duplicate_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coordinates of M stored more than once."""
    return matrix.duplicate_coordinates(_m(spark, data_dir))


def matrix_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shape and fill of M and N."""
    return matrix.matrix_profile({"m": _m(spark, data_dir), "n": _n(spark, data_dir)})


def product_join_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partial products per shared index of M x N."""
    return matrix.product_join_fanout(_m(spark, data_dir), _n(spark, data_dir))


def matrix_product_skew_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per row of M x N, its partial products before and after early summing, to size the final shuffle."""
    return matrix.product_skew(_m(spark, data_dir), _n(spark, data_dir))


def approx_product_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """1st, 50th and 99th percentiles of the product's cell values."""
    product = matrix.matrix_multiply(_m(spark, data_dir), _n(spark, data_dir))
    return matrix.approx_value_quantiles(product, {"p01": 0.01, "p50": 0.5, "p99": 0.99})


def row_cosine_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cosine of every two rows of M that share a column, to find rows that behave alike."""
    return matrix.row_cosine_similarity(_m(spark, data_dir))


def fit_column_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """One weight per column of M, so that M's rows best predict column 0 of N (ridge regression)."""
    target = _n(spark, data_dir).where("j = 0 AND v IS NOT NULL").groupBy("i").agg(F.sum("v").alias("y"))
    return column_weights(spark, _m(spark, data_dir), target)


def create_product_table(spark: SparkSession, data_dir: str, name: str = "matrix_product") -> DataFrame:
    """M x N stored as a catalog table from the operands registered as views, read back by name."""
    _m(spark, data_dir).createOrReplaceTempView("m_cells")
    _n(spark, data_dir).createOrReplaceTempView("n_cells")
    return catalog.create_product_table(spark, name, "m_cells", "n_cells", scratch_folder(spark, "tables"))


def export_product_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """M x N written as one ordered ``i,j,v`` file, read back."""
    folder = scratch_folder(spark, "product-text")
    product = matrix.matrix_multiply(_m(spark, data_dir), _n(spark, data_dir))
    text_files.write_matrix(product, folder, single_file=True)
    return text_files.read_matrix_text(spark, folder)


def write_matrix_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """M written as ``i,j,v`` text, read back."""
    folder = scratch_folder(spark, "matrix-text")
    text_files.write_matrix(_m(spark, data_dir), folder)
    return text_files.read_matrix_text(spark, folder)


def low_rank_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """M's ten leading singular values; the tables ``m_left_vectors`` and ``m_right_vectors`` hold their vectors."""
    values, left, right = leading_factors(spark, _m(spark, data_dir), count=10)
    folder = scratch_folder(spark, "tables")
    catalog.store_table(left, "m_left_vectors", f"{folder}/left")
    catalog.store_table(right, "m_right_vectors", f"{folder}/right")
    return values


def score_rows_by_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best scoring profile of each row of M; the table ``m_row_scores`` holds all scores."""
    profiles = table(spark, data_dir, "profiles").select("j", "profile", "weight")
    scores = matrix.score_rows(_m(spark, data_dir), profiles)
    return matrix.best_profile(catalog.store_table(scores, "m_row_scores", scratch_folder(spark, "tables")))


def refresh_product_with_new_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store M x N, merge the landed N lines into it, and report the changed cells."""
    m, folder = _m(spark, data_dir), scratch_folder(spark, "stored-product")
    StoredProduct(spark, folder).create(matrix.matrix_multiply(m, _n(spark, data_dir)))
    lines = _raw(spark, data_dir, "n").drop("dataset")
    return jobs.refresh_product(spark, folder, m, lines, strict=False, quarantine_path=f"{folder}/quarantine")


# ---------------------------------------------------------------- adjacency graph


def _edges(spark, data_dir):
    return graph.adjacency_to_edges(_adjacency(spark, data_dir))


def _declared_seeds(spark, data_dir):
    return graph.seed_labels(graph.declared_vertices(_adjacency(spark, data_dir)))


def _undirected_labels(spark, data_dir, **options):
    adjacency = _adjacency(spark, data_dir)
    return graph.connected_components(
        spark, graph.adjacency_to_edges(adjacency), vertices=adjacency.select("id"), **options
    )


def connected_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each vertex with the least id of its undirected component."""
    return _undirected_labels(spark, data_dir)


def component_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vertices per undirected component."""
    return graph.count_by_label(_undirected_labels(spark, data_dir))


def component_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of components, of vertices, and the largest component's size."""
    return graph.component_count(graph.count_by_label(_undirected_labels(spark, data_dir)))


def largest_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten biggest components."""
    return graph.largest_components(graph.count_by_label(_undirected_labels(spark, data_dir)), 10)


def component_labels_5_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least declared id reaching each vertex along listed edges within five rounds."""
    return graph.spread_labels(spark, _edges(spark, data_dir), _declared_seeds(spark, data_dir), max_rounds=5)


def component_sizes_5_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vertices per label after five rounds of directed spreading."""
    return graph.count_by_label(component_labels_5_rounds(spark, data_dir))


def component_labels_directed_converged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least declared id reaching each vertex along listed edges, no round limit."""
    return graph.spread_labels(spark, _edges(spark, data_dir), _declared_seeds(spark, data_dir))


def component_labels_5_rounds_undirected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least id within five undirected edges of each vertex."""
    return _undirected_labels(spark, data_dir, max_rounds=5)


def strongly_connected_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vertices that reach each other along listed edges, labelled by the smallest of their ids."""
    adjacency = _adjacency(spark, data_dir)
    return strong_components(spark, graph.adjacency_to_edges(adjacency), adjacency.select("id"))


def minimum_spanning_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cheapest links that keep connected what the weighted graph connects, direction ignored."""
    return spanning_forest(spark, _links(spark, data_dir))


def component_growth_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vertices, components and the largest component of all adjacency lines landed by the end of each day."""
    lines = _raw(spark, data_dir, "adjacency").drop("dataset")
    return jobs.component_growth_lines(spark, lines, strict=False, quarantine_path=scratch_folder(spark, "quarantine"))


def adjacency_to_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """One edge per listed neighbour."""
    return _edges(spark, data_dir)


def label_propagation_round(spark: SparkSession, data_dir: str) -> DataFrame:
    """One round of smallest-label spreading from the declared ids."""
    return graph.propagate_labels(_edges(spark, data_dir), _declared_seeds(spark, data_dir))


def adjacency_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Undeclared and repeatedly declared vertices."""
    return graph.adjacency_quality(_adjacency(spark, data_dir))


def write_component_sizes_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Component sizes written as ``label<TAB>size`` lines in ordered part files, read back."""
    folder = scratch_folder(spark, "component-sizes-text")
    sizes = graph.count_by_label(_undirected_labels(spark, data_dir))
    text_files.write_vertex_values(sizes, "component", "size", folder, sep="\t")
    return spark.read.text(folder).select(F.col("value").alias("line"))


def resumable_connected_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components run with stored rounds; stopped after three rounds, then resumed."""
    folder = scratch_folder(spark, "component-rounds")
    stopped = _undirected_labels(spark, data_dir, state_folder=folder, stop_after_rounds=3)
    if stopped is not None:
        return stopped
    return _undirected_labels(spark, data_dir, state_folder=folder)


# ---------------------------------------------------------------- weighted graph


def shortest_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Converged least-weight distances from vertex 0."""
    return graph.shortest_paths(spark, _links(spark, data_dir), source=0)


def shortest_paths_4_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-weight distances from vertex 0 over walks of at most four edges."""
    return graph.shortest_paths(spark, _links(spark, data_dir), source=0, max_hops=4)


def relax_edges_round(spark: SparkSession, data_dir: str) -> DataFrame:
    """One relaxation of every edge from vertex 0 at distance 0 and all others unreached."""
    links, source = _links(spark, data_dir), spark.range(1).select("id")
    start = graph.seed_distances(graph.all_vertices(links, source), source=0)
    return graph.reachable(graph.relax_edges(links, start))


def collect_in_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incoming ``(src, weight)`` lists per vertex."""
    return graph.collect_in_edges(_links(spark, data_dir))


def nested_relaxation_round(spark: SparkSession, data_dir: str) -> DataFrame:
    """One relaxation on incoming-edge lists from vertex 0 at distance 0."""
    start = spark.range(1).select(F.lit(0).cast("bigint").alias("id"), F.lit(0).cast("bigint").alias("distance"))
    return graph.nested_relaxation_round(_links(spark, data_dir), start)


def distance_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reached vertices and the sum, least and greatest converged distance."""
    d = shortest_paths(spark, data_dir)
    return d.agg(
        F.count(F.lit(1)).alias("n_reached"),
        F.sum("distance").cast("bigint").alias("distance_sum"),
        F.min("distance").alias("min_distance"),
        F.max("distance").alias("max_distance"),
    )


def hop_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fewest edges from vertex 0."""
    return graph.hop_distances(spark, _links(spark, data_dir), source=0)


def link_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weakly connected components of the weighted graph."""
    return graph.weakly_connected_components(spark, _links(spark, data_dir))


def vertex_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """In- and out-degree and outgoing weight per vertex."""
    return graph.vertex_degrees(_links(spark, data_dir))


def negative_cycle_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether a negative cycle is reachable from vertex 0, and how many vertices are."""
    return graph.negative_cycle_check(spark, _links(spark, data_dir), source=0)


def approx_distinct_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct vertices and distinct sources (HyperLogLog++, 1 % standard error)."""
    links = _links(spark, data_dir)
    # One pass: each row contributes its src and its dst to the vertex sketch.
    ends = links.select("src", F.explode(F.array("src", "dst")).alias("vertex"))
    # An estimate may exceed the number of values it was made from; the count of those bounds it.
    n_ends = F.count(F.lit(1))
    return ends.agg(
        F.least(F.approx_count_distinct("vertex", 0.01), n_ends).cast("bigint").alias("n_vertices"),
        F.least(F.approx_count_distinct("src", 0.01), n_ends / 2).cast("bigint").alias("n_sources"),
    )


def approx_distance_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles and 99th percentile of converged distances from vertex 0."""
    return matrix.approx_value_quantiles(
        shortest_paths(spark, data_dir), {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}, column="distance"
    )


def write_distances_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Converged distances written as ``vertex distance`` lines in one ordered file, read back numbered."""
    folder = scratch_folder(spark, "distances-text")
    text_files.write_vertex_values(shortest_paths(spark, data_dir), "id", "distance", folder, sep=" ", single_file=True)
    return text_files.read_numbered_lines(spark, folder)


def resumable_shortest_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Converged distances with stored rounds; stopped after three rounds, then resumed."""
    folder = scratch_folder(spark, "distance-rounds")
    links = _links(spark, data_dir)
    stopped = graph.shortest_paths(spark, links, state_folder=folder, stop_after_rounds=3)
    if stopped is not None:
        return stopped
    return graph.shortest_paths(spark, links, state_folder=folder)


def shortest_path_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cheapest route from vertex 0 to every reachable vertex, with its weight and number of edges."""
    return network.shortest_path_routes(spark, _links(spark, data_dir), source=0)


def triangle_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Triangles and clustering coefficient per vertex, to find tightly knit neighbourhoods."""
    return network.triangle_counts(_links(spark, data_dir))


def page_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vertices of the adjacency graph by importance."""
    adjacency = _adjacency(spark, data_dir)
    edges = graph.adjacency_to_edges(adjacency)
    return network.page_rank(spark, edges, graph.all_vertices(edges, adjacency))


def component_diameter_bound(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rounds of label spreading per component and the diameter bound they give, to choose a method for a graph."""
    adjacency = _adjacency(spark, data_dir)
    return network.component_reach(spark, graph.adjacency_to_edges(adjacency), adjacency.select("id"))


# ---------------------------------------------------------------- landed lines


def quarantine_malformed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed line its dataset's schema rejects."""
    return text_files.malformed_lines(_raw(spark, data_dir))


def parse_matrix_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid M and N lines as typed cells."""
    return text_files.parse_matrix_lines(_raw(spark, data_dir, "m", "n"))


def parse_adjacency_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid adjacency lines as vertex lists."""
    return text_files.parse_adjacency_lines(_raw(spark, data_dir, "adjacency"))


def parse_link_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid edge lines as typed edges."""
    return text_files.parse_link_lines(_raw(spark, data_dir, "links"))


def read_untyped_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every M and N line as string fields with tolerant typed readings."""
    return text_files.untyped_cells(_raw(spark, data_dir, "m", "n"))


def redelivered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files that landed more than once."""
    raw = _raw(spark, data_dir)
    per_file = raw.groupBy("file").agg(
        F.min("dataset").alias("dataset"),
        F.count_distinct("landed_at").alias("n_landings"),
        F.min("landed_at").alias("first_landed_at"),
        F.max("landed_at").alias("last_landed_at"),
        F.count(F.lit(1)).alias("n_lines"),
    )
    return per_file.where(F.col("n_landings") >= 2)


def landing_line_counts_batch(raw: DataFrame) -> DataFrame:
    """Lines, distinct files and malformed lines per dataset and UTC landing day."""
    flagged = raw.select(
        "dataset", "file", utc_day(F.col("landed_at")).alias("day"),
        (~line_is_valid(F.col("dataset"), F.col("line"))).alias("bad"),
    )
    return flagged.groupBy("dataset", "day").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_distinct("file").alias("n_files"),
        F.count_if("bad").alias("n_malformed"),
    )


def load_matrix_tables(spark: SparkSession, data_dir: str, m_table: str = "m", n_table: str = "n") -> DataFrame:
    """Valid M and N lines loaded into typed text tables, read back; bad lines quarantined."""
    lines = _raw(spark, data_dir, "m", "n")
    folder = scratch_folder(spark, "tables")
    m, n = jobs.matrix_operands(lines.where(F.col("dataset") == "m").drop("dataset"),
                                lines.where(F.col("dataset") == "n").drop("dataset"),
                                strict=False, quarantine_path=scratch_folder(spark, "quarantine"))
    for name, cells in ((m_table, m), (n_table, n)):
        catalog.create_matrix_table(spark, name, f"{folder}/{name}")
        catalog.load_matrix_table(spark, name, cells)
    return spark.table(m_table).select(F.lit("m").alias("matrix"), "*").unionByName(
        spark.table(n_table).select(F.lit("n").alias("matrix"), "*")
    )


def multiply_matrix_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The file multiply job on the landed M and N lines, lenient: bad lines quarantined."""
    output = scratch_folder(spark, "product-file")
    raw = _raw(spark, data_dir, "m", "n")
    jobs.multiply_lines(
        raw.where(F.col("dataset") == "m").drop("dataset"), raw.where(F.col("dataset") == "n").drop("dataset"),
        output, strict=False, quarantine_path=scratch_folder(spark, "quarantine"),
    )
    return text_files.read_matrix_text(spark, output)


def multiply_matrix_files_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strict file multiply job: fails on the first malformed line, writing nothing."""
    output = scratch_folder(spark, "product-file")
    raw = _raw(spark, data_dir, "m", "n")
    jobs.multiply_lines(
        raw.where(F.col("dataset") == "m").drop("dataset"), raw.where(F.col("dataset") == "n").drop("dataset"),
        output, strict=True,
    )
    return text_files.read_matrix_text(spark, output)


def product_table_and_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """The table flow on the landed M and N lines; the product's count and mean."""
    raw = _raw(spark, data_dir, "m", "n")
    m_lines = raw.where(F.col("dataset") == "m").drop("dataset")
    n_lines = raw.where(F.col("dataset") == "n").drop("dataset")
    folder = scratch_folder(spark, "tables")
    return jobs.product_table_from_lines(
        spark, m_lines, n_lines, "landed_m", "landed_n", "landed_mn", strict=False,
        quarantine_path=scratch_folder(spark, "quarantine"), table_folder=folder)


def component_sizes_file_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five-round component job on the landed adjacency lines, stopped once and resumed."""
    lines = _raw(spark, data_dir, "adjacency").drop("dataset")
    state, output = scratch_folder(spark, "component-rounds"), scratch_folder(spark, "component-sizes")
    quarantine = scratch_folder(spark, "quarantine")
    stopped = jobs.component_sizes_lines(spark, lines, output, state, rounds=5, strict=False, quarantine_path=quarantine,
                                         stop_after_rounds=2) is None
    if stopped:
        jobs.component_sizes_lines(spark, lines, output, state, rounds=5, strict=False)
    return text_files.read_vertex_values(spark, output, "\t", "component", "size")


def shortest_paths_file_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four-hop distance job on the landed edge lines, stopped once and resumed."""
    lines = _raw(spark, data_dir, "links").drop("dataset")
    state, output = scratch_folder(spark, "distance-rounds"), scratch_folder(spark, "distances")
    quarantine = scratch_folder(spark, "quarantine")
    stopped = jobs.shortest_paths_lines(spark, lines, output, state, max_hops=4, strict=False, quarantine_path=quarantine,
                                        stop_after_rounds=2) is None
    if stopped:
        jobs.shortest_paths_lines(spark, lines, output, state, max_hops=4, strict=False)
    return text_files.read_vertex_values(spark, output, " ", "id", "distance")
