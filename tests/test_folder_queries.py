"""Folder queries against their DuckDB statements, on the smallest and the odd tables."""

import datetime as dt
import math

import duckdb
import pytest

from tessera.plans import folder_queries as q
from tessera.plans import folder_queries_sql as sql

TABLES = ("m_cells", "n_cells", "adjacency", "links", "raw_lines", "profiles")

CASES = [
    (q.matrix_multiply, sql.SPARSE_PRODUCT_SQL),
    (q.matrix_product_stats, sql.PRODUCT_STATS_SQL),
    (q.sum_cells, sql.MERGED_CELLS_SQL),
    (q.partial_products, sql.PARTIAL_PRODUCTS_SQL),
    (q.matrix_self_product, sql.SELF_PRODUCT_SQL),
    (q.duplicate_coordinates, sql.DUPLICATE_COORDINATES_SQL),
    (q.matrix_profile, sql.MATRIX_PROFILE_SQL),
    (q.product_join_fanout, sql.JOIN_FANOUT_SQL),
    (q.matrix_product_skew_report, sql.PRODUCT_SKEW_SQL),
    (q.connected_components, sql.UNDIRECTED_COMPONENTS_SQL),
    (q.component_labels_5_rounds, sql.DIRECTED_LABELS_5_ROUNDS_SQL),
    (q.component_labels_directed_converged, sql.DIRECTED_LABELS_CONVERGED_SQL),
    (q.component_labels_5_rounds_undirected, sql.UNDIRECTED_LABELS_5_ROUNDS_SQL),
    (q.label_propagation_round, sql.LABEL_ROUND_SQL),
    (q.adjacency_quality, sql.ADJACENCY_QUALITY_SQL),
    (q.shortest_paths, sql.SHORTEST_PATHS_SQL),
    (q.shortest_paths_4_hops, sql.SHORTEST_PATHS_4_HOPS_SQL),
    (q.collect_in_edges, sql.IN_EDGE_LISTS_SQL),
    (q.hop_distances, sql.HOP_DISTANCES_SQL),
    (q.link_components, sql.LINK_COMPONENTS_SQL),
    (q.vertex_degrees, sql.VERTEX_DEGREES_SQL),
    (q.negative_cycle_check, sql.NEGATIVE_CYCLE_SQL),
    (q.shortest_path_routes, sql.ROUTES_SQL),
    (q.triangle_counts, sql.TRIANGLES_SQL),
    (q.row_cosine_similarity, sql.ROW_COSINES_SQL),
    (q.score_rows_by_profile, sql.ROW_PROFILES_SQL),
    (q.refresh_product_with_new_lines, sql.REFRESHED_CELLS_SQL),
    (q.strongly_connected_components, sql.STRONG_COMPONENTS_SQL),
    (q.relax_edges_round, sql.RELAX_ROUND_SQL),
    (q.nested_relaxation_round, sql.NESTED_RELAX_ROUND_SQL),
    (q.quarantine_malformed_lines, sql.MALFORMED_LINES_SQL),
    (q.parse_adjacency_lines, sql.PARSED_ADJACENCY_SQL),
    (q.read_untyped_cells, sql.UNTYPED_CELLS_SQL),
    (q.redelivered_files, sql.REDELIVERED_FILES_SQL),
    (q.write_distances_text, sql.DISTANCE_LINES_SQL),
    (q.component_sizes_file_job, sql.LANDED_COMPONENT_SIZES_5_ROUNDS_SQL),
]


def norm(value):
    if isinstance(value, float):
        return None if math.isnan(value) else float(f"{value:.9g}")
    if isinstance(value, dict):
        return tuple(norm(v) for v in value.values())
    if hasattr(value, "asDict"):
        return tuple(norm(v) for v in value.asDict().values())
    if isinstance(value, list | tuple):
        return tuple(norm(v) for v in value)
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return value


def close(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-6, abs_tol=1e-6)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y) for x, y in zip(a, b))
    return a == b


def rows(found):
    return sorted((tuple(norm(v) for v in r) for r in found), key=repr)


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,statement", CASES, ids=[c[0].__name__ for c in CASES])
def test_query_matches_sql(spark, data_root, tables, query, statement):
    folder = f"{data_root}/{tables}"
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    want = rows(con.execute(statement).fetchall())
    got = rows(query(spark, folder).collect())
    assert len(got) == len(want)
    mismatched = [(g, w) for g, w in zip(got, want) if not close(g, w)]
    assert not mismatched


def _rank_ok(values, estimate, q, slack=0.01):
    ordered = sorted(values)
    n = len(ordered)
    target = math.ceil(q * n)
    ranks = [k + 1 for k, v in enumerate(ordered) if math.isclose(v, estimate, rel_tol=1e-9, abs_tol=1e-9)]
    return any(abs(r - target) <= slack * n for r in ranks)


def test_approximate_queries_within_their_bounds(spark, data_root):
    folder = f"{data_root}/sf0.01"
    product = [r.v for r in q.matrix_multiply(spark, folder).collect() if r.v is not None]
    row = q.approx_product_value_quantiles(spark, folder).first()
    assert all(_rank_ok(product, getattr(row, name), p) for name, p in (("p01", 0.01), ("p50", 0.5), ("p99", 0.99)))
    distances = [r.distance for r in q.shortest_paths(spark, folder).collect()]
    row = q.approx_distance_quantiles(spark, folder).first()
    assert all(_rank_ok(distances, getattr(row, name), p)
               for name, p in (("p25", 0.25), ("p50", 0.5), ("p75", 0.75), ("p99", 0.99)))
    links = q.table(spark, folder, "links").collect()
    exact_vertices = len({r.src for r in links} | {r.dst for r in links})
    exact_sources = len({r.src for r in links})
    row = q.approx_distinct_vertices(spark, folder).first()
    assert abs(row.n_vertices - exact_vertices) <= 0.05 * exact_vertices
    assert abs(row.n_sources - exact_sources) <= 0.05 * exact_sources
