"""DuckDB SQL stating what the folder queries return, for checking them.

Each constant is one query over the tables registered as views under their
own names (``m_cells``, ``n_cells``, ``adjacency``, ``links``,
``raw_lines``).  Graph results use recursive CTEs with ``USING KEY``, which
keep one row per vertex and feed back only the rows that changed: the same
frontier iteration the Spark jobs run, written independently.
"""

from __future__ import annotations

# ---------------------------------------------------------------- shared fragments

_PRODUCT = """
SELECT m.i AS i, n.j AS j, SUM(m.v * n.v) AS v
FROM m_cells AS m JOIN n_cells AS n ON m.j = n.i
GROUP BY m.i, n.j
"""

# Line checks: one trailing CR dropped; integers are an optional sign and
# ASCII digits within 64 bits; decimals are finite with optional fraction
# and exponent; fields are split on single commas.
_LINE_FIELDS = """
SELECT line_id, dataset, file, line, landed_at,
       string_split(regexp_replace(line, '\\r$', ''), ',') AS parts
FROM raw_lines
"""

_INT_OK = "(regexp_full_match({t}, '[+-]?[0-9]+') AND TRY_CAST({t} AS BIGINT) IS NOT NULL)"
_DEC_OK = (
    "(regexp_full_match({t}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
    "AND isfinite(TRY_CAST({t} AS DOUBLE)))"
)


def _int_ok(t: str) -> str:
    return _INT_OK.format(t=t)


def _dec_ok(t: str) -> str:
    return _DEC_OK.format(t=t)


_CELL_OK = f"(len(parts) = 3 AND {_int_ok('parts[1]')} AND {_int_ok('parts[2]')} AND {_dec_ok('parts[3]')})"
_LINK_OK = f"(len(parts) = 3 AND {_int_ok('parts[1]')} AND {_int_ok('parts[2]')} AND {_int_ok('parts[3]')})"
_ADJ_OK = f"list_bool_and(list_transform(parts, lambda t: {_int_ok('t')}))"
_LINE_OK = (
    f"CASE WHEN dataset IN ('m', 'n') THEN {_CELL_OK} WHEN dataset = 'links' THEN {_LINK_OK} "
    f"WHEN dataset = 'adjacency' THEN {_ADJ_OK} ELSE false END"
)

_PARSED_CELLS = f"""
SELECT line_id, dataset, CAST(parts[1] AS BIGINT) AS i, CAST(parts[2] AS BIGINT) AS j,
       CAST(parts[3] AS DOUBLE) AS v
FROM ({_LINE_FIELDS}) WHERE dataset IN ('m', 'n') AND {_CELL_OK}
"""

_PARSED_LINKS = f"""
SELECT line_id, CAST(parts[1] AS BIGINT) AS src, CAST(parts[2] AS BIGINT) AS weight,
       CAST(parts[3] AS BIGINT) AS dst
FROM ({_LINE_FIELDS}) WHERE dataset = 'links' AND {_LINK_OK}
"""

_PARSED_ADJACENCY = f"""
SELECT line_id, CAST(parts[1] AS BIGINT) AS id,
       CAST(list_transform(parts[2:], lambda t: CAST(t AS BIGINT)) AS BIGINT[]) AS neighbors
FROM ({_LINE_FIELDS}) WHERE dataset = 'adjacency' AND {_ADJ_OK}
"""


def _edges_of(adjacency: str) -> str:
    return f"""
SELECT src, dst FROM (SELECT id AS src, unnest(neighbors) AS dst FROM ({adjacency}))
WHERE dst IS NOT NULL
"""


def _undirected_labels(adjacency: str) -> str:
    edges = _edges_of(adjacency)
    return f"""
WITH RECURSIVE e AS ({edges}),
ed AS (SELECT src, dst FROM e UNION SELECT dst, src FROM e),
v AS (SELECT id FROM ({adjacency}) UNION SELECT src FROM ed),
r(id, component) USING KEY (id) AS (
  SELECT id, id FROM v
  UNION
  SELECT ed.dst, min(r.component)
  FROM r JOIN ed ON ed.src = r.id LEFT JOIN recurring.r AS cur ON cur.id = ed.dst
  GROUP BY ed.dst
  HAVING min(r.component) < min(cur.component)
)
SELECT id, component FROM r
"""


def _directed_labels(adjacency: str, rounds: int | None) -> str:
    edges = _edges_of(adjacency)
    limit = f"WHERE r.round < {rounds}" if rounds is not None else ""
    return f"""
WITH RECURSIVE ed AS (SELECT DISTINCT src, dst FROM ({edges})),
r(id, component, round) USING KEY (id) AS (
  SELECT DISTINCT id, id, 0 FROM ({adjacency})
  UNION
  SELECT ed.dst, min(r.component), max(r.round) + 1
  FROM r JOIN ed ON ed.src = r.id LEFT JOIN recurring.r AS cur ON cur.id = ed.dst
  {limit}
  GROUP BY ed.dst
  HAVING min(r.component) < coalesce(min(cur.component), 9223372036854775807)
)
SELECT id, component FROM r
"""


def _bounded_undirected_labels(adjacency: str, rounds: int) -> str:
    edges = _edges_of(adjacency)
    return f"""
WITH RECURSIVE e AS ({edges}),
ed AS (SELECT src, dst FROM e UNION SELECT dst, src FROM e),
v AS (SELECT id FROM ({adjacency}) UNION SELECT src FROM ed),
r(id, component, round) USING KEY (id) AS (
  SELECT id, id, 0 FROM v
  UNION
  SELECT ed.dst, min(r.component), max(r.round) + 1
  FROM r JOIN ed ON ed.src = r.id LEFT JOIN recurring.r AS cur ON cur.id = ed.dst
  WHERE r.round < {rounds}
  GROUP BY ed.dst
  HAVING min(r.component) < min(cur.component)
)
SELECT id, component FROM r
"""


def _distances(links: str, hops: int | None, step: str = "e.weight", usable: str = "e.weight IS NOT NULL") -> str:
    limit = f"AND d.round < {hops}" if hops is not None else ""
    return f"""
WITH RECURSIVE d(id, distance, round) USING KEY (id) AS (
  SELECT CAST(0 AS BIGINT), CAST(0 AS BIGINT), 0
  UNION
  SELECT e.dst, min(d.distance + {step}), max(d.round) + 1
  FROM d JOIN ({links}) AS e ON e.src = d.id LEFT JOIN recurring.d AS cur ON cur.id = e.dst
  WHERE {usable} {limit}
  GROUP BY e.dst
  HAVING min(d.distance + {step}) < coalesce(min(cur.distance), 9223372036854775807)
)
SELECT id, distance FROM d
"""


def _sizes(labels: str) -> str:
    return f"SELECT component, count(*) AS size FROM ({labels}) GROUP BY component"


# ---------------------------------------------------------------- matrices

SPARSE_PRODUCT_SQL = _PRODUCT

PRODUCT_STATS_SQL = f"SELECT count(*) AS n_cells, avg(v) AS avg_value FROM ({_PRODUCT})"

MATRIX_STATS_SQL = "SELECT count(*) AS n_cells, avg(v) AS avg_value FROM m_cells"

MERGED_CELLS_SQL = "SELECT i, j, sum(v) AS v FROM m_cells GROUP BY i, j"

PARTIAL_PRODUCTS_SQL = """
SELECT m.i AS i, m.j AS k, n.j AS j, m.v * n.v AS v
FROM m_cells AS m JOIN n_cells AS n ON m.j = n.i
"""

TAGGED_UNION_SQL = """
SELECT CAST(0 AS SMALLINT) AS tag, i, j, v FROM m_cells
UNION ALL
SELECT CAST(1 AS SMALLINT) AS tag, i, j, v FROM n_cells
"""

SELF_PRODUCT_SQL = """
SELECT a.i AS i, b.j AS j, SUM(a.v * b.v) AS v
FROM m_cells AS a JOIN m_cells AS b ON a.j = b.i
GROUP BY a.i, b.j
"""

DUPLICATE_COORDINATES_SQL = """
SELECT i, j, count(*) AS n_rows, count(DISTINCT v) AS n_values, sum(v) AS v_sum
FROM m_cells GROUP BY i, j HAVING count(*) >= 2
"""


def _profile(table: str, name: str) -> str:
    return f"""
SELECT '{name}' AS matrix, count(*) AS n_rows, count(DISTINCT (i, j)) AS n_coords,
       count(DISTINCT i) AS n_i, count(DISTINCT j) AS n_j, min(i) AS min_i, max(i) AS max_i,
       min(j) AS min_j, max(j) AS max_j, count(*) FILTER (WHERE v IS NULL) AS n_null_v,
       count(*) FILTER (WHERE v = 0) AS n_zero_v
FROM {table}
"""


MATRIX_PROFILE_SQL = _profile("m_cells", "m") + " UNION ALL " + _profile("n_cells", "n")

JOIN_FANOUT_SQL = """
SELECT a.k, a.m_rows, b.n_rows, a.m_rows * b.n_rows AS products
FROM (SELECT j AS k, count(*) AS m_rows FROM m_cells GROUP BY j) AS a
JOIN (SELECT i AS k, count(*) AS n_rows FROM n_cells GROUP BY i) AS b ON a.k = b.k
"""

MATRIX_ROWS_SQL = "SELECT i, j, v FROM m_cells"

# ---------------------------------------------------------------- adjacency graph

UNDIRECTED_COMPONENTS_SQL = _undirected_labels("SELECT * FROM adjacency")

COMPONENT_SIZES_SQL = _sizes(UNDIRECTED_COMPONENTS_SQL)

COMPONENT_COUNT_SQL = f"""
SELECT count(*) AS n_components, sum(size) AS n_vertices, max(size) AS largest
FROM ({COMPONENT_SIZES_SQL})
"""

LARGEST_COMPONENTS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY size DESC, component) AS INTEGER) AS rank, component, size
FROM ({COMPONENT_SIZES_SQL}) ORDER BY size DESC, component LIMIT 10
"""

DIRECTED_LABELS_5_ROUNDS_SQL = _directed_labels("SELECT * FROM adjacency", 5)

COMPONENT_SIZES_5_ROUNDS_SQL = _sizes(DIRECTED_LABELS_5_ROUNDS_SQL)

DIRECTED_LABELS_CONVERGED_SQL = _directed_labels("SELECT * FROM adjacency", None)

UNDIRECTED_LABELS_5_ROUNDS_SQL = _bounded_undirected_labels("SELECT * FROM adjacency", 5)

ADJACENCY_EDGES_SQL = _edges_of("SELECT * FROM adjacency")

LABEL_ROUND_SQL = f"""
WITH s AS (SELECT DISTINCT id FROM adjacency), e AS ({ADJACENCY_EDGES_SQL})
SELECT id, min(component) AS component FROM (
  SELECT id, id AS component FROM s
  UNION ALL
  SELECT e.dst AS id, e.src AS component FROM e JOIN s ON e.src = s.id
) GROUP BY id
"""

ADJACENCY_QUALITY_SQL = f"""
WITH d AS (SELECT id, count(*) AS n_declared FROM adjacency GROUP BY id),
l AS (SELECT dst AS id, count(*) AS n_listed FROM ({ADJACENCY_EDGES_SQL}) GROUP BY dst),
b AS (SELECT coalesce(d.id, l.id) AS id, coalesce(n_declared, 0) AS n_declared, coalesce(n_listed, 0) AS n_listed
      FROM d FULL OUTER JOIN l ON d.id = l.id)
SELECT id, CASE WHEN n_declared = 0 THEN 'undeclared' ELSE 'repeated' END AS kind, n_declared, n_listed
FROM b WHERE n_declared = 0 OR n_declared >= 2
"""

COMPONENT_SIZE_LINES_SQL = f"SELECT CAST(component AS VARCHAR) || chr(9) || CAST(size AS VARCHAR) AS line FROM ({COMPONENT_SIZES_SQL})"

# ---------------------------------------------------------------- weighted graph

SHORTEST_PATHS_SQL = _distances("SELECT * FROM links", None)

SHORTEST_PATHS_4_HOPS_SQL = _distances("SELECT * FROM links", 4)

RELAX_ROUND_SQL = _distances("SELECT * FROM links", 1)

IN_EDGE_LISTS_SQL = """
SELECT dst AS id, array_agg({'src': src, 'weight': weight} ORDER BY src, weight NULLS FIRST) AS in_edges
FROM links GROUP BY dst
"""

NESTED_RELAX_ROUND_SQL = f"""
SELECT l.id, r.distance, l.in_edges
FROM ({IN_EDGE_LISTS_SQL}) AS l LEFT JOIN ({RELAX_ROUND_SQL}) AS r ON l.id = r.id
"""

DISTANCE_SUMMARY_SQL = f"""
SELECT count(*) AS n_reached, sum(distance) AS distance_sum, min(distance) AS min_distance,
       max(distance) AS max_distance
FROM ({SHORTEST_PATHS_SQL})
"""

HOP_DISTANCES_SQL = f"""
SELECT id, CAST(distance AS INTEGER) AS hops FROM ({_distances("SELECT * FROM links", None, step="1", usable="true")})
"""

LINK_COMPONENTS_SQL = f"""
WITH RECURSIVE ed AS (SELECT src, dst FROM links UNION SELECT dst, src FROM links),
r(id, component) USING KEY (id) AS (
  SELECT DISTINCT src, src FROM ed
  UNION
  SELECT ed.dst, min(r.component)
  FROM r JOIN ed ON ed.src = r.id LEFT JOIN recurring.r AS cur ON cur.id = ed.dst
  GROUP BY ed.dst
  HAVING min(r.component) < min(cur.component)
)
SELECT id, component FROM r
"""

_TIGHT_LINKS = f"""
SELECT l.src, l.weight, l.dst FROM links AS l
JOIN ({SHORTEST_PATHS_SQL}) AS a ON a.id = l.src JOIN ({SHORTEST_PATHS_SQL}) AS b ON b.id = l.dst
WHERE a.distance + l.weight = b.distance
"""

_TIGHT_HOPS = _distances(_TIGHT_LINKS, None, step="1", usable="true")

ROUTES_SQL = f"""
SELECT d.id, d.distance, h.distance AS n_edges, min(g.src) AS parent
FROM ({SHORTEST_PATHS_SQL}) AS d JOIN ({_TIGHT_HOPS}) AS h ON h.id = d.id
LEFT JOIN (SELECT t.dst, t.src, s.distance + 1 AS n
           FROM ({_TIGHT_LINKS}) AS t JOIN ({_TIGHT_HOPS}) AS s ON s.id = t.src) AS g
  ON g.dst = d.id AND g.n = h.distance
GROUP BY d.id, d.distance, h.distance
"""

TRIANGLES_SQL = """
WITH v AS (SELECT src AS id FROM links UNION SELECT dst FROM links),
e AS (SELECT src AS a, dst AS b FROM links WHERE src <> dst UNION SELECT dst, src FROM links WHERE src <> dst),
d AS (SELECT a AS id, count(*) AS degree FROM e GROUP BY a),
t AS (SELECT x.a AS id, count(*) AS triangles FROM e AS x JOIN e AS y ON x.a = y.a AND x.b < y.b
      JOIN e AS z ON z.a = x.b AND z.b = y.b GROUP BY x.a)
SELECT v.id, coalesce(degree, 0) AS degree, coalesce(triangles, 0) AS triangles,
       CASE WHEN degree >= 2 THEN coalesce(triangles, 0) / (degree * (degree - 1) / 2) END AS clustering
FROM v LEFT JOIN d ON d.id = v.id LEFT JOIN t ON t.id = v.id
"""

ROW_COSINES_SQL = """
WITH c AS (SELECT i, j, sum(v) AS v FROM m_cells WHERE v IS NOT NULL GROUP BY i, j),
l AS (SELECT i, sqrt(sum(v * v)) AS length FROM c GROUP BY i HAVING sqrt(sum(v * v)) >= 1e-9)
SELECT a.i AS i1, b.i AS i2, count(*) AS n_shared, sum(a.v * b.v) / (min(p.length) * min(q.length)) AS cosine
FROM c AS a JOIN c AS b ON a.j = b.j AND a.i < b.i JOIN l AS p ON p.i = a.i JOIN l AS q ON q.i = b.i
GROUP BY a.i, b.i
"""

VERTEX_DEGREES_SQL = """
WITH o AS (SELECT src AS id, count(*) AS out_degree, sum(weight) AS out_weight FROM links GROUP BY src),
i AS (SELECT dst AS id, count(*) AS in_degree FROM links GROUP BY dst)
SELECT coalesce(o.id, i.id) AS id, coalesce(out_degree, 0) AS out_degree, coalesce(in_degree, 0) AS in_degree,
       out_weight
FROM o FULL OUTER JOIN i ON o.id = i.id
"""

# Distances still improving in round R, where R counts the vertices reachable
# from 0, prove a negative cycle; without one every change happens earlier.
NEGATIVE_CYCLE_SQL = """
WITH RECURSIVE reach(id) AS (
  SELECT CAST(0 AS BIGINT)
  UNION
  SELECT l.dst FROM reach JOIN links AS l ON l.src = reach.id WHERE l.weight IS NOT NULL
),
d(id, distance, round) USING KEY (id) AS (
  SELECT CAST(0 AS BIGINT), CAST(0 AS BIGINT), 0
  UNION
  SELECT e.dst, min(d.distance + e.weight), max(d.round) + 1
  FROM d JOIN links AS e ON e.src = d.id LEFT JOIN recurring.d AS cur ON cur.id = e.dst
  WHERE e.weight IS NOT NULL AND d.round < (SELECT count(*) FROM reach)
  GROUP BY e.dst
  HAVING min(d.distance + e.weight) < coalesce(min(cur.distance), 9223372036854775807)
)
SELECT (SELECT max(round) FROM d) >= (SELECT count(*) FROM reach) AS reachable_negative_cycle,
       (SELECT count(*) FROM reach) AS n_reached
"""

DISTANCE_LINES_SQL = f"""
SELECT row_number() OVER (ORDER BY id) AS line_no, CAST(id AS VARCHAR) || ' ' || CAST(distance AS VARCHAR) AS line
FROM ({SHORTEST_PATHS_SQL})
"""

# ---------------------------------------------------------------- landed lines

MALFORMED_LINES_SQL = f"SELECT line_id, dataset, file, line FROM ({_LINE_FIELDS}) WHERE NOT ({_LINE_OK})"

PARSED_CELLS_SQL = _PARSED_CELLS

PARSED_LINKS_SQL = _PARSED_LINKS

PARSED_ADJACENCY_SQL = _PARSED_ADJACENCY

UNTYPED_CELLS_SQL = f"""
SELECT line_id, parts[1] AS x, parts[2] AS y, parts[3] AS z,
       CASE WHEN {_int_ok('parts[1]')} THEN CAST(parts[1] AS BIGINT) END AS i,
       CASE WHEN {_int_ok('parts[2]')} THEN CAST(parts[2] AS BIGINT) END AS j,
       CASE WHEN {_dec_ok('parts[3]')} THEN CAST(parts[3] AS DOUBLE) END AS v
FROM ({_LINE_FIELDS}) WHERE dataset IN ('m', 'n')
"""

REDELIVERED_FILES_SQL = """
SELECT file, min(dataset) AS dataset, count(DISTINCT landed_at) AS n_landings, min(landed_at) AS first_landed_at,
       max(landed_at) AS last_landed_at, count(*) AS n_lines
FROM raw_lines GROUP BY file HAVING count(DISTINCT landed_at) >= 2
"""

LOADED_TABLES_SQL = f"SELECT dataset AS matrix, i, j, v FROM ({_PARSED_CELLS})"

_LANDED_PRODUCT = f"""
SELECT m.i AS i, n.j AS j, SUM(m.v * n.v) AS v
FROM ({_PARSED_CELLS}) AS m JOIN ({_PARSED_CELLS}) AS n ON m.j = n.i
WHERE m.dataset = 'm' AND n.dataset = 'n'
GROUP BY m.i, n.j
"""

LANDED_PRODUCT_SQL = _LANDED_PRODUCT

LANDED_PRODUCT_STATS_SQL = f"SELECT count(*) AS n_cells, avg(v) AS avg_value FROM ({_LANDED_PRODUCT})"

LANDED_COMPONENT_SIZES_5_ROUNDS_SQL = _sizes(_directed_labels(_PARSED_ADJACENCY, 5))

LANDED_COMPONENT_SIZES_SQL = _sizes(_undirected_labels(_PARSED_ADJACENCY))

LANDED_SHORTEST_PATHS_4_HOPS_SQL = _distances(_PARSED_LINKS, 4)

LANDED_SHORTEST_PATHS_SQL = _distances(_PARSED_LINKS, None)

LANDING_LINE_COUNTS_SQL = f"""
SELECT dataset, CAST(timezone('UTC', landed_at) AS DATE) AS day, count(*) AS n_lines,
       count(DISTINCT file) AS n_files, count(*) FILTER (WHERE NOT ({_LINE_OK})) AS n_malformed
FROM ({_LINE_FIELDS}) GROUP BY ALL
"""

PRODUCT_SKEW_SQL = """
SELECT m.i, count(*) AS products, count(DISTINCT (m.j, n.j)) AS summed_per_index,
       count(DISTINCT n.j) AS summed_per_cell
FROM m_cells m JOIN n_cells n ON m.j = n.i
GROUP BY m.i
"""

ROW_PROFILES_SQL = """
WITH scores AS (
    SELECT m.i, p.profile, SUM(m.v * p.weight) AS score
    FROM m_cells m JOIN profiles p ON m.j = p.j
    WHERE m.v IS NOT NULL AND p.weight IS NOT NULL
    GROUP BY m.i, p.profile
)
SELECT i, profile, score FROM scores
QUALIFY row_number() OVER (PARTITION BY i ORDER BY score DESC, profile) = 1
"""

REFRESHED_CELLS_SQL = f"""
WITH added AS (
    SELECT m.i, l.j, SUM(m.v * l.v) AS v
    FROM m_cells m JOIN ({_PARSED_CELLS}) AS l ON m.j = l.i WHERE l.dataset = 'n' GROUP BY m.i, l.j
)
SELECT a.i, a.j, p.i IS NOT NULL AS existed, p.v AS old_v, coalesce(p.v + a.v, p.v, a.v) AS new_v
FROM added a LEFT JOIN ({SPARSE_PRODUCT_SQL}) AS p ON p.i = a.i AND p.j = a.j
"""

# Reaching is worked out for every pair, so this suits small graphs only.
STRONG_COMPONENTS_SQL = """
WITH RECURSIVE edges AS (
    SELECT DISTINCT id AS src, dst FROM (SELECT id, unnest(neighbors) AS dst FROM adjacency) WHERE dst IS NOT NULL
), vertices AS (SELECT src AS id FROM edges UNION SELECT dst FROM edges UNION SELECT id FROM adjacency),
reach(id, other) AS (
    SELECT id, id FROM vertices UNION SELECT r.id, e.dst FROM reach r JOIN edges e ON r.other = e.src
)
SELECT r.id, min(r.other) AS component
FROM reach r JOIN reach back ON back.id = r.other AND back.other = r.id
GROUP BY r.id
"""
