"""Sparse matrix operators over ``(i, j, v)`` cell tables.

A matrix is a bag of cells: no key, no declared shape.  Repeated coordinates
add up, cells whose products cancel to zero are kept, and a NULL value is a
cell with no value (it takes part in a product's existence but not its sum).

The product ``C = M x N`` is a join of M's column index to N's row index
followed by a sum per output coordinate.  Catalyst plans it as one shuffle
per operand on the shared index, a partial (map-side) sum of the products and
one shuffle of the partial sums.  Adaptive execution splits join partitions
that a hot shared index makes too large; ``salted_buckets`` spreads known hot
indices explicitly when that is not enough.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

CELL_COLUMNS = ("i", "j", "v")

# Rows of an operand that may be replicated to every executor.  The count is
# measured before the broadcast is planned, so the bound is proven, not estimated.
DEFAULT_BROADCAST_ROWS = 2_000_000

# Products that one join task makes at most on average, pieces its share is cut into, and the
# fewest products worth a piece of their own.
PRODUCTS_PER_TASK = 20_000_000
PIECES_PER_TASK = 16
MIN_PIECE = 1_000


def cells(df: DataFrame) -> DataFrame:
    """Cells with the canonical types ``i BIGINT, j BIGINT, v DOUBLE``."""
    return df.select(
        F.col("i").cast("bigint").alias("i"),
        F.col("j").cast("bigint").alias("j"),
        F.col("v").cast("double").alias("v"),
    )


def key_by_axis(m: DataFrame, axis: str) -> DataFrame:
    """Expose the shared index of an operand as ``k``.

    ``axis="column"`` gives the left operand's view ``(i, k, v)``;
    ``axis="row"`` gives the right operand's view ``(k, j, v)``.
    """
    if axis == "column":
        return m.select("i", F.col("j").alias("k"), "v")
    if axis == "row":
        return m.select(F.col("i").alias("k"), "j", "v")
    raise ValueError(f"axis must be 'column' or 'row', not {axis!r}")


def _operands(m: DataFrame, n: DataFrame) -> tuple[DataFrame, DataFrame]:
    left = key_by_axis(cells(m), "column").withColumnRenamed("v", "mv")
    right = key_by_axis(cells(n), "row").withColumnRenamed("v", "nv")
    return left, right


def _salt_hot_indices(left: DataFrame, right: DataFrame, hot: DataFrame, buckets: int):
    """Split each hot shared index over ``buckets`` join keys.

    Left rows of a hot index go to one bucket picked from their own columns;
    right rows of a hot index are copied once per bucket.  Every pair still
    meets exactly once.  ``hot`` holds the hot indices; it is small by
    construction (see ``hot_indices``) and is broadcast.
    """
    flagged = F.broadcast(hot.select("k", F.lit(True).alias("hot")))
    left = left.join(flagged, "k", "left").withColumn(
        "salt",
        F.when(F.col("hot"), F.pmod(F.xxhash64("i", "mv"), F.lit(buckets))).otherwise(F.lit(0)),
    )
    right = right.join(flagged, "k", "left").withColumn(
        "salt",
        F.explode(F.when(F.col("hot"), F.sequence(F.lit(0), F.lit(buckets - 1))).otherwise(F.array(F.lit(0)))),
    )
    return left.drop("hot"), right.drop("hot")


def hot_indices(m: DataFrame, n: DataFrame, min_products: int, max_keys: int = 4096) -> DataFrame:
    """Shared indices that create many partial products: at least ``min_products``
    and at least ``1/max_keys`` of all of them.

    The total is measured first, so at most ``max_keys`` indices can qualify;
    that bound is what makes the table safe to broadcast.
    """
    fanout = product_join_fanout(m, n)
    total = fanout.agg(F.sum("products")).first()[0] or 0
    threshold = max(min_products, -(-total // max_keys))
    return fanout.where(F.col("products") >= threshold).select("k")


def suggest_join_partitions(m: DataFrame, n: DataFrame, products_per_partition: int = 20_000_000) -> int:
    """Join partitions for ``M x N`` so that each creates about ``products_per_partition`` products.

    The join's output (one row per matched pair) can exceed its inputs by far,
    and partition sizes chosen from input bytes do not foresee that.  This
    measures the exact pair count from per-index row counts (two small
    aggregations, no join of cells) and divides.
    """
    total = product_join_fanout(m, n).agg(F.sum("products")).first()[0] or 0
    return max(1, -(-total // products_per_partition))


def _few_products(m: DataFrame, n: DataFrame, tasks: int) -> tuple[int, list] | None:
    """The number of products and the indices that make the most, in one job; None if they need more than ``tasks``.

    Fewer than ``tasks * PIECES_PER_TASK`` indices can make more than a piece, so no more are fetched.
    """
    counted = Observation("products")
    most = product_join_fanout(m, n).observe(
        counted, F.sum(F.col("products").cast("decimal(38,0)")).alias("total")
    ).orderBy(F.col("products").desc()).limit(tasks * PIECES_PER_TASK).collect()
    total = int(counted.get["total"] or 0)
    return None if total > tasks * PRODUCTS_PER_TASK else (total, most)


def _balanced_join(m: DataFrame, n: DataFrame, left: DataFrame, right: DataFrame,
                   stored: tuple[DataFrame, DataFrame]) -> DataFrame:
    """The join with about as many products in each task.

    An index that makes more than a task's share is cut into a grid: its M rows
    into ``rows`` groups by row index and its N rows into ``columns`` groups, so
    that each pair of groups makes a fraction of a share.  Each M row is copied
    to all column groups and each N row to all row groups, and every pair of
    rows still meets once.  There are fewer indices with more than a piece than
    there are pieces, so their table is small enough to broadcast.

    ``stored`` are the operands as they were before repeated coordinates were added up.  Their rows are counted
    first, which takes no shuffle of cells and never tells too few products; only if these are many are the
    operands themselves counted.
    """
    spark = m.sparkSession
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    few = _few_products(*stored, tasks)
    if few:
        total, indices = few
        piece = max(total // (tasks * PIECES_PER_TASK), MIN_PIECE)
        heavy = [row for row in indices if row.products > piece]
        if not heavy:
            return left.join(right, "k").select("i", "k", "j", "mv", "nv")
        fanout = spark.createDataFrame(heavy, "k long, m_rows long, n_rows long, products long")
    else:
        fanout = product_join_fanout(m, n)
        total, most = fanout.agg(F.sum(F.col("products").cast("decimal(38,0)")), F.max("products")).first()
        tasks = max(tasks, -(-int(total or 0) // PRODUCTS_PER_TASK))
        piece = max(int(total or 0) // (tasks * PIECES_PER_TASK), MIN_PIECE)
        if (most or 0) <= piece:
            return left.repartition(tasks, "k").join(right.repartition(tasks, "k"), "k").select("i", "k", "j", "mv", "nv")
    pieces = F.col("products") / piece
    rows = F.least(F.greatest(F.round(F.sqrt(pieces * F.col("m_rows") / F.col("n_rows"))), F.lit(1)), pieces)
    grid = fanout.where(F.col("products") > piece).select(
        "k", F.ceil(rows).cast("int").alias("rows"), F.ceil(pieces / rows).cast("int").alias("columns"))
    grid = F.broadcast(grid)

    def groups(n_groups: str) -> F.Column:
        return F.explode(F.sequence(F.lit(0), F.coalesce(n_groups, F.lit(1)) - 1))

    def group_of(columns: list[str], n_groups: str) -> F.Column:
        return F.pmod(F.xxhash64(*columns), F.coalesce(n_groups, F.lit(1))).cast("int")

    left = left.join(grid, "k", "left").select(
        "i", "k", "mv", group_of(["i", "mv"], "rows").alias("row_group"), groups("columns").alias("column_group"))
    right = right.join(grid, "k", "left").select(
        "k", "j", "nv", group_of(["j", "nv"], "columns").alias("column_group"), groups("rows").alias("row_group"))
    keys = ["k", "row_group", "column_group"]
    return left.repartition(tasks, *keys).join(right.repartition(tasks, *keys), keys).select("i", "k", "j", "mv", "nv")


def join_cells(m: DataFrame, n: DataFrame, strategy: str | None = None,
               salted_buckets: int = 0, hot_min_products: int = 1 << 24,
               join_partitions: int | None = None, stored: tuple[DataFrame, DataFrame] | None = None) -> DataFrame:
    """Many-to-many inner join of M's columns to N's rows: ``(i, k, j, mv, nv)``.

    By default the join is balanced by the products it makes: they are counted
    first, and indices that make many are split over several tasks.  Any of the
    options replaces that.  ``strategy`` is a join hint (``"merge"``,
    ``"shuffle_hash"``).  ``salted_buckets`` > 1 splits every index with at
    least ``hot_min_products`` pairs (see ``hot_indices``) over that many
    join keys, whatever the partition sizes.  ``join_partitions`` fixes the
    number of join tasks (see ``suggest_join_partitions``); both operands are
    hash-partitioned on the join keys once, into that many partitions.
    ``stored`` may name tables with at least the operands' rows per index that are quicker to count.
    """
    left, right = _operands(m, n)
    keys = ["k"]
    if not (salted_buckets or join_partitions or strategy):
        return _balanced_join(m, n, left, right, stored or (m, n))
    if salted_buckets > 1:
        left, right = _salt_hot_indices(left, right, hot_indices(m, n, hot_min_products), salted_buckets)
        keys = ["k", "salt"]
    if join_partitions:
        left, right = left.repartition(join_partitions, *keys), right.repartition(join_partitions, *keys)
    if strategy:
        right = right.hint(strategy)
    return left.join(right, keys, "inner").select("i", "k", "j", "mv", "nv")


def join_cells_broadcast(m: DataFrame, n: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS,
                         stored: tuple[DataFrame, DataFrame] | None = None) -> DataFrame:
    """The join with N replicated to every task, if N is proven small.

    N's rows are counted first; above ``max_rows`` the shuffle join is used.
    """
    if cells(n).count() <= max_rows:
        left, right = _operands(m, n)
        return left.join(F.broadcast(right), "k", "inner").select("i", "k", "j", "mv", "nv")
    return join_cells(m, n, stored=stored)


def partial_products(m: DataFrame, n: DataFrame, **join_options) -> DataFrame:
    """One product per matched pair of cells: ``(i, k, j, v)`` with ``v = mv * nv``."""
    joined = join_cells(m, n, **join_options)
    return joined.select("i", "k", "j", (F.col("mv") * F.col("nv")).alias("v"))


def sum_cells(df: DataFrame) -> DataFrame:
    """Merge repeated coordinates by adding their values (NULL if all are NULL)."""
    return df.groupBy("i", "j").agg(F.sum("v").alias("v"))


def flatten_key(grouped: DataFrame, key: str = "key") -> DataFrame:
    """Expand a struct group key ``key`` into its columns, keeping the others."""
    others = [c for c in grouped.columns if c != key]
    return grouped.select(f"{key}.*", *others)


def matrix_multiply(m: DataFrame, n: DataFrame, broadcast_max_rows: int | None = None,
                    merge_repeats: bool = True, **join_options) -> DataFrame:
    """Sparse product ``C(i, j) = sum_k M(i, k) * N(k, j)``.

    A cell exists when some ``k`` matches; its value is the sum of the
    non-null products (NULL if there are none), zero sums kept.  With
    ``broadcast_max_rows`` set, N is broadcast when it has at most that many
    rows.

    ``merge_repeats`` first adds up repeated coordinates of each operand
    (a map-side partial sum, then one row per coordinate).  The sum of the
    products equals the product of the sums, so the result is the same, but
    a coordinate stored many times no longer multiplies the join's output by
    its number of copies.
    """
    stored = cells(m), cells(n)
    if merge_repeats:
        m, n = sum_cells(stored[0]), sum_cells(stored[1])
    if broadcast_max_rows is not None:
        joined = join_cells_broadcast(m, n, broadcast_max_rows, stored)
    else:
        joined = join_cells(m, n, stored=stored, **join_options)
    products = joined.select("i", "j", (F.col("mv") * F.col("nv")).alias("v"))
    return sum_cells(products)


def matrix_stats(m: DataFrame) -> DataFrame:
    """Stored rows and mean of the non-null values: ``(n_cells, avg_value)``."""
    return m.agg(F.count(F.lit(1)).alias("n_cells"), F.avg("v").cast("double").alias("avg_value"))


def matrix_product_stats(m: DataFrame, n: DataFrame, **options) -> DataFrame:
    """Cell count and mean value of the product ``M x N``."""
    return matrix_stats(matrix_multiply(m, n, **options))


def row_cosine_similarity(m: DataFrame, least_length: float = 1e-9) -> DataFrame:
    """``(i1, i2, n_shared, cosine)`` for every two rows ``i1 < i2`` with a cell in a common column.

    Rows are first scaled to length 1; then the cosines are the cells of the product of M with its transpose.
    Rows shorter than ``least_length`` have no direction and are left out.
    """
    merged = sum_cells(cells(m).where(F.col("v").isNotNull()))
    lengths = merged.groupBy("i").agg(F.sqrt(F.sum(F.col("v") * F.col("v"))).alias("length"))
    scaled = merged.join(lengths.where(F.col("length") >= least_length), "i").select(
        "i", "j", (F.col("v") / F.col("length")).alias("v"))
    transposed = scaled.select(F.col("j").alias("i"), F.col("i").alias("j"), "v")
    return (
        join_cells(scaled, transposed).where(F.col("i") < F.col("j"))
        .groupBy(F.col("i").alias("i1"), F.col("j").alias("i2"))
        .agg(F.count(F.lit(1)).alias("n_shared"), F.sum(F.col("mv") * F.col("nv")).alias("cosine"))
    )


def score_rows(m: DataFrame, profiles: DataFrame, broadcast_max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """``(i, profile, score)``: every row of M times every profile ``(j, profile, weight)`` it shares a column with.

    NULL cells and weights take no part.  The profiles are few next to M, so they go to M's rows if their counted
    number allows, and M is not shuffled before its scores are added up.
    """
    weights = profiles.select(F.col("j").alias("i"), F.col("profile").alias("j"), F.col("weight").alias("v"))
    scores = matrix_multiply(m.where("v IS NOT NULL"), weights.where("v IS NOT NULL"),
                             broadcast_max_rows=broadcast_max_rows)
    return scores.select("i", F.col("j").alias("profile"), F.col("v").alias("score"))


def best_profile(scores: DataFrame) -> DataFrame:
    """``(i, profile, score)``: each row's profile with the highest score, of equal ones the smallest number."""
    best = scores.groupBy("i").agg(F.max_by(F.struct("profile", "score"), F.struct("score", -F.col("profile"))).alias("best"))
    return flatten_key(best, "best").select("i", "profile", "score")


def union_tagged(m: DataFrame, n: DataFrame) -> DataFrame:
    """Both operands in one table, ``tag`` 0 for M rows and 1 for N rows."""
    def tagged(df: DataFrame, tag: int) -> DataFrame:
        return cells(df).select(F.lit(tag).cast("smallint").alias("tag"), *CELL_COLUMNS)

    return tagged(m, 0).unionByName(tagged(n, 1))


def sort_cells(m: DataFrame) -> DataFrame:
    """Cells in ascending numeric order of row, then column."""
    return m.orderBy("i", "j")


def product_join_fanout(m: DataFrame, n: DataFrame) -> DataFrame:
    """Per shared index ``k``: M rows, N rows and the partial products they make."""
    left = m.groupBy(F.col("j").alias("k")).agg(F.count(F.lit(1)).alias("m_rows"))
    right = n.groupBy(F.col("i").alias("k")).agg(F.count(F.lit(1)).alias("n_rows"))
    return left.join(right, "k").select(
        "k", "m_rows", "n_rows", (F.col("m_rows") * F.col("n_rows")).alias("products")
    )


def product_skew(m: DataFrame, n: DataFrame) -> DataFrame:
    """Per row ``i`` of the product: its partial products, and how many are left after summing early.

    ``summed_per_index`` counts one per shared index and column, ``summed_per_cell`` one per column.  The first two
    follow from row counts; only the product itself tells the third.
    """
    left = m.groupBy("i", F.col("j").alias("k")).agg(F.count(F.lit(1)).alias("m_rows"))
    right = n.groupBy(F.col("i").alias("k"), "j").agg(F.count(F.lit(1)).alias("copies")).groupBy("k").agg(
        F.sum("copies").alias("n_rows"), F.count(F.lit(1)).alias("n_columns"))
    before = left.join(right, "k").groupBy("i").agg(
        F.sum(F.col("m_rows") * F.col("n_rows")).alias("products"), F.sum("n_columns").alias("summed_per_index"))
    after = matrix_multiply(m, n).groupBy("i").agg(F.count(F.lit(1)).alias("summed_per_cell"))
    return before.join(after, "i")


def _profile(df: DataFrame, name: str) -> DataFrame:
    return df.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("i", "j").alias("n_coords"),
        F.count_distinct("i").alias("n_i"),
        F.count_distinct("j").alias("n_j"),
        F.min("i").alias("min_i"),
        F.max("i").alias("max_i"),
        F.min("j").alias("min_j"),
        F.max("j").alias("max_j"),
        F.count_if(F.col("v").isNull()).alias("n_null_v"),
        F.count_if(F.col("v") == 0).alias("n_zero_v"),
    ).select(F.lit(name).alias("matrix"), "*")


def matrix_profile(operands: dict[str, DataFrame]) -> DataFrame:
    """One row per named matrix: rows, distinct coordinates, rows and columns used,
    index ranges, NULL and zero values."""
    frames = [_profile(df, name) for name, df in operands.items()]
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def duplicate_coordinates(m: DataFrame) -> DataFrame:
    """Coordinates stored more than once, with their row count, distinct values and sum."""
    return (
        m.groupBy("i", "j")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct("v").alias("n_values"),
            F.sum("v").alias("v_sum"),
        )
        .where(F.col("n_rows") >= 2)
    )


def approx_value_quantiles(df: DataFrame, quantiles: dict[str, float], column: str = "v",
                           accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of a column's non-null values, one output column each.

    Uses Spark's mergeable quantile summaries: each task summarises its rows
    and only the summaries travel.  The rank error is at most ``1/accuracy``.
    """
    probs = list(quantiles.values())
    q = F.percentile_approx(column, probs, accuracy)
    row = df.agg(q.alias("q"))
    return row.select(*[F.col("q")[idx].alias(name) for idx, name in enumerate(quantiles)])
