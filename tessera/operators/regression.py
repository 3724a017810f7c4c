"""Ridge regression on a sparse matrix: one weight per column, so that rows predict a target.

Columns are scaled to length 1 first, which makes the penalty treat all alike.
With the scaled matrix ``A``, the scaled weights are ``A'u``, where ``u`` has one
number per row and solves ``(AA' + penalty) u = y``.  This system is never built.
Conjugate gradients need only its product with a vector: two joins of the cells
and two sums.

The system of the rows is used, not that of the columns, because a few rows hold
much of a skewed matrix.  Such rows have large numbers on the diagonal here, and
dividing by the diagonal evens them out, so the steps stay few as a matrix grows.

The system's least eigenvalue is at least ``penalty``, so the length of what is
left of the right side, divided by the penalty's square root, bounds the error of
the weights.  The run ends once that bound meets the tolerance.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tessera.operators.propagation import DEFAULT_BROADCAST_ROWS
from tessera.session import scratch_folder
from tessera.sources.snapshots import snapshot

# Columns shorter than this get no weight.
LEAST_LENGTH = 1e-9


def _stored(df: DataFrame, path: str, **sums: str) -> tuple[DataFrame, dict[str, float]]:
    """``df`` written and read back, and sums over its rows from the same job."""
    seen = Observation(path.rsplit("/", 1)[-1])
    kept = snapshot(df.observe(seen, *(F.sum(F.expr(of)).alias(name) for name, of in sums.items())), path)
    return kept, {name: seen.get[name] or 0.0 for name in sums}


def scaled_columns(m: DataFrame) -> DataFrame:
    """``(i, j, v, length)``: merged cells divided by their column's length; columns without length have no cells."""
    cells = m.groupBy("i", "j").agg(F.sum("v").alias("v")).where("v <> 0")
    lengths = cells.groupBy("j").agg(F.sqrt(F.sum(F.col("v") * F.col("v"))).alias("length"))
    return cells.join(lengths.where(F.col("length") >= LEAST_LENGTH), "j").select(
        "i", "j", (F.col("v") / F.col("length")).alias("v"), "length")


def fit_column_weights(spark: SparkSession, m: DataFrame, target: DataFrame, penalty: float = 0.1,
                       tolerance: float = 0.005) -> DataFrame:
    """``(j, weight)``: the weights of M's columns that best predict the target.

    ``m`` is ``(i, j, v)``; repeated cells add up and NULL counts as 0.  ``target`` is ``(i, y)`` with one row per index;
    rows of M without one have the target 0, and targets without a row of M don't matter.  The weights minimise the sum
    of squared errors plus ``penalty`` times the sum of squared ``length * weight``.  A weight's error times its
    column's length is at most ``tolerance`` times the target's length.
    """
    folder = scratch_folder(spark, "column-weights")
    cells = snapshot(scaled_columns(m), f"{folder}/cells")
    used, of_target = _stored(target.join(m.select("i").distinct(), "i", "left_semi").select("i", "y"),
                              f"{folder}/target", squares="y * y")
    enough = tolerance**2 * penalty * of_target["squares"]

    # Per row: the system's diagonal, the solution u, what is left of the right side, and the direction of the next step.
    diagonals = cells.groupBy("i").agg((F.sum(F.col("v") * F.col("v")) + penalty).alias("diagonal"))
    state, sums = _stored(
        diagonals.join(used, "i", "left").select(
            "i", "diagonal", F.lit(0.0).alias("u"), F.coalesce("y", F.lit(0.0)).alias("left")),
        f"{folder}/step-0", rows="1", left="left * left")
    state = state.withColumn("direction", F.col("left") / F.col("diagonal"))
    # So few numbers can go to every task, and the cells stay where they are.
    small_rows = sums["rows"] <= DEFAULT_BROADCAST_ROWS
    small_columns = cells.select("j").distinct().count() <= DEFAULT_BROADCAST_ROWS

    def by_column(rows: DataFrame) -> DataFrame:
        """``(j, x)``: the transposed matrix times ``rows`` (``i``, ``x``)."""
        return cells.join(F.broadcast(rows) if small_rows else rows, "i").groupBy("j").agg(
            F.sum(F.col("v") * F.col("x")).alias("x"))

    left, step = sums["left"], 0
    while left > enough:
        step += 1
        columns = by_column(state.select("i", F.col("direction").alias("x")))
        products = cells.join(F.broadcast(columns) if small_columns else columns, "j").groupBy("i").agg(
            F.sum(F.col("v") * F.col("x")).alias("product"))
        state, sums = _stored(
            state.join(products, "i").withColumn("product", F.col("product") + penalty * F.col("direction")),
            f"{folder}/step-{step}", along="direction * product",
            left="left * left", mixed="left * product", change="product * product",
            even_left="left * left / diagonal", even_mixed="left * product / diagonal",
            even_change="product * product / diagonal")
        # The sums also tell the lengths after the step, so a step takes one job.
        size = sums["even_left"] / sums["along"]
        left = sums["left"] - 2 * size * sums["mixed"] + size**2 * sums["change"]
        turn = (sums["even_left"] - 2 * size * sums["even_mixed"] + size**2 * sums["even_change"]) / sums["even_left"]
        rest = F.col("left") - size * F.col("product")
        state = state.select(
            "i", "diagonal", (F.col("u") + size * F.col("direction")).alias("u"), rest.alias("left"),
            (rest / F.col("diagonal") + turn * F.col("direction")).alias("direction"))
    lengths = cells.groupBy("j").agg(F.first("length").alias("length"))
    return lengths.join(by_column(state.select("i", F.col("u").alias("x"))), "j").select(
        "j", (F.col("x") / F.col("length")).alias("weight"))
