"""Measures of whole graphs: importance, triangles, routes and how far components reach.

All of them are joins and sums over edge tables ``(src, dst)`` or ``(src, weight, dst)``,
built on the iterative jobs of ``tessera.operators.graph``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tessera.operators import graph
from tessera.operators.propagation import DEFAULT_BROADCAST_ROWS, propagate_minimum
from tessera.session import scratch_folder
from tessera.sources.snapshots import RoundStore, snapshot

#: Share of a vertex's rank that is passed on along its links.
DAMPING = 0.85
#: Rounds of passing ranks on between two stored tables.
ROUNDS_PER_TABLE = 5


def page_rank(spark: SparkSession, edges: DataFrame, vertices: DataFrame, tolerance: float = 1e-4) -> DataFrame:
    """``(id, rank)``: the share of visits of a surfer who follows links and jumps anywhere now and then.

    ``edges`` may repeat; ``vertices`` is ``(id)`` without repeats.  A vertex that no link leaves passes its
    rank on to all vertices alike.  That adds the same amount to every vertex, so the ranks are first worked
    out without it and then scaled to add up to 1: a round is one join and one sum.  Rounds go on until
    no rank grows by more than ``tolerance``, as a share of the rank, from one stored table to the next.

    After the first table only what vertices gained since the last one is passed on.  A vertex gains in a round only
    if so long a way leads to it, and then it has gained in all earlier rounds too.  So the tables get smaller, and
    a vertex's rank is in the last table that has it.
    """
    folder = scratch_folder(spark, "ranks")
    out = edges.groupBy("src").agg(F.count(F.lit(1)).alias("n_out"))
    shares = snapshot(
        edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("n")).join(out, "src")
        .select("src", "dst", (DAMPING * F.col("n") / F.col("n_out")).alias("share")), f"{folder}/shares")
    # What a vertex receives from others, in units of what every vertex has of its own.
    gained = spark.createDataFrame([], "id long, gained double")
    n_gaining, growth, tables, store = vertices.count(), 1.0, [], RoundStore(spark, folder)
    while growth > tolerance:
        for _ in range(ROUNDS_PER_TABLE):
            gained = _passed_on(shares, gained, with_own=not tables, small=n_gaining <= DEFAULT_BROADCAST_ROWS)
        if tables:
            gained = gained.join(tables[-1].select("id", F.col("received").alias("had")), "id").select(
                "id", "gained", (F.col("had") + F.col("gained")).alias("received"))
        else:
            gained = gained.withColumn("received", F.col("gained"))
        observed = Observation(f"ranks-{len(tables)}")
        tables.append(store.write(len(tables), gained.observe(
            observed, F.count(F.lit(1)).alias("n"), F.max(F.col("gained") / (1 + F.col("received"))).alias("growth"))))
        n_gaining = observed.get["n"]
        # The first table has all that was received so far, so it does not tell how much is still to come.
        growth = (observed.get["growth"] or 0.0) if len(tables) > 1 else float(n_gaining > 0)
        gained = tables[-1].select("id", "gained")
    received = reduce(DataFrame.unionByName, tables).groupBy("id").agg(F.max("received").alias("received"))
    ranks = snapshot(vertices.join(received, "id", "left").select(
        "id", (1 + F.coalesce("received", F.lit(0.0))).alias("rank")), f"{folder}/ranks")
    total = ranks.agg(F.sum("rank")).first()[0]
    return ranks.select("id", (F.col("rank") / F.lit(total)).alias("rank"))


def _passed_on(shares: DataFrame, gained: DataFrame, with_own: bool, small: bool) -> DataFrame:
    """What vertices gain from what others gained, and from what each of those has of its own if ``with_own``.

    If few vertices gain, they go to every task and the links stay where they are.
    """
    senders = gained.select(F.col("id").alias("src"), F.col("gained").alias("had"))
    sent = shares.join(F.broadcast(senders) if small else senders, "src", "left" if with_own else "inner")
    amount = 1 + F.coalesce("had", F.lit(0.0)) if with_own else F.col("had")
    return sent.groupBy(F.col("dst").alias("id")).agg(F.sum(F.col("share") * amount).alias("gained"))


def triangle_counts(links: DataFrame) -> DataFrame:
    """``(id, degree, triangles, clustering)`` per vertex; direction, repeats and self-loops of links do not matter.

    Every edge points to its end with more neighbours.  Then no vertex has more outgoing edges than the square
    root of twice their number, however many neighbours it has, and each triangle is found once, at the vertex
    where two of its edges start.
    """
    # Every two neighbours once, the smaller id first.  The steps below all use these rows as they are, so the links
    # are read and shuffled once for all of them.
    pairs = links.select(F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")).where(
        "src < dst").distinct()
    degrees = graph.symmetrize(pairs).groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("degree"))
    one, other = (degrees.select(F.col("id").alias(end), F.struct("degree", "id").alias(f"{end}_order"))
                  for end in ("src", "dst"))
    rising = pairs.join(one, "src").join(other, "dst").select(
        F.least("src_order", "dst_order")["id"].alias("a"), F.greatest("src_order", "dst_order").alias("end"))
    corners = rising.withColumnRenamed("end", "b").join(rising.withColumnRenamed("end", "c"), "a").where("b < c")
    closed = corners.select("a", F.least("b.id", "c.id").alias("src"), F.greatest("b.id", "c.id").alias("dst")).join(
        pairs, ["src", "dst"])
    # A vertex without neighbours is in none of the pairs, so the links' own ends are counted in with zeros.
    none = F.lit(0)
    counts = (
        degrees.select("id", "degree", none.alias("triangles"))
        .unionByName(closed.select(F.explode(F.array("a", "src", "dst")).alias("id"), none.alias("degree"),
                                   F.lit(1).alias("triangles")))
        .unionByName(links.select(F.explode(F.array("src", "dst")).alias("id"), none.alias("degree"),
                                  none.alias("triangles")))
        .groupBy("id").agg(F.sum("degree").alias("degree"), F.sum("triangles").alias("triangles"))
    )
    possible = F.col("degree") * (F.col("degree") - 1) / 2
    return counts.withColumn("clustering", F.when(F.col("degree") >= 2, F.col("triangles") / possible))


def shortest_path_routes(spark: SparkSession, links: DataFrame, source: int = 0) -> DataFrame:
    """``(id, distance, n_edges, parent)``: the cheapest route to every reachable vertex, as a tree of parents.

    Of routes with equal weight the one with fewest edges counts, then the one by the smallest parent.
    Raises ``NegativeCycleError`` as ``shortest_paths`` does.
    """
    folder = scratch_folder(spark, "routes")
    distances = graph.shortest_paths(spark, links, source)
    # Edges that lie on some cheapest route.
    tight = snapshot(
        links.where("weight IS NOT NULL")
        .join(distances.select(F.col("id").alias("src"), F.col("distance").alias("start")), "src")
        .join(distances.select(F.col("id").alias("dst"), F.col("distance").alias("end")), "dst")
        .where("start + weight = end").select("src", "dst").distinct(), f"{folder}/tight")
    hops = graph.hop_distances(spark, tight, source).select("id", F.col("hops").cast("long").alias("n_edges"))
    parents = (
        tight.join(hops.select(F.col("id").alias("src"), (F.col("n_edges") + 1).alias("n_edges")), "src")
        .groupBy(F.col("dst").alias("id"), "n_edges").agg(F.min("src").alias("parent"))
    )
    return distances.join(hops, "id").join(parents, ["id", "n_edges"], "left").select(
        "id", "distance", "n_edges", "parent")


def component_reach(spark: SparkSession, edges: DataFrame, vertices: DataFrame) -> DataFrame:
    """``(component, size, rounds, diameter_bound)``: how many rounds of label spreading each component takes.

    The smallest label travels one edge a round, so the rounds are the most edges between it and any vertex.
    No two vertices are more than twice as far apart.
    """
    labels = graph.connected_components(spark, edges, vertices=vertices)
    starts = labels.where("id = component").select("id", F.lit(0).cast("long").alias("value"))
    both_ways = graph.symmetrize(edges).withColumn("w", F.lit(1).cast("long"))
    hops = propagate_minimum(spark, both_ways, starts, combine="any")
    return labels.join(hops, "id").groupBy("component").agg(
        F.count(F.lit(1)).alias("size"), F.max("value").alias("rounds"), (2 * F.max("value")).alias("diameter_bound"))
