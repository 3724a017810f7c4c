"""Synchronous minimum propagation over a directed edge table.

Connected components (smallest label), shortest paths (Bellman-Ford) and
breadth-first hop counts are all the same iteration: every vertex holds a
value, each edge ``src -> dst`` offers ``value(src) + w`` to ``dst``, and a
vertex keeps the least of its value and its offers.  After ``r`` rounds a
vertex holds the least value over walks of at most ``r`` edges.

Per round only the *frontier* (vertices whose value changed in the previous
round) sends offers.  A minimum ignores repeated offers, so this gives the
same state after every round as sending from all vertices, at a fraction of
the cost once the frontier shrinks.

Plan per round:

* the edges are pre-reduced (repeated edges collapse, useless self-loops go),
  hash-partitioned by ``(src, salt)`` and cached once for the whole run;
* a frontier of proven small size (it was counted at the end of the previous
  round) is broadcast, so the cached edges are joined where they lie;
* a large frontier is shuffled into the edges' partitioning and joined with a
  shuffled hash join, so the edges are never shuffled again.  Vertices with
  more edges than one partition's fair share (hubs) have their edges spread
  over all partitions by a salt, and their frontier rows are copied to each;
* the state is cached by vertex, so only the offers are shuffled: they are reduced
  to the least per vertex and joined to the state where it lies;
* only the vertices that changed are written, as one stored round.  They are the
  next frontier, and with the rounds before them they let a stopped run resume
  (see ``tessera.sources.snapshots``); statistics are observed by the same write;
* every few rounds the whole state is written and read back, which cuts the lineage.

Distance runs keep each vertex's predecessor so that negative cycles can be found
without waiting for the round bound.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from tessera.session import scratch_folder
from tessera.sources.snapshots import RoundStore, path_exists

# Frontier rows that may be broadcast; the frontier is counted before it is used.
DEFAULT_BROADCAST_ROWS = 1_000_000

# Round from which an unbounded distance run notes which vertex sent each improvement.  Vertices on a negative cycle
# improve again and again, so it is enough to begin some rounds before the first check.
FIRST_SENDER_ROUND = 33

# First round at which an unbounded distance run looks for a cycle among its
# predecessor pointers; later checks double the round.  Runs without a
# negative cycle usually settle before it and pay nothing.
FIRST_POINTER_CHECK = 64


class NegativeCycleError(RuntimeError):
    """Distances keep falling: a cycle of negative total weight is reachable."""


# Rounds between two stored tables of the whole state.  A lost executor repeats so many rounds at most, and the time
# that Spark takes to plan a round grows steeply with their number.
ROUNDS_PER_STATE = 4


@dataclass
class RoundInfo:
    round_no: int
    changed: int
    reached: int
    least: int | None


# Cached edges per partition when the partition count is derived from the data.
EDGES_PER_PARTITION = 1_000_000


def edge_partitions(spark: SparkSession, n_edges: int) -> int:
    """Partitions for the edge cache: at most ``EDGES_PER_PARTITION`` edges each on average, and
    at least as many as the cluster runs at once or the session shuffles into, whichever is less."""
    floor = min(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return max(floor, -(-n_edges // EDGES_PER_PARTITION))


def prepare_edges(edges: DataFrame, combine: str, partitions: int | None) -> tuple[DataFrame, list[int], int]:
    """Reduce, salt, partition and cache the edges ``(src, dst, w)``.

    ``combine="any"``: repeated edges collapse and self-loops are dropped (they
    can never lower a label or a hop count).  ``combine="min"``: parallel edges
    keep their least weight, and a self-loop is kept only if it is negative.

    Returns the cached edges, the ids of hub vertices (at most ``partitions``
    of them, since each hub holds more than ``1/partitions`` of all edges) and
    the partition count.  ``partitions`` defaults to
    ``edge_partitions`` of the measured edge count.
    """
    if combine == "any":
        reduced = edges.where(F.col("src") != F.col("dst")).select("src", "dst", "w").distinct()
    elif combine == "min":
        reduced = (
            edges.groupBy("src", "dst").agg(F.min("w").alias("w"))
            .where((F.col("src") != F.col("dst")) | (F.col("w") < 0))
        )
    else:
        raise ValueError(f"unknown combine rule {combine!r}")
    reduced = reduced.persist(StorageLevel.MEMORY_AND_DISK)
    n_edges = reduced.count()
    partitions = partitions or edge_partitions(edges.sparkSession, n_edges)
    fair_share = max(n_edges // max(partitions, 1), 1)
    # At most ``partitions`` vertices can hold more than a fair share, so the
    # hub list is small by construction and travels as a literal id list.
    hubs = [
        row.src
        for row in reduced.groupBy("src").agg(F.count(F.lit(1)).alias("degree"))
        .where(F.col("degree") > fair_share).select("src").collect()
    ]
    is_hub = F.col("src").isin(hubs) if hubs else F.lit(False)
    salted = (
        reduced.select(
            "src", "dst", "w",
            F.when(is_hub, F.pmod(F.xxhash64("dst"), F.lit(partitions))).otherwise(F.lit(0)).alias("salt"),
        )
        .repartition(partitions, "src", "salt")
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    salted.count()
    reduced.unpersist()
    return salted, hubs, partitions


def _frontier_offers(frontier: DataFrame, edges: DataFrame, hubs: list[int], n_frontier: int,
                     partitions: int, broadcast_rows: int) -> DataFrame:
    sending = frontier.select(F.col("id").alias("src"), "value")
    if n_frontier <= broadcast_rows:
        joined = edges.join(F.broadcast(sending), "src")
    else:
        is_hub = F.col("src").isin(hubs) if hubs else F.lit(False)
        copies = F.when(is_hub, F.sequence(F.lit(0), F.lit(partitions - 1))).otherwise(F.array(F.lit(0)))
        salted = sending.select("src", "value", F.explode(copies).alias("salt"))
        joined = salted.hint("shuffle_hash").join(edges, ["src", "salt"])
    return joined.select(F.col("dst").alias("id"), (F.col("value") + F.col("w")).alias("offer"), "src")


def _no_number() -> F.Column:
    return F.lit(None).cast("bigint")


def _held(state: DataFrame) -> DataFrame:
    """The state dealt out by vertex and cached, as the offers arrive."""
    partitions = int(state.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return state.repartition(partitions, "id").persist(StorageLevel.MEMORY_AND_DISK)


def _first_state(reached: DataFrame, edges: DataFrame) -> DataFrame:
    """``reached`` with a row without a value for every other vertex that an edge leads to."""
    ends = edges.select(F.col("dst").alias("id"), _no_number().alias("value"), _no_number().alias("parent"))
    partitions = int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    both = reached.select("id", "value", "parent").unionByName(ends).repartition(partitions, "id")
    return both.groupBy("id").agg(F.min("value").alias("value"), F.max("parent").alias("parent")).persist(
        StorageLevel.MEMORY_AND_DISK)


def _improved(state: DataFrame, offers: DataFrame, track_parents: bool) -> DataFrame:
    """The next state ``(id, value, parent, changed)``; it stays dealt out as ``state`` is."""
    if track_parents:
        # The least offer and, among equal offers, the least sender.
        best = offers.groupBy("id").agg(F.min(F.struct("offer", "src")).alias("best")).select(
            "id", "best.offer", F.col("best.src").alias("sender"))
    else:
        # Plain numbers, so that Spark keeps the minimum in a hash table; for a struct it would sort.
        best = offers.groupBy("id").agg(F.min("offer").alias("offer")).withColumn("sender", _no_number())
    better = F.col("offer").isNotNull() & (F.col("value").isNull() | (F.col("offer") < F.col("value")))
    return state.join(best.hint("shuffle_hash"), "id", "left").select(
        "id", F.when(better, F.col("offer")).otherwise(F.col("value")).alias("value"),
        F.when(better, F.col("sender")).otherwise(F.col("parent")).alias("parent"), better.alias("changed"))


def _parents_form_a_cycle(spark: SparkSession, state: DataFrame, reached: int, folder: str) -> bool:
    """Whether the predecessor pointers of a distance state contain a cycle.

    Each reached vertex points to the sender of its last improvement; only a
    vertex without one (the source, or a vertex carried over from an earlier
    result) is a root.  Pointer doubling moves every vertex of a tree to its
    root within ``log2(reached) + 1`` steps, since no tree is deeper than the
    number of vertices; it stops early once no pointer moves.  A vertex that
    then points at a non-root lies on or behind a cycle of predecessors, and
    such a cycle has negative total weight.  Each doubling is stored, so the
    plan stays one join deep.
    """
    store = RoundStore(spark, folder, prefix="jump")
    pointers = store.write(0, state.select("id", F.coalesce("parent", "id").alias("to")))
    for step in range(1, max(reached, 1).bit_length() + 2):
        further = pointers.select(F.col("id").alias("to"), F.col("to").alias("next"))
        moved = pointers.join(further, "to", "left").select(
            "id", F.coalesce("next", "to").alias("to"), (F.col("next") != F.col("to")).alias("moved")
        )
        observation = Observation(f"jump-{step}")
        pointers = store.write(step, moved.observe(observation, F.count_if("moved").alias("moved")))
        if observation.get["moved"] == 0:
            break
    ends = pointers.select(F.col("to").alias("id")).distinct()
    stuck = ends.join(state.select("id", "parent"), "id").where(F.col("parent").isNotNull())
    return stuck.limit(1).count() > 0


def same_run(spark: SparkSession, edges: DataFrame, start: DataFrame, root: str, **options) -> None:
    """Note what a folder's rounds were computed from, or refuse to go on from rounds of another run.

    Inputs are told apart by their row count and the sum of their rows' hashes, whatever the rows' order.
    """
    def print_of(df: DataFrame) -> str:
        rows = df.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*df.columns).cast("decimal(38,0)"))).first()
        return f"{rows[0]} rows, {rows[1] or 0}"

    own = [(name, str(value)) for name, value in
           {"edges": print_of(edges), "start": print_of(start), **options}.items()]
    folder = f"{root}/run"
    if not path_exists(spark, f"{folder}/_SUCCESS"):
        spark.createDataFrame(own, "name string, value string").coalesce(1).write.mode("append").parquet(folder)
        return
    before = {(row.name, row.value) for row in spark.read.parquet(folder).collect()}
    other = sorted(name for name, value in own if (name, value) not in before)
    if other:
        raise ValueError(f"{root} holds rounds of another run: {', '.join(other)} differ; choose a new folder")


def _write_round(store: RoundStore, round_no: int, rows: DataFrame, only_changed: bool = True) -> tuple[DataFrame, RoundInfo]:
    """Store the vertices that changed in a round and collect its statistics in the same job."""
    observation = Observation(f"round-{round_no}")
    observed = rows.observe(
        observation,
        F.count_if(F.col("changed")).alias("changed"),
        F.count("value").alias("reached"),
        F.min("value").alias("least"),
    )
    stored = store.write(round_no, observed.where("changed") if only_changed else observed)
    row = observation.get
    return stored, RoundInfo(round_no, int(row["changed"]), int(row["reached"]), row["least"])


def _stored_state(store: RoundStore, states: RoundStore, round_no: int) -> DataFrame:
    """``(id, value, parent)`` of the reached vertices after a finished round.

    Values only fall, so a vertex's latest row is the one with its least value.
    """
    whole = states.latest_before(round_no + 1)
    since = -1 if whole is None else whole[0]
    folders = [f for r, f in sorted(store.finished().items()) if since < r <= round_no]
    rows = [] if whole is None else [whole[1]]
    if folders:
        rows.append(store.spark.read.parquet(*folders))
    if len(rows) == 1 and len(folders) < 2:
        return rows[0].where("value IS NOT NULL").select("id", "value", "parent")
    every = reduce(DataFrame.unionByName, [r.select("id", "value", "parent") for r in rows]).where("value IS NOT NULL")
    # Of one vertex's rows with equal values, which only a run from an earlier result has, any will do.
    return every.groupBy("id").agg(F.min(F.struct("value", "parent")).alias("last")).select("id", "last.*")


def propagate_minimum(
    spark: SparkSession,
    edges: DataFrame,
    start: DataFrame,
    *,
    combine: str,
    max_rounds: int | None = None,
    state_folder: str | None = None,
    detect_negative_cycles: bool = False,
    broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
    partitions: int | None = None,
    max_unbounded_rounds: int | None = None,
    stop_after_rounds: int | None = None,
) -> DataFrame | None:
    """Run the propagation and return the final ``(id, value)`` state.

    ``edges``: ``(src, dst, w)``, ``w`` added to a value crossing the edge.
    ``start``: ``(id, value)``, one row per vertex that starts with a value,
    and optionally ``changed``: which of them send in the first round (all of
    them by default).  Incremental updates start from a previous result with
    only the touched vertices marked.
    ``max_rounds``: stop after that many rounds (None: until nothing changes).
    ``state_folder``: where rounds are stored; a run with the same folder
    resumes after the last finished round within ``max_rounds``.  It must have the
    same input and options, but for the limits.  Defaults to a new folder under the
    session's checkpoint folder.
    ``detect_negative_cycles``: raise ``NegativeCycleError`` when values are
    still falling after more rounds than there are reached vertices, fall
    below the sum of all negative weights (no simple path can be that light),
    or, checked at rounds 64, 128, 256, ..., when the predecessor pointers form
    a cycle (see ``_parents_form_a_cycle``).
    ``stop_after_rounds``: end this call after that many new rounds and
    return None, as a stopped job would; a later call resumes.
    """
    store = RoundStore(spark, state_folder or scratch_folder(spark, "rounds"))
    states = RoundStore(spark, store.root, prefix="state")
    if state_folder is not None:
        same_run(spark, edges, start, store.root, combine=combine, cycles=detect_negative_cycles)
    resumed = store.latest() if max_rounds is None else store.latest_before(max_rounds + 1)
    if resumed is None:
        sends = F.max("changed") if "changed" in start.columns else F.lit(True)
        seed = start.groupBy("id").agg(F.min("value").alias("value"), sends.alias("changed"))
        round_no = 0
        changes, info = _write_round(store, 0, seed.withColumn("parent", _no_number()), only_changed=False)
        n_changed = info.changed
    else:
        round_no, changes = resumed
        n_changed = changes.where("changed").count()
    if max_rounds is not None and round_no >= max_rounds or n_changed == 0:
        return _stored_state(store, states, round_no).select("id", "value")

    cached, hubs, partitions = prepare_edges(edges, combine, partitions)
    floor = None
    if detect_negative_cycles:
        floor = cached.agg(F.sum(F.least(F.col("w"), F.lit(0)).cast("decimal(38,0)"))).first()[0] or 0
    state = _first_state(_stored_state(store, states, round_no), cached)
    held = [state]
    first_round = round_no
    try:
        while n_changed > 0 and (max_rounds is None or round_no < max_rounds):
            if stop_after_rounds is not None and round_no - first_round >= stop_after_rounds:
                return None
            if max_rounds is None and max_unbounded_rounds is not None and round_no >= max_unbounded_rounds:
                raise RuntimeError(f"no convergence within {max_unbounded_rounds} rounds")
            offers = _frontier_offers(changes.where("changed"), cached, hubs, n_changed, partitions, broadcast_rows)
            round_no += 1
            senders = detect_negative_cycles and round_no >= FIRST_SENDER_ROUND
            state = _improved(state, offers, senders).persist(StorageLevel.MEMORY_AND_DISK)
            held.append(state)
            changes, info = _write_round(store, round_no, state)
            n_changed = info.changed
            if (round_no - first_round) % ROUNDS_PER_STATE == 0 and n_changed > 0:
                state = _held(states.write(round_no, state.select("id", "value", "parent")))
                held.append(state)
                state.count()
            # A cached table is needed until the next one is complete.
            while len(held) > 1:
                held.pop(0).unpersist()
            if detect_negative_cycles and n_changed > 0 and (
                round_no >= info.reached
                or (info.least is not None and info.least < floor)
                or (round_no >= FIRST_POINTER_CHECK and round_no & (round_no - 1) == 0
                    and _parents_form_a_cycle(spark, state.where("value IS NOT NULL"), info.reached,
                                              f"{store.root}/pointers-{round_no}"))
            ):
                raise NegativeCycleError(
                    f"distances still fall in round {round_no}: a negative-weight cycle is reachable"
                )
        return states.write(round_no, state.select("id", "value", "parent")).where("value IS NOT NULL").select("id", "value")
    finally:
        for table in (cached, *held):
            table.unpersist()
