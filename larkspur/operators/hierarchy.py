"""Bill of materials: heights, rolled-up costs and leaf quantities over a part DAG.

Parts resolve bottom-up, one level per round (Kahn's algorithm on the
reversed edges).  Every open part carries the number of its edges that still
wait for a child and the cost summed so far.  A round joins only the newest
level with its edges and adds the result to the parents, so each edge is
aggregated once, whatever the depth.  Each round's table is written to the
checkpoint folder, which cuts the lineage.  Parts on a cycle, or above one,
never resolve; they are reported at the height cap.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from larkspur.session import FileSystem, scratch_dir

# Highest reported height; parts on or above a cycle get it.
MAX_HEIGHT = 100


class _Levels:
    """Per-round results appended to one table, with the round in a ``level`` column.

    Writing each round cuts the lineage: later rounds read files, not
    ever-growing plans, so a lost executor never recomputes earlier rounds.
    """

    def __init__(self, spark, label: str):
        self.spark = spark
        self.root = scratch_dir(spark, label)

    def add(self, k: int, df: DataFrame) -> bool:
        """Append round ``k``; return whether it had any row (counted while writing)."""
        seen = Observation(f"level-{k}")
        (df.withColumn("level", F.lit(k)).observe(seen, F.count(F.lit(1)).alias("rows"))
         .write.mode("append").parquet(self.root))
        return seen.get["rows"] > 0

    def add_levels(self, df: DataFrame, ks: list[int]) -> dict[int, int]:
        """Append rows of several rounds (``level`` column set); return rows per round."""
        seen = Observation(f"levels-{ks[0]}")
        counted = df.observe(seen, *[F.count_if(F.col("level") == k).alias(str(k)) for k in ks])
        counted.write.mode("append").parquet(self.root)
        return {k: seen.get[str(k)] for k in ks}

    def level(self, k: int) -> DataFrame:
        return self.all().where(F.col("level") == k)

    def all(self) -> DataFrame:
        return self.spark.read.parquet(self.root)


def _written(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once to the checkpoint folder and read it back (reused every round)."""
    path = scratch_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


# Edges are stored anew without those already used once at most this share of them is left.
EDGES_LEFT = 0.5
# Up to this many edges are quicker to read again than to store anew.
FEW_EDGES = 1_000_000


def _resolve(nodes: DataFrame, edges: DataFrame, max_level: int | None = None) -> DataFrame:
    """(id, costs, level) of every part that reaches no cycle, up to ``max_level``.

    ``nodes`` holds each part once: its id and any number of own costs, which
    are rolled up side by side under their names.  ``edges`` (pid, spid,
    number) has only parents from ``nodes``.  A cost is null when any input is.
    An edge is used once, when its child resolves.  Used edges are dropped
    whenever they make up half of those stored, so the upper levels, which are
    small, don't read the edges of the lower ones again.
    """
    spark = nodes.sparkSession
    files = FileSystem(spark)
    root, edge_root = scratch_dir(spark, "part-levels"), scratch_dir(spark, "part-edges")
    costs = [c for c in nodes.columns if c != "id"]
    key = nodes.schema["id"].dataType.simpleString()
    columns = ", ".join([f"id {key}", "waiting bigint", *(f"`{c}` bigint" for c in costs)])

    def store_edges(rows: DataFrame, level: int) -> tuple[DataFrame, int]:
        seen = Observation(f"edges-{level}")
        rows.observe(seen, F.count(F.lit(1)).alias("rows")).write.parquet(f"{edge_root}/{level}")
        return spark.read.schema(edges.schema).parquet(f"{edge_root}/{level}"), seen.get["rows"]

    def write(state: DataFrame, level: int) -> tuple[bool, int]:
        """Store a round, resolved parts apart from open ones; whether another can add any, and the edges still to use."""
        seen = Observation(f"level-{level}")
        counts = [F.count_if(F.col("waiting") == 0).alias("done"), F.count_if(F.col("waiting") > 0).alias("open"),
                  F.coalesce(F.sum("waiting"), F.lit(0)).alias("edges")]
        (state.observe(seen, *counts).withColumn("done", (F.col("waiting") == 0).cast("int"))
         .write.partitionBy("done").parquet(f"{root}/level={level}"))
        return seen.get["done"] > 0 and seen.get["open"] > 0, seen.get["edges"]

    def read(level: int, done: int) -> DataFrame:
        return spark.read.schema(columns).parquet(f"{root}/level={level}/done={done}")

    def total(cost: str) -> Column:
        """Cost of the children that resolved; null when any of them, or its number, is unknown."""
        each = F.col("number") * F.col(cost)
        return F.when(F.count(each) == F.count(F.lit(1)), F.sum(each))

    left, stored = store_edges(edges, 1)
    waiting = left.groupBy(F.col("pid").alias("id")).agg(F.count(F.lit(1)).alias("waiting"))
    level = stored_at = 1
    more, unused = write(nodes.join(waiting, "id", "left").select(
        "id", F.coalesce("waiting", F.lit(0)).alias("waiting"), *(F.col(c).cast("bigint").alias(c) for c in costs)), level)
    while more and level != max_level:
        gained = (left.join(read(level, 1).drop("waiting").withColumnRenamed("id", "spid"), "spid")
                  .groupBy(F.col("pid").alias("id"))
                  .agg(F.count(F.lit(1)).alias("arrived"), *(total(c).alias(f"{c}_added") for c in costs)))
        more, unused = write(read(level, 0).join(gained, "id", "left").select(
            "id", (F.col("waiting") - F.coalesce("arrived", F.lit(0))).alias("waiting"),
            *(F.when(F.col("arrived").isNull(), F.col(c)).otherwise(F.col(c) + F.col(f"{c}_added")).alias(c)
              for c in costs)), level + 1)
        files.delete_own(f"{root}/level={level}/done=0")
        level += 1
        if more and stored > FEW_EDGES and unused <= EDGES_LEFT * stored:
            # An edge is still to be used exactly if its child resolved just now or is open.
            ahead = read(level, 1).select("id").union(read(level, 0).select("id")).withColumnRenamed("id", "spid")
            left, stored = store_edges(left.join(ahead, "spid", "left_semi").select(edges.columns), level)
            files.delete_own(f"{edge_root}/{stored_at}")
            stored_at = level
    files.delete_own(edge_root)
    return spark.read.schema(f"{columns}, level int, done int").parquet(root).where("done = 1").select("id", *costs, "level")


def _rolled_up(nodes: DataFrame, edges: DataFrame, max_height: int) -> DataFrame:
    """(id, height, costs) for every part of ``nodes``, with all its own costs rolled up."""
    costs = [c for c in nodes.columns if c != "id"]
    known = edges.select("pid", "spid", "number").join(nodes.select(F.col("id").alias("pid")), "pid", "left_semi")
    missing = known.select(F.col("spid").alias("id")).distinct().join(nodes, "id", "left_anti")
    resolved = _resolve(nodes.unionByName(missing, allowMissingColumns=True), known, max_height - 1)
    return (nodes.select("id").join(resolved, "id", "left")
            .select("id", F.coalesce("level", F.lit(max_height)).cast("int").alias("height"), *costs))


def part_costs(parts: DataFrame, edges: DataFrame, max_height: int = MAX_HEIGHT) -> DataFrame:
    """(id, height, cost) for every part of ``parts``.

    A part that is no edge's pid has height 1 and costs its own cost.  A
    child missing from ``parts`` is a leaf of height 1 with unknown cost.
    Otherwise height is 1 + the tallest child and cost is own cost plus
    number x child cost over every edge (repeated edges count each time).
    Cost is null when any input on the way is null, and for parts at the
    height cap (on or above a cycle, or deeper than the cap).
    """
    return _rolled_up(parts.select("id", "cost").dropDuplicates(["id"]), edges, max_height)


def reprice(parts: DataFrame, prices: DataFrame) -> DataFrame:
    """``parts`` with the own costs of ``prices`` (id, cost) where it names them, and the cost before as ``old_cost``.

    A new cost may be null, which makes it unknown.  Of several new costs for one id the greatest counts.
    """
    new = prices.groupBy("id").agg(F.max("cost").alias("__new"), F.lit(True).alias("__asked"))
    cost = F.when(F.col("__asked"), F.col("__new")).otherwise(F.col("cost")).cast(parts.schema["cost"].dataType)
    return parts.join(new, "id", "left").select(
        *(cost.alias(c) if c == "cost" else F.col(c) for c in parts.columns), F.col("cost").alias("old_cost"))


def costs_before_and_after(repriced: DataFrame, edges: DataFrame, max_height: int = MAX_HEIGHT) -> DataFrame:
    """(id, height, cost, old_cost): the rolled-up costs of :func:`reprice`'s parts, both found in one walk up the levels."""
    return _rolled_up(repriced.select("id", "cost", "old_cost").dropDuplicates(["id"]), edges, max_height)


def lookup_costs(requested: DataFrame, costs: DataFrame) -> DataFrame:
    """(id, cost, found) per distinct requested id, from a stored cost table."""
    known = costs.select("id", "cost", F.lit(True).alias("__found"))
    return (requested.select("id").distinct().join(known, "id", "left")
            .select("id", "cost", F.col("__found").isNotNull().alias("found")))


def acyclic_nodes(edges: DataFrame) -> DataFrame:
    """Ids of the edge graph from which no cycle can be reached."""
    nodes = edges.select(F.col("pid").alias("id")).union(edges.select(F.col("spid").alias("id"))).distinct()
    return _resolve(nodes, edges.select("pid", "spid")).select("id")


def _path_totals(edges: DataFrame, starts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Every (start, reached part) with the summed product of numbers over all arc paths.

    ``starts`` holds the ids to walk from (column ``id``); they must reach no
    cycle.  Returns (rows with level > 0 of root_id, node, qty, has_null;
    the written edges' parents), one aggregation per step, so the frontier
    never lists paths, only (start, part) pairs.
    """
    spark = edges.sparkSession
    e = _written(edges.select("pid", "spid", "number"), "path-edges")
    parents = e.select(F.col("pid").alias("id")).distinct()
    steps = _Levels(spark, "path-steps")
    steps.add(0, starts.select(F.col("id").alias("root_id"), F.col("id").alias("node"),
                               F.lit(1).cast("bigint").alias("qty"),
                               F.lit(False).alias("has_null")))

    def expand(frontier: DataFrame, k: int) -> DataFrame:
        # Parts without children drop out of the inner join by themselves.
        return (frontier.join(e, frontier["node"] == e["pid"])
                .select("root_id", F.col("spid").alias("node"),
                        (F.col("qty") * F.col("number")).alias("qty"),
                        (F.col("has_null") | F.col("number").isNull()).alias("has_null"))
                .groupBy("root_id", "node")
                .agg(F.sum("qty").alias("qty"), F.max("has_null").alias("has_null"))
                .withColumn("level", F.lit(k)))

    # Two steps per job: the second step is planned on top of the first.
    k = 1
    while True:
        first = expand(steps.level(k - 1).drop("level"), k)
        second = expand(first.drop("level"), k + 1)
        rows = steps.add_levels(first.unionByName(second), [k, k + 1])
        if min(rows.values()) == 0:
            break
        k += 2
    return steps.all().where(F.col("level") > 0), parents


def _fold_paths(rows: DataFrame, target: str) -> DataFrame:
    return (rows.groupBy("root_id", F.col("node").alias(target))
            .agg(F.sum("qty").alias("qty"), F.max("has_null").alias("has_null"))
            .select("root_id", target,
                    F.when(F.col("has_null"), F.lit(None)).otherwise(F.col("qty"))
                    .cast("bigint").alias("quantity")))


def leaf_quantities(edges: DataFrame) -> DataFrame:
    """(root_id, leaf_id, quantity): units of each leaf in one unit of each root.

    Roots are pids that are nobody's child; leaves are ids that are nobody's
    parent.  Quantities are summed over all arc paths (repeated edges are
    separate arcs), multiplied along each path; a null number on any path
    makes the quantity null.  Roots that can reach a cycle give no rows.
    """
    e = edges.select("pid", "spid", "number")
    parents = e.select(F.col("pid").alias("id")).distinct()
    children = e.select(F.col("spid").alias("id")).distinct()
    safe = acyclic_nodes(e)
    roots = parents.join(children, "id", "left_anti").join(safe, "id", "left_semi")
    rows, written_parents = _path_totals(e, roots)
    leaves = rows.join(written_parents.withColumnRenamed("id", "node"), "node", "left_anti")
    return _fold_paths(leaves, "leaf_id")


def where_used(edges: DataFrame) -> DataFrame:
    """(part_id, assembly_id, quantity): every assembly that contains a part, directly or
    through sub-assemblies, with the units of the part in one unit of the assembly.

    Assemblies that can reach a cycle give no rows; a null number on any path
    makes the quantity null.
    """
    e = edges.select("pid", "spid", "number")
    safe = acyclic_nodes(e)
    assemblies = e.select(F.col("pid").alias("id")).distinct().join(safe, "id", "left_semi")
    rows, _ = _path_totals(e, assemblies)
    return (_fold_paths(rows, "part_id")
            .select("part_id", F.col("root_id").alias("assembly_id"), "quantity"))


def _least_above(arcs: DataFrame, root: str) -> DataFrame:
    """(id, least): the smallest id among each part and all parts that contain it."""
    spark = arcs.sparkSession
    files = FileSystem(spark)
    state = (arcs.select(F.explode(F.array("pid", "spid")).alias("id")).distinct()
             .withColumn("least", F.col("id")))
    schema, step = state.schema, 0
    while True:
        offers = (arcs.join(state.withColumnRenamed("id", "pid"), "pid")
                  .groupBy(F.col("spid").alias("id")).agg(F.min("least").alias("offer")))
        seen = Observation(f"step-{step}")
        (state.join(offers, "id", "left")
         .observe(seen, F.count_if(F.col("offer") < F.col("least")).alias("changed"))
         .select("id", F.least("least", "offer").alias("least"))
         .write.parquet(f"{root}/{step}"))
        state = spark.read.schema(schema).parquet(f"{root}/{step}")
        if step:
            files.delete_own(f"{root}/{step - 1}")
        if not seen.get["changed"]:
            return state
        step += 1


def _reversed(arcs: DataFrame) -> DataFrame:
    return arcs.select(F.col("spid").alias("pid"), F.col("pid").alias("spid"))


def part_loops(edges: DataFrame) -> DataFrame:
    """(id, loop_id, loop_size) of every part that contains itself through its subparts.

    Parts that reach each other form one loop, named after its smallest id.
    Parts that only lie above or below loops are taken off first.  Then every
    part learns the smallest id above and below it.  All parts of a loop agree on
    both, so edges between parts that differ are dropped, until none differ;
    what is left are the loops.
    """
    arcs = edges.select("pid", "spid").where("pid IS NOT NULL AND spid IS NOT NULL").distinct()
    for _ in range(2):  # the second time upside down, which also turns the edges back
        loose = acyclic_nodes(arcs)
        for end in ("pid", "spid"):
            arcs = arcs.join(loose.withColumnRenamed("id", end), end, "left_anti")
        arcs = _written(_reversed(arcs), "loop-edges")
    while True:
        spark = arcs.sparkSession
        above = _least_above(arcs, scratch_dir(spark, "loops-above")).withColumnRenamed("least", "above")
        below = _least_above(_reversed(arcs), scratch_dir(spark, "loops-below")).withColumnRenamed("least", "below")
        marks = above.join(below, "id").select("id", F.struct("above", "below").alias("mark"))
        marked = (arcs.join(marks.toDF("pid", "from"), "pid").join(marks.toDF("spid", "to"), "spid"))
        if marked.where(F.col("from") != F.col("to")).isEmpty():
            sizes = above.groupBy("above").agg(F.count(F.lit(1)).alias("loop_size"))
            return above.join(sizes, "above").select("id", F.col("above").alias("loop_id"), "loop_size")
        arcs = _written(marked.where(F.col("from") == F.col("to")).select("pid", "spid"), "loop-edges")
