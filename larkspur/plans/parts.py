"""Parts jobs over bom_parts(id, cost) and bom_edges(pid, spid, number)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.operators import hierarchy as ops
from larkspur.session import scratch_dir
from larkspur.sources.files import read_table
from larkspur.sources.store import TableStore


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def rollup_costs(store: TableStore, parts: DataFrame, edges: DataFrame) -> DataFrame:
    """Compute (id, height, cost) for every part and store it as the cost table."""
    store.write("part_costs", ops.part_costs(parts, edges))
    return store.read("part_costs")


def part_cost_rollup(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    store = TableStore(spark, store_root or scratch_dir(spark, "part-costs"))
    return rollup_costs(store, _t(spark, data_dir, "bom_parts"), _t(spark, data_dir, "bom_edges"))


def reprice_parts(store: TableStore, parts: DataFrame, edges: DataFrame, prices: DataFrame) -> DataFrame:
    """Give parts new own costs and report (id, old_cost, new_cost) of every part whose rolled-up cost changes.

    ``prices`` holds (id, cost).  One commit stores the part table, the cost
    table for lookups, the report, and per requested id whether it is a part.
    """
    store.write("repriced", ops.reprice(parts, prices))
    repriced = store.read("repriced")
    store.write("costs_before_and_after", ops.costs_before_and_after(repriced, edges))
    costs = store.read("costs_before_and_after")
    store.commit(replace={
        "bom_parts": repriced.drop("old_cost"),
        "part_costs": costs.drop("old_cost"),
        "price_changes": (costs.where("NOT (cost <=> old_cost)")
                          .select("id", "old_cost", F.col("cost").alias("new_cost"))),
        "price_requests": ops.lookup_costs(prices, repriced).select("id", "found")})
    return store.read("price_changes")


def part_explosion_quantities(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.leaf_quantities(_t(spark, data_dir, "bom_edges"))


def part_where_used(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.where_used(_t(spark, data_dir, "bom_edges"))


def part_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parts that contain themselves, grouped by loop, so that the bill of materials can be repaired."""
    return ops.part_loops(_t(spark, data_dir, "bom_edges"))
