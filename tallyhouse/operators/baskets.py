"""Products that are bought together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.operators.lines import completed_lines
from tallyhouse.sources import store
from tallyhouse.sources.tables import Source


def _pairs(items: Column) -> Column:
    """Each pair of a sorted basket once, the smaller id first."""
    return F.flatten(
        F.transform(
            items,
            lambda a, i: F.transform(F.slice(items, i + 2, F.size(items)), lambda b: F.struct(a.alias("a"), b.alias("b"))),
        )
    )


def frequently_bought_together(src: Source, companions: int = 5) -> DataFrame:
    """The first ``companions`` products by the number of completed orders shared with each product.

    ``lift`` compares the shared orders with those expected if the two were bought independently.
    Pairs are formed within one order, which has few lines, and each pair is counted once and then
    turned round. The rank keeps five rows per product before its rows meet in one task.
    """
    baskets = store.materialize(
        completed_lines(src)
        .select("order_id", "product_id")
        .join(src.products.select("product_id"), "product_id", "left_semi")
        .groupBy("order_id")
        .agg(F.sort_array(F.collect_set("product_id")).alias("items"))
    )
    held = baskets.select(F.explode("items").alias("id")).groupBy("id").agg(F.count(F.lit(1)).alias("n"))
    joint = baskets.select(F.explode(_pairs(F.col("items"))).alias("p")).groupBy("p.a", "p.b").agg(F.count(F.lit(1)).alias("joint_orders"))
    pair = lambda one, other: F.struct(F.col(one).alias("product_id"), F.col(other).alias("companion_id"))
    both_ways = joint.select(F.explode(F.array(pair("a", "b"), pair("b", "a"))).alias("p"), "joint_orders").select("p.*", "joint_orders")
    rank = F.row_number().over(Window.partitionBy("product_id").orderBy(F.desc("joint_orders"), "companion_id"))
    top = both_ways.withColumn("companion_rank", rank).where(F.col("companion_rank") <= companions)
    lift = F.col("joint_orders").cast("double") * baskets.count() / (F.col("n_product").cast("double") * F.col("n_companion"))
    return (
        top.join(held.select(F.col("id").alias("product_id"), F.col("n").alias("n_product")), "product_id")
        .join(held.select(F.col("id").alias("companion_id"), F.col("n").alias("n_companion")), "companion_id")
        .select("product_id", "companion_rank", "companion_id", "joint_orders", lift.alias("lift"))
    )
