"""Families of product groups linked through shared brand-packs (connected components)."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from recoflow.operators.components import connected_components


def brand_pack_components(products: DataFrame) -> DataFrame:
    """Per product group: the smallest group id of its component, and the component size."""
    groups = products.where(F.col("HIGH_pid").isNotNull())
    pairs = groups.where(F.col("brand_pack").isNotNull()).select("HIGH_pid", "brand_pack").distinct()
    # A pack links all its groups to the smallest of them.
    hubs = pairs.groupBy("brand_pack").agg(F.min("HIGH_pid").alias("hub"))
    linked = connected_components(pairs.join(hubs, "brand_pack"), "HIGH_pid", "hub")
    labels = (groups.select("HIGH_pid").distinct()
              .join(linked.withColumnRenamed("node", "HIGH_pid"), "HIGH_pid", "left")
              .select("HIGH_pid", F.coalesce("component", "HIGH_pid").alias("component")))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "component").select("HIGH_pid", "component", "size")
