"""Linked sales and ownership networks of the register, found as connected components.

Links are expressed as stars (every member of a group linked to the group's
smallest member), so the edge list grows linearly with the register even when
one deed, parcel or owner has thousands of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelprep.operators.graph import connected_components, star_edges
from panelprep.sources.feeds import read_property_sales


def duplicate_sale_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales linked, directly or through others, by a shared deed or the same parcel, day and price."""
    sales = read_property_sales(spark, tables_dir).select(
        "unique_id", "legal_reference", "parcel_id", F.to_date("sale_date").alias("_day"), "sale_price")
    edges = star_edges(sales, "unique_id", ["legal_reference"]).unionByName(
        star_edges(sales, "unique_id", ["parcel_id", "_day", "sale_price"]))
    comp = connected_components(edges)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return (comp.join(sizes, "component")
            .select(F.col("node").alias("unique_id"), F.col("component").alias("cluster_id"), "cluster_size"))


def ownership_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parcels grouped into ownership networks through shared owner names, however long the chain."""
    owned = (read_property_sales(spark, tables_dir)
             .where(F.col("owner_name").isNotNull() & F.col("parcel_id").isNotNull())
             .select("parcel_id", "owner_name").distinct())
    edges = star_edges(owned, "parcel_id", ["owner_name"])
    comp = connected_components(edges, nodes=owned.select(F.col("parcel_id").alias("node")))
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("group_parcels"))
    return (comp.join(sizes, "component")
            .select(F.col("node").alias("parcel_id"), F.col("component").alias("group_id"), "group_parcels"))


# Reachability closure in DuckDB: every node takes the smallest node it can reach.
DUPLICATE_SALE_CLUSTERS_SQL = """WITH RECURSIVE s AS (
  SELECT unique_id, legal_reference, parcel_id, CAST(sale_date AS DATE) AS day, sale_price FROM property_sales
), e AS (
  SELECT a.unique_id AS x, b.unique_id AS y FROM s a JOIN s b
    ON a.legal_reference = b.legal_reference AND a.unique_id <> b.unique_id
  UNION
  SELECT a.unique_id, b.unique_id FROM s a JOIN s b
    ON a.parcel_id = b.parcel_id AND a.day = b.day AND a.sale_price = b.sale_price AND a.unique_id <> b.unique_id
), reach(node, label) AS (
  SELECT x, x FROM e
  UNION
  SELECT e.y, r.label FROM reach r JOIN e ON r.node = e.x
), comp AS (SELECT node, min(label) AS cluster_id FROM reach GROUP BY node)
SELECT node AS unique_id, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS cluster_size FROM comp"""

OWNERSHIP_GROUPS_SQL = """WITH RECURSIVE o AS (
  SELECT DISTINCT parcel_id, owner_name FROM property_sales WHERE owner_name IS NOT NULL AND parcel_id IS NOT NULL
), e AS (
  SELECT a.parcel_id AS x, b.parcel_id AS y FROM o a JOIN o b ON a.owner_name = b.owner_name
), reach(node, label) AS (
  SELECT x, x FROM e
  UNION
  SELECT e.y, r.label FROM reach r JOIN e ON r.node = e.x
), comp AS (SELECT node, min(label) AS group_id FROM reach GROUP BY node)
SELECT node AS parcel_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_parcels FROM comp"""
