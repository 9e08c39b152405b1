"""Parcels tied together by multi-parcel transactions (portfolio sales, assemblages).

The graph has a node per (state, parcel) of current transaction links and
connects parcels that share a transaction. Writing every pair of a
transaction's parcels would be quadratic in its size, so each transaction
contributes a star instead: every parcel links to the transaction's smallest
parcel, which gives the same components with one edge per link.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelflow.functions.codes import STATE
from parcelflow.operators.components import connected_components
from parcelflow.plans import hedonics as h

Tables = Mapping[str, DataFrame]


def star_edges(members: DataFrame, group: str, node: str) -> DataFrame:
    """Edges ``(src, dst)`` of ``(state, node)`` pairs, linking each node of a group to the group's least."""
    least = members.groupBy(STATE, group).agg(F.min(node).alias("_hub"))
    edges = members.join(least, [STATE, group], "inner").where(F.col(node) != F.col("_hub"))
    ends = [F.struct(STATE, F.col(name).alias(node)).alias(end) for name, end in ((node, "src"), ("_hub", "dst"))]
    return edges.select(*ends).distinct()


def multi_parcel_groups(tables: Tables) -> DataFrame:
    """Per parcel in a component of two or more: the component's least parcel and its size."""
    links = h.latest_link(tables).where(F.col("import_parcel_id").isNotNull())
    members = links.select(STATE, "trans_id", "import_parcel_id").distinct()
    labels = connected_components(star_edges(members, "trans_id", "import_parcel_id"))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("n_parcels"))
    return labels.join(sizes, "label", "inner").select(
        F.col(f"node.{STATE}").alias(STATE),
        F.col("node.import_parcel_id").alias("import_parcel_id"),
        F.col("label.import_parcel_id").alias("group_id"),
        "n_parcels",
    )
