"""Connected components of dealers linked by a shared name or branch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlot.functions.sales import normalize_text, row_count, sum_or_zero
from starlot.operators.components import find_linked_components
from starlot.operators.joins import lookup
from starlot.schemas import DEALER
from starlot.sources.dataset import Dataset
from starlot.storage.scratch import materialize


def dealer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve dealer ids to businesses by transitively linking ids that have ever shared a name.

    Name matching ignores ASCII case and leading or trailing spaces. The group id is the group's smallest dealer id.
    """
    data = Dataset(spark, data_dir)
    rows = (
        data.sales()
        .select(DEALER.attributes)
        .unionByName(data.stored_dimension(DEALER).select(DEALER.attributes))
    )
    pairs = rows.filter(F.col("dealer_id") != "").distinct()
    names = materialize(
        pairs.select("dealer_id", normalize_text("dealer_name").alias("plain_name"))
    )
    dealers = find_linked_components(names, "dealer_id", "plain_name")
    groups = dealers.groupBy("component").agg(
        F.min("dealer_id").alias("group_id"), row_count("group_size")
    )
    return lookup(dealers, groups, ["component"]).drop("component")


def dealer_branch_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group dealers connected by shared branches, and report each network's size and revenue.

    The network id is the network's smallest dealer id.
    """
    sales = (
        Dataset(spark, data_dir)
        .sales()
        .filter((F.col("dealer_id") != "") & (F.col("branch_id") != ""))
    )
    edges = materialize(
        sales.groupBy("dealer_id", "branch_id").agg(
            sum_or_zero("revenue").alias("revenue")
        )
    )
    dealers = find_linked_components(edges, "dealer_id", "branch_id")
    sizes = dealers.groupBy("component").agg(
        F.min("dealer_id").alias("network_id"), row_count("network_dealers")
    )
    totals = (
        lookup(edges, dealers, ["dealer_id"])
        .groupBy("component")
        .agg(
            F.count_distinct("branch_id").alias("network_branches"),
            F.sum("revenue").alias("network_revenue"),
        )
    )
    networks = materialize(sizes.join(totals, "component"))
    return lookup(dealers, networks, ["component"]).drop("component")
