"""Group incidence matrix rows that differ only in shingles unique to one document.

Pages generated from one template are a typical case: shared boilerplate plus some unique words. Their shingle sets
differ, but each has the same overlap with every other row. Only one representative per group enters the matrix
multiplication, so the cost of a template is bounded by its number of variants rather than its number of documents.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlot.llm.incidence import min_overlap
from starlot.operators.joins import lookup
from starlot.operators.sizes import hot_keys_from_counts, fits_broadcast
from starlot.storage.scratch import materialize

_GROUP_COLUMNS = ["anchor", "size", "shared", "profile"]


class EquivalentRowGroups:
    """Groups ``find_candidate_rows`` output by size and shared columns. The minimum key is each group's leader."""

    def __init__(self, rows: DataFrame):
        self._columns = rows.columns
        self._rows = materialize(
            rows.withColumns(
                {"shared": F.size("columns"), "profile": F.xxhash64("columns")}
            )
        )
        groups = self._rows.groupBy(_GROUP_COLUMNS).agg(
            F.min("key").alias("leader"),
            F.sum("weight").alias("total"),
            F.count("*").alias("members"),
        )
        self._groups = materialize(groups.filter("members > 1"))
        self._hot = hot_keys_from_counts(self._groups, _GROUP_COLUMNS, "members")

    def leaders(self) -> DataFrame:
        """Return singleton rows and group leaders, with each leader assigned its group's total weight."""
        leader_rows = lookup(
            self._rows, self._groups, _GROUP_COLUMNS, self._hot
        ).filter("key = coalesce(leader, key)")
        weighted = leader_rows.withColumn(
            "weight", F.coalesce("total", "weight")
        ).select(self._columns)
        return weighted if fits_broadcast(self._groups) else materialize(weighted)

    def share_out(self, links: DataFrame, threshold: Fraction) -> DataFrame:
        """Return the leaders' ``links`` (``key``, ``label``, ``links``) plus those propagated to group members.

        Members of a group may not meet the similarity threshold with each other. In that case they are connected only
        if their leader has an external link.
        """
        external_links = links.groupBy(F.col("key").alias("leader")).agg(
            F.sum("links").alias("outward")
        )
        is_mutual = F.col("shared") >= min_overlap(
            F.col("size"), 2 * threshold / (1 + threshold)
        )
        groups = (
            self._groups.join(external_links, "leader", "left")
            .fillna({"outward": 0})
            .withColumn("mutual", is_mutual)
        )
        members = lookup(
            self._rows,
            materialize(groups.filter("mutual OR outward > 0")),
            _GROUP_COLUMNS,
            self._hot,
        )
        links_expr = (
            "if(key = leader, 0, outward) + if(mutual, total - weight, 0) AS links"
        )
        return links.unionByName(
            members.filter("leader IS NOT NULL").selectExpr(
                "key", "leader AS label", links_expr
            )
        )
