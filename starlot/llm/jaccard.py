"""Exact Jaccard similarity self-join on word shingles, implemented as a blocked sparse matrix product.

Given the document-shingle incidence matrix A, A times its transpose holds all pairwise overlaps. The full product is
never materialized:

1. Documents with identical shingle sets are collapsed into one weighted row, and ``incidence`` prunes the rows and
   columns that cannot contribute. Rows that are identical after pruning are also collapsed (see ``twins``).
2. Rows with the same anchor form a family, which is split into blocks of bounded size.
3. Two blocks are multiplied only if their row sizes are compatible and their rows' prefixes share a column. These are
   the lossless size and prefix filters of Bayardo, Ma and Srikant (2007) and Xiao, Wang, Lin and Yu (2008).
4. The rows that pass both filters form a tile, whose overlaps are counted exactly and reduced to one row per document.
5. The groups found in different tiles are merged into connected components.
"""

from __future__ import annotations

from fractions import Fraction
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlot.llm.documents import KeyedDocuments
from starlot.llm.incidence import (
    summarize_shingle_sets,
    min_overlap,
    find_candidate_rows,
)
from starlot.llm.tasks import map_groups
from starlot.llm.tiles import link_tile
from starlot.llm.twins import EquivalentRowGroups
from starlot.operators.components import find_linked_components
from starlot.operators.joins import lookup
from starlot.operators.sizes import hot_keys_from_counts
from starlot.storage.scratch import materialize

# Approximate block size limits in rows and entries; whichever is reached first applies.
BLOCK_ROWS, BLOCK_ENTRIES = 1024, 1 << 18


def jaccard_join(docs: DataFrame, width: int = 5, threshold: float = 0.75) -> DataFrame:
    """Cluster similar documents, returning ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for each row.

    A document's shingles are the distinct ``width``-word n-grams of its full text after ASCII lowercasing; a shorter
    text yields one shingle. Two documents are linked if their Jaccard similarity is at least ``threshold`` (inclusive).
    ``component_id`` is the smallest id in the connected component, and ``n_links`` counts directly linked documents,
    including exact duplicates. Shingles are compared by 56-bit hash.

    Null or blank text has no shingles and no links. Each row is a separate document, so duplicate rows link to each
    other. ``component_id`` is null only if all ids in the component are null. Empty input produces empty output. Other
    columns are ignored.
    """
    keyed = KeyedDocuments(docs.select("doc_id", "text"))
    return _run_jaccard_join(keyed, width, threshold, count_links=True).select(
        "doc_id", "n_shingles", "component_id", "n_links"
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.75
) -> DataFrame:
    """Keep the row with the smallest id in each ``jaccard_join`` component, preserving all columns.

    Texts without words have no links and are retained. Rows that are identical in every column are deduplicated.
    """
    keyed = KeyedDocuments(docs)
    representatives = _run_jaccard_join(
        keyed, width, threshold, count_links=False
    ).filter("key = component_key")
    return keyed.take(
        representatives.select("key", F.lit(1).alias("copies")).distinct()
    )


def _run_jaccard_join(
    keyed: KeyedDocuments, width: int, threshold: float, count_links: bool
) -> DataFrame:
    min_jaccard = Fraction(threshold).limit_denominator(10_000)
    if not 0 < min_jaccard <= 1 or width < 1:
        raise ValueError(
            "The threshold must be above 0 and at most 1, and a shingle needs at least one word."
        )
    docs = keyed.select("text")
    summaries = materialize(summarize_shingle_sets(docs, width))
    first_doc = F.min(
        F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", "key")
    ).alias("first")
    classes = (
        summaries.filter("size > 0")
        .groupBy("fingerprint", "size")
        .agg(first_doc, F.count("*").alias("weight"))
    )
    classes = materialize(classes.withColumn("key", F.col("first.key")))

    row_groups = EquivalentRowGroups(
        find_candidate_rows(docs, summaries, classes, width, min_jaccard)
    )
    # Rows within half the maximum distance of a pivot form a clique; rows within the full distance are connected.
    rows, core_links = _split_off_cores(
        row_groups.leaders(), (1 + min_jaccard) / 2 if count_links else min_jaccard
    )
    tiles = _tiles(rows, min_jaccard)
    tile_links = map_groups(
        tiles,
        ["left", "right"],
        partial(link_tile, threshold=min_jaccard),
        core_links.schema,
    )
    links = row_groups.share_out(
        materialize(tile_links.unionByName(core_links)), min_jaccard
    )
    components = _find_components(materialize(links), classes)

    assignments = classes.join(components, "key", "left").selectExpr(
        "fingerprint",
        "coalesce(root, first) AS root",
        "weight - 1 + coalesce(links, 0) AS n_links",
    )
    hot_keys = hot_keys_from_counts(classes, ["fingerprint"], "weight")
    with_words = lookup(
        summaries.filter("size > 0").drop("frequent"),
        assignments,
        ["fingerprint"],
        hot_keys,
    ).selectExpr(
        "key",
        "doc_id",
        "size AS n_shingles",
        "root.key AS component_key",
        "root.doc_id AS component_id",
        "n_links",
    )
    without_words = summaries.filter("size = 0").selectExpr(
        "key",
        "doc_id",
        "size AS n_shingles",
        "key AS component_key",
        "doc_id AS component_id",
        "0L AS n_links",
    )
    return with_words.unionByName(without_words)


def _block_counts(rows: DataFrame, group_col: str, *extra_aggs: Column) -> DataFrame:
    """Return each group's row count (``members``), its required number of ``blocks``, and any ``extra_aggs``."""
    n_blocks = F.ceil(
        F.greatest(F.count("*") / BLOCK_ROWS, F.sum("size") / BLOCK_ENTRIES)
    )
    return rows.groupBy(group_col).agg(
        F.count("*").alias("members"), n_blocks.alias("blocks"), *extra_aggs
    )


def _select_pivots(rows: DataFrame) -> DataFrame:
    """Map each anchor to the pivot of the largest multi-block family whose pivot contains that anchor, if any.

    A family's pivot is its row with the highest ``commonness``. Near-duplicates that lack the family's anchor and use
    the next one instead are therefore still assigned the same pivot.
    """
    anchors = materialize(
        _block_counts(
            rows, "anchor", F.expr("max(struct(commonness, key)).key AS pivot")
        )
    )
    candidates = rows.selectExpr(
        "key AS pivot", "size AS pivot_size", "columns AS pivot_columns"
    )
    large_families = materialize(
        anchors.filter("blocks > 1")
        .select("pivot", "members")
        .join(candidates, "pivot")
    )
    anchor_pivots = large_families.select(
        F.explode("pivot_columns").alias("anchor"), "members", "pivot"
    )
    best_pivots = anchor_pivots.groupBy("anchor").agg(
        F.max(F.struct("members", "pivot"))["pivot"].alias("pivot")
    )
    return (
        anchors.select("anchor", "members")
        .join(best_pivots, "anchor")
        .join(large_families.drop("members"), "pivot")
    )


def _split_off_cores(
    rows: DataFrame, min_similarity: Fraction
) -> tuple[DataFrame, DataFrame]:
    """Return the rows with their ``family`` and ``core`` flag, and the links within each core.

    The number of tiles grows quadratically with the size of a near-duplicate cluster. Since Jaccard distance is a
    metric, the core (rows with at least ``min_similarity`` to the pivot) needs no internal pairwise comparisons.
    """
    pivots = materialize(_select_pivots(rows))
    with_pivot = lookup(
        rows, pivots, ["anchor"], hot_keys_from_counts(pivots, ["anchor"], "members")
    )

    overlap = F.size(F.array_intersect("columns", "pivot_columns"))
    required_overlap = min_overlap(
        F.col("size") + F.col("pivot_size"), min_similarity / (1 + min_similarity)
    )
    flagged = with_pivot.withColumn(
        "core", F.isnotnull("pivot") & (overlap >= required_overlap)
    )
    family = F.expr("xxhash64(core, if(core, pivot, anchor)) AS family")
    rows = materialize(
        flagged.select("key", "size", "weight", "columns", "core", "pivot", family)
    )

    cores = rows.filter("core").select("key", "weight", "pivot")
    totals = materialize(cores.groupBy("pivot").agg(F.sum("weight").alias("total")))
    return rows, lookup(cores, totals, ["pivot"]).selectExpr(
        "key", "pivot AS label", "total - weight AS links"
    )


def _prefix_postings(rows: DataFrame, threshold: Fraction) -> DataFrame:
    """Build an inverted index of prefix columns, with the ``lanes`` and size range of the matching rows per block.

    At threshold t, linked rows overlap in at least t of the larger row and 2t / (1 + t) of the smaller. Their first
    shared column must therefore be in the long prefix of the larger and the short (``early``) prefix of the smaller.
    """
    long_prefix, short_prefix = (
        F.size("columns") - min_overlap(F.col("size"), ratio) + 1
        for ratio in (threshold, 2 * threshold / (1 + threshold))
    )
    prefixes = rows.withColumns(
        {"short_prefix": short_prefix, "columns": F.slice("columns", 1, long_prefix)}
    )
    entries = prefixes.select("*", F.posexplode("columns").alias("place", "column"))
    size_if_in_short_prefix = F.when(
        F.col("place") < F.col("short_prefix"), F.col("size")
    )
    return entries.groupBy("column", "family", "core", "block").agg(
        F.count("*").alias("holders"),
        F.bit_or("lane").alias("lanes"),
        F.min("size").alias("least"),
        F.max("size").alias("greatest"),
        F.min(size_if_in_short_prefix).alias("least_early"),
        F.max(size_if_in_short_prefix).alias("greatest_early"),
    )


def _block_pairs(postings: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the candidate (``block``, ``partner``) pairs, with a ``lanes`` bitmask of the rows involved."""
    smaller = postings.filter("least_early IS NOT NULL").drop("least", "greatest")
    larger = postings.selectExpr(
        "column",
        "family AS other",
        "block AS partner",
        "lanes AS partner_lanes",
        "least",
        "greatest",
    )
    # Join at the family level first to avoid generating pairs among the many blocks of a single core.
    families = smaller.join(
        larger.select("column", "other").distinct(), "column"
    ).filter("family != other OR NOT core")
    size_filter = (F.col("least_early") <= F.col("greatest")) & (
        F.col("greatest_early") >= min_overlap(F.col("least"), threshold)
    )
    pairs = (
        families.join(larger, ["column", "other"])
        .filter(size_filter)
        .filter("block != partner OR holders > 1")
    )
    reversed_pair = "struct(partner AS block, block AS partner, partner_lanes AS lanes)"
    symmetric_pairs = pairs.selectExpr(
        f"inline(array(struct(block, partner, lanes), {reversed_pair}))"
    )
    return symmetric_pairs.groupBy("block", "partner").agg(
        F.bit_or("lanes").alias("lanes")
    )


def _tiles(rows: DataFrame, threshold: Fraction) -> DataFrame:
    """Replicate each row to every tile (``left`` block, ``right`` block) that needs it.

    A block's rows are hashed into 64 lanes, so a single bitmask approximates which rows a tile needs.
    """
    oversized = materialize(_block_counts(rows, "family").filter("blocks > 1"))
    blocked = lookup(
        rows,
        oversized,
        ["family"],
        hot_keys_from_counts(oversized, ["family"], "members"),
    ).selectExpr(
        "*",
        "xxhash64(family, pmod(xxhash64(key), coalesce(blocks, 1))) AS block",
        "shiftleft(1L, pmod(hash(key), 64)) AS lane",
    )
    pairs = _block_pairs(materialize(_prefix_postings(blocked, threshold)), threshold)
    tile = (
        "least(block, partner) AS left",
        "greatest(block, partner) AS right",
        "block <= partner AS on_left",
    )
    return (
        blocked.join(pairs, "block")
        .filter("lanes & lane != 0")
        .selectExpr(*tile, "key", "size", "weight", "columns")
    )


def _find_components(links: DataFrame, classes: DataFrame) -> DataFrame:
    """Return the ``key``, total ``links`` and ``root`` (the component's first document) of each linked class."""
    merged_labels = find_linked_components(links, "label", "key")
    per_class = links.groupBy("key").agg(
        F.min("label").alias("label"), F.sum("links").alias("links")
    )
    members = materialize(
        lookup(
            per_class.join(classes.select("key", "first"), "key"),
            merged_labels,
            ["label"],
        )
    )
    roots = materialize(members.groupBy("component").agg(F.min("first").alias("root")))
    return lookup(members, roots, ["component"]).select("key", "links", "root")
