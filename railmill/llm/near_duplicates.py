"""Cluster near-duplicate documents with min-max hash LSH, without enumerating all pairs.

1. Documents with identical shingle sets are collapsed into one *node*.
2. Nodes whose signatures match in a band share a bucket. The bucket's *leader* is the node with the
   most collisions across all buckets, which is the most central node in a group of duplicates.
   All buckets with the same leader form its *neighbourhood*.
3. Each member is compared with its leader using their full shingle sets. This takes linear work
   and links nearly all duplicates.
4. A member that does not match its leader may still match another member. An exact upper bound
   prunes members with too many unique shingles. The rest are compared in tiles of bounded size,
   each of which emits only edges that merge separate components.
5. The groups are the connected components of all verified edges.

There are no false-positive edges and bucket sizes are not capped, so similar nodes that share a
bucket always end up in the same group.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railmill.llm.arrays import from_list_array
from railmill.llm.corpus import select_texts_by_id, deduplicate_by_id
from railmill.llm.minmax_hashing import required_band_count, shingle_set, signature
from railmill.operators.components import connected_components
from railmill.operators.joins import join_skewed
from railmill.sources.scratch import materialise, workspace

# Approximate shingle budget per tile side. Each node costs its shingle count plus a fixed overhead.
TILE_SHINGLES = 2**16
NODE_OVERHEAD = 256


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    miss_probability: float = 1e-6,
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each document.

    Text is split on ASCII whitespace and A to Z are lowercased. A document's shingles are its
    distinct n-grams of ``shingle_words`` words, compared by 64-bit hash; a shorter text is a single
    shingle. Documents are linked if their Jaccard similarity is at least ``threshold``. A pair
    exactly at the threshold is missed with ``miss_probability``, and more similar pairs far less
    often. ``component_id`` is the smallest id in the connected component, and that document is
    marked ``kept``.

    Null, empty and blank texts have no shingles, match nothing and are all kept. Rows with a null
    id are dropped, and the rest are deduplicated by id.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must lie above 0 and be at most 1")
    spark = docs.sparkSession
    docs = select_texts_by_id(docs)
    min_jaccard = Fraction(str(threshold))
    signature_col = signature(
        shingle_words, required_band_count(min_jaccard, miss_probability)
    ).alias("signed")

    with workspace(spark) as persist_result:
        signatures = materialise(
            docs.select("doc_id", signature_col).select("doc_id", "signed.*")
        )
        nodes = materialise(
            signatures.filter(F.col("n_shingles") > 0)
            .groupBy("fingerprint")
            .agg(F.min("doc_id").alias("node"), F.first("bands").alias("bands"))
        )
        members = materialise(_assign_bucket_leaders(nodes))
        shingle_sets = _with_shuffle_hint(
            materialise(_compute_candidate_shingles(docs, members, shingle_words)),
            "merge",
        )
        compared = materialise(
            _compare_with_leaders(members, shingle_sets, min_jaccard)
        )
        unresolved = materialise(
            _find_unresolved_members(compared, shingle_sets, min_jaccard)
        )
        edges = compared.filter("linked").select("leader", "node")
        edges = edges.union(
            _find_edges_by_tile(unresolved, shingle_sets, min_jaccard, tile_shingles)
        )

        groups = nodes.join(connected_components(edges), "node", "left").select(
            "fingerprint", F.coalesce("component", "node").alias("component")
        )
        component = F.coalesce("component", "doc_id")
        return persist_result(
            join_skewed(signatures, groups, ["fingerprint"], "left").select(
                "doc_id",
                "n_shingles",
                component.alias("component_id"),
                (component == F.col("doc_id")).alias("kept"),
            )
        )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep only the row with the smallest id in each group from :func:`near_duplicate_groups`."""
    docs = deduplicate_by_id(docs)
    duplicates = near_duplicate_groups(docs, shingle_words, threshold).filter(
        ~F.col("kept")
    )
    return docs.join(
        _with_shuffle_hint(duplicates),
        docs["doc_id"] == duplicates["doc_id"],
        "left_anti",
    )


def _meets_jaccard_threshold(
    overlap: Column | np.ndarray, size_sum: Column | np.ndarray, min_jaccard: Fraction
):
    """Check whether two sets reach ``min_jaccard``, given their overlap and summed sizes."""
    return (
        overlap * min_jaccard.denominator
        >= (size_sum - overlap) * min_jaccard.numerator
    )


def _with_shuffle_hint(df: DataFrame, strategy: str = "shuffle_hash") -> DataFrame:
    """Hint a shuffle join for a DataFrame that grows with the corpus and must not be broadcast."""
    return df.hint(strategy)


def _compute_candidate_shingles(
    docs: DataFrame, members: DataFrame, shingle_words: int
) -> DataFrame:
    """Compute shingle sets for candidates only, since the sets are larger than the texts."""
    candidates = members.select(
        F.explode(F.array("leader", "node")).alias("doc_id")
    ).distinct()
    return docs.join(_with_shuffle_hint(candidates), "doc_id", "left_semi").select(
        F.col("doc_id").alias("node"), shingle_set(shingle_words).alias("shingles")
    )


def _assign_bucket_leaders(nodes: DataFrame) -> DataFrame:
    """Pair each ``node`` with the ``leader`` of each of its buckets, excluding self-pairs."""
    buckets = nodes.select("node", F.explode("bands").alias("bucket"))
    shared_buckets = buckets.groupBy("bucket").count().filter(F.col("count") > 1)
    memberships = materialise(
        join_skewed(buckets, _with_shuffle_hint(shared_buckets), ["bucket"])
    )
    collision_counts = memberships.groupBy("node").agg(
        F.sum(F.col("count") - 1).alias("mates")
    )
    leaders = (
        memberships.join(collision_counts, "node")
        .groupBy("bucket")
        .agg(F.min_by("node", F.struct(-F.col("mates"), "node")).alias("leader"))
    )
    members = join_skewed(memberships, leaders, ["bucket"]).filter(
        F.col("node") != F.col("leader")
    )
    return members.select("leader", "node").distinct()


def _compare_with_leaders(
    members: DataFrame, shingle_sets: DataFrame, min_jaccard: Fraction
) -> DataFrame:
    """Add each member's shingle count (``size``) and whether it matches its leader (``linked``)."""
    pairs = join_skewed(
        members.join(shingle_sets, "node"),
        shingle_sets.toDF("leader", "leading"),
        ["leader"],
    )
    size = F.size("shingles").cast("long")
    overlap = F.size(F.array_intersect("shingles", "leading")).cast("long")
    is_linked = _meets_jaccard_threshold(overlap, size + F.size("leading"), min_jaccard)
    return pairs.select("leader", "node", size.alias("size"), is_linked.alias("linked"))


def _find_unresolved_members(
    compared: DataFrame, shingle_sets: DataFrame, min_jaccard: Fraction
) -> DataFrame:
    """Return the members that could still match each other and change the groups.

    A shingle unique to one member cannot be in any intersection. A member is pruned unless its
    remaining shingles can reach the threshold against a best-case partner: a subset of its set that
    is no smaller than the smallest member of the neighbourhood.
    """

    def filter_unresolved_neighbourhoods(members: DataFrame) -> DataFrame:
        is_unresolved = (F.count("*") > 1) & ~F.every("linked")
        summary = members.groupBy("leader").agg(
            F.min("size").alias("smallest"), is_unresolved.alias("open")
        )
        return join_skewed(members, summary.filter("open").drop("open"), ["leader"])

    members = filter_unresolved_neighbourhoods(compared).drop("smallest")
    unique_counts = (
        shingle_sets.join(members, "node", "left_semi")
        .select("node", F.explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("node").alias("node"), F.count("*").alias("holders"))
        .filter(F.col("holders") == 1)
        .groupBy("node")
        .agg(F.count("*").alias("private"))
    )
    size = F.col("size")
    max_overlap = F.col("size") - F.coalesce("private", F.lit(0))
    candidates = members.join(unique_counts, "node", "left").filter(
        _meets_jaccard_threshold(max_overlap, size + max_overlap, min_jaccard)
    )
    candidates = filter_unresolved_neighbourhoods(materialise(candidates))
    return candidates.filter(
        _meets_jaccard_threshold(max_overlap, size + F.col("smallest"), min_jaccard)
    ).select(compared.columns)


def _find_edges_by_tile(
    members: DataFrame,
    shingle_sets: DataFrame,
    min_jaccard: Fraction,
    tile_shingles: int,
) -> DataFrame:
    """Compare each neighbourhood's unlinked members (rows) with all its members (columns)."""
    tile_fraction = (F.col("size") + NODE_OVERHEAD) / tile_shingles
    is_unlinked = ~F.col("linked")
    grids = members.groupBy("leader").agg(
        F.ceil(F.sum(F.when(is_unlinked, tile_fraction))).alias("rows"),
        F.ceil(F.sum(tile_fraction)).alias("columns"),
    )

    def hash_to_index(axis: str) -> Column:
        return F.pmod(F.xxhash64("node"), F.col(axis))

    def list_indices(axis: str) -> Column:
        return F.sequence(F.lit(0), F.col(axis) - 1)

    def assign_tile(row: Column, column: Column, is_probe: bool) -> Column:
        return F.struct(
            row.alias("row"), column.alias("column"), F.lit(is_probe).alias("probing")
        )

    target_tiles = F.transform(
        list_indices("rows"),
        lambda row: assign_tile(row, hash_to_index("columns"), False),
    )
    probe_tiles = F.transform(
        list_indices("columns"),
        lambda column: assign_tile(hash_to_index("rows"), column, True),
    )
    assignments = F.when(is_unlinked, F.concat(target_tiles, probe_tiles)).otherwise(
        target_tiles
    )
    return (
        join_skewed(members, grids.dropna(), ["leader"])
        .join(shingle_sets, "node")
        .select("leader", "node", "linked", "shingles", F.inline(assignments))
        .groupBy("leader", "row", "column")
        .applyInArrow(
            lambda tile: _find_spanning_edges(tile, min_jaccard),
            "node bigint, other bigint",
        )
    )


def _find_spanning_edges(tile: pa.Table, min_jaccard: Fraction) -> pa.Table:
    """Return a spanning forest of the probe nodes' matches, which has fewer edges than nodes."""
    hashes, offsets = from_list_array(tile["shingles"])
    distinct_hashes, shingle_ids = np.unique(hashes, return_inverse=True)
    sizes = np.diff(offsets)
    components = np.where(
        tile["linked"].to_numpy(), tile["leader"].to_numpy(), tile["node"].to_numpy()
    )
    edges = []
    for probe in np.flatnonzero(tile["probing"].to_numpy()):
        in_probe = np.zeros(len(distinct_hashes), bool)
        in_probe[shingle_ids[offsets[probe] : offsets[probe + 1]]] = True
        overlap = np.add.reduceat(in_probe[shingle_ids], offsets[:-1], dtype=np.int64)
        to_merge = np.setdiff1d(
            components[
                _meets_jaccard_threshold(overlap, sizes + sizes[probe], min_jaccard)
            ],
            components[probe],
        )
        edges += [(components[probe], other) for other in to_merge]
        components[np.isin(components, to_merge)] = components[probe]
    endpoints = np.array(edges, np.int64).reshape(-1, 2)
    return pa.table({"node": endpoints[:, 0], "other": endpoints[:, 1]})
