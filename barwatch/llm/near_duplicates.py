"""Near-duplicate detection using MinHash LSH with sequential Bayesian verification.

Candidate pairs are never materialised, because a bucket of n near-duplicates yields O(n^2) pairs:

1. Documents with identical shingle sets are deduplicated to one representative.
2. Buckets are merged into *neighbourhoods* by their minimum document ids. Every candidate pair
   falls within a neighbourhood, so a text is shuffled per neighbourhood instead of per band or
   pair. Small and large buckets are merged separately, so that an isolated pair is not missed
   inside a large neighbourhood.
3. Each neighbourhood is verified in *tiles* of bounded size (see :mod:`barwatch.llm.minhash`),
   which emit at most one edge per document. An oversized neighbourhood is hash-partitioned into
   tiles twice with different salts, which is enough to connect most of a large cluster.
4. Whatever remains unconnected in an oversized neighbourhood is resolved exactly. Documents that
   share too few shingles with other components to match one are pruned, including most that only
   share boilerplate. The others are compared with the rest of their neighbourhood in block pairs.

To avoid skew, hot keys (shingle sets, buckets, neighbourhoods or shingles common to much of the
corpus) are only aggregated. The result is joined back without shuffling their rows, so no single
task receives them all.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, explode, xxhash64

from barwatch import settings
from barwatch.functions.columns import derive, named
from barwatch.llm.frames import stash_columns, expand_struct, restore_with_results
from barwatch.llm.minhash import MinHash
from barwatch.llm.texts import TextBatch, text_udf
from barwatch.plans.components import connected_components
from barwatch.plans.ranking import first_per_group
from barwatch.plans.skew import join_group_aggregates, join_lookup
from barwatch.plans.staging import row_count, stage

TILE_SHINGLES = 1 << 16
# Fixed per-document overhead, in shingles, so that a tile's row count is also bounded.
_DOCUMENT_WEIGHT = 512
# Blocks are larger than tiles because each is replicated once per block it is paired with.
_TILES_PER_BLOCK = 8
_SMALL_BUCKET = 32
_WEIGHT = f"(n_shingles + {_DOCUMENT_WEIGHT})"


def group_near_duplicates(
    docs: DataFrame,
    minhash: MinHash | None = None,
    *,
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Cluster rows of ``doc_id`` and ``text`` into near-duplicate groups.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    Each text is represented by its set of word shingles, ignoring ASCII case; a text shorter than
    the shingle width is a single shingle. Documents match if the Jaccard similarity of their full
    sets reaches the ``minhash`` threshold (by default 0.75, on five-word shingles).
    ``component_id`` is the minimum ``doc_id`` in the connected component, and that document is
    marked ``kept``.

    Null, empty and blank texts have no shingles and no matches. Rows that share a ``doc_id`` are
    treated as one document with the matches of all its texts, and each row is returned. Rows with a
    null ``doc_id`` are excluded from matching and are kept with a null component. Other columns are
    ignored, and empty input returns an empty DataFrame. ``tile_shingles`` controls the amount of
    work per task and does not affect the result.
    """
    minhash = minhash or MinHash.design()
    docs = docs.select(col("doc_id").cast("bigint"), "text")
    sketch_udf = text_udf(
        minhash.sketch, "n_shingles bigint, digest binary, buckets array<bigint>"
    )
    sketches = stage(expand_struct(docs, sketch_udf("text")).drop("text"))

    valid_sketches = sketches.where("n_shingles > 0 AND doc_id IS NOT NULL")
    exact_duplicates = stage(
        _link_to_min_id(valid_sketches, "digest").where("doc_id <> least")
    )
    representatives = join_lookup(
        valid_sketches, exact_duplicates, ["doc_id", "digest"], "left_anti"
    )
    members = stage(_build_neighbourhoods(representatives))
    edges = _verify_neighbourhoods(docs, members, minhash, tile_shingles)

    components = connected_components(
        edges.union(exact_duplicates.select("doc_id", "least"))
    )
    labelled = sketches.join(
        components.toDF("doc_id", "component_id"), "doc_id", "left"
    )
    labelled = derive(labelled, component_id="coalesce(component_id, doc_id)")
    return labelled.select(
        "doc_id", "n_shingles", "component_id", *named(kept="doc_id <=> component_id")
    )


def drop_near_duplicates(docs: DataFrame, minhash: MinHash | None = None) -> DataFrame:
    """Deduplicate ``docs`` to one unmodified row per :func:`group_near_duplicates` group.

    If several rows share a kept ``doc_id``, the one whose text sorts last is retained.
    """
    groups = group_near_duplicates(docs, minhash).where("doc_id IS NOT NULL")
    id_counts = groups.groupBy("doc_id", "kept").count()
    duplicate_ids = stage(id_counts.where("NOT kept OR count > 1").drop("count"))
    working_df = stash_columns(docs, doc_id="doc_id", text="text")
    deduplicated = join_lookup(working_df, duplicate_ids, ["doc_id"], "left_anti")
    repeated_kept_ids = stage(duplicate_ids.where("kept"))
    if row_count(repeated_kept_ids):
        candidates = join_lookup(working_df, repeated_kept_ids, ["doc_id"], "left_semi")
        deduplicated = deduplicated.unionByName(
            first_per_group(candidates, ["doc_id"], [desc("text")])
        )
    return restore_with_results(deduplicated, docs)


def _link_to_min_id(df: DataFrame, key: str) -> DataFrame:
    """Return rows that share a ``key``, with the group's min id (``least``) and ``large`` flag."""
    key_stats = df.groupBy(key).agg(*named(least="min(doc_id)", holders="count(*)"))
    shared_keys = derive(
        key_stats.where("holders > 1"), large=f"holders > {_SMALL_BUCKET}"
    )
    return join_group_aggregates(
        df.select("doc_id", "n_shingles", key), shared_keys, [key], "holders"
    )


def _build_neighbourhoods(representatives: DataFrame) -> DataFrame:
    """Merge whole LSH buckets, returning ``neighbourhood``, ``doc_id`` and ``n_shingles``."""
    doc_buckets = derive(representatives, bucket="explode(buckets)")
    leader_edges = stage(
        _link_to_min_id(doc_buckets, "bucket").drop("bucket").distinct()
    )
    endpoints = leader_edges.selectExpr(
        "large", "least", "stack(2, doc_id, 0, least, 1) AS (node, leads)"
    )
    leaders = endpoints.groupBy("node", "large").agg(
        *named(neighbourhood="xxhash64(large, min(least))", followers="sum(leads)")
    )
    leaders = leaders.where("followers > 0").withColumnRenamed("node", "least")
    assignments = join_group_aggregates(
        leader_edges, leaders, ["least", "large"], "followers"
    )
    return assignments.drop("least", "large").distinct()


def _with_neighbourhood_totals(members: DataFrame, **agg_exprs: str) -> DataFrame:
    """Compute aggregates per neighbourhood and join them back to each member."""
    totals = members.groupBy("neighbourhood").agg(
        *named(members="count(*)", **agg_exprs)
    )
    return join_group_aggregates(members, totals, ["neighbourhood"], "members")


def _verify_neighbourhoods(
    docs: DataFrame, members: DataFrame, minhash: MinHash, tile_shingles: int
) -> DataFrame:
    """Return edges (id pairs) that connect all similar documents within each neighbourhood."""
    candidate_docs = join_lookup(
        docs, members.select("doc_id").distinct(), ["doc_id"], "left_semi"
    )
    texts = stage(candidate_docs.distinct())
    num_tiles_expr = (
        f"least(ceil(sum({_WEIGHT}) / {tile_shingles}), ceil(count(*) / 4))"
    )
    members = stage(_with_neighbourhood_totals(members, tiles=num_tiles_expr))
    tiled = join_lookup(texts, members, ["doc_id"])
    tiled = derive(
        tiled, component="doc_id", deal="explode(sequence(1, least(tiles, 2)))"
    )
    tiled = derive(
        tiled, tile="struct(neighbourhood, deal, pmod(xxhash64(deal, doc_id), tiles))"
    )
    edges = stage(_verify_tiles(tiled, minhash))

    oversized = stage(members.where("tiles > 1").drop("tiles"))
    if not row_count(oversized):
        return edges
    texts = stage(join_lookup(texts, oversized, ["doc_id"], "left_semi"))
    components = stage(connected_components(edges).toDF("doc_id", "component"))
    oversized = derive(
        oversized.join(components, "doc_id", "left"),
        component="coalesce(component, doc_id)",
    )
    blocks = _assign_blocks(
        stage(_filter_linkable_members(oversized, texts, minhash)),
        tile_shingles * _TILES_PER_BLOCK,
    )
    block_pairs = derive(
        blocks.join(texts, "doc_id"), other="explode(sequence(0L, meets - 1))"
    )
    tile_expr = "struct(neighbourhood, least(block, other), greatest(block, other))"
    return components.union(_verify_tiles(derive(block_pairs, tile=tile_expr), minhash))


def _verify_tiles(df: DataFrame, minhash: MinHash) -> DataFrame:
    """Link each ``component`` to the minimum component id it connects to within a ``tile``."""

    def verify_tile(tile: pa.Table) -> pa.Table:
        original_ids = tile["component"].to_numpy()
        merged_ids = minhash.merge_groups(
            TextBatch.of(tile["text"].combine_chunks()), original_ids
        )
        return pa.table({"component": original_ids, "least": merged_ids}).filter(
            original_ids != merged_ids
        )

    tiles = df.select(xxhash64("tile").alias("tile"), "component", "text")
    # Verification is CPU-bound, so fix the partition count to stop AQE coalescing small partitions.
    tiles = tiles.repartition(settings.get_shuffle_partitions(df.sparkSession), "tile")
    return tiles.groupBy("tile").applyInArrow(
        verify_tile, "component bigint, least bigint"
    )


def _filter_linkable_members(
    members: DataFrame, texts: DataFrame, minhash: MinHash
) -> DataFrame:
    """Keep members that share enough shingles with other components to possibly match one.

    The filter uses an upper bound on Jaccard similarity, so it has no false negatives: an overlap
    cannot exceed the document's shared shingle count, and a match cannot be smaller than the
    smallest member of the neighbourhood.
    """
    shingle_udf = text_udf(
        lambda batch: {
            "hashes": [
                hashes.view(np.int64) for hashes in minhash.hashed_sets(batch.words())
            ]
        },
        "hashes array<bigint>",
    )
    member_texts = texts.join(
        members.select("doc_id", "component").distinct(), "doc_id"
    )
    shingle_sets = stage(expand_struct(member_texts, shingle_udf("text")).drop("text"))
    shingles = shingle_sets.select(
        "doc_id", "component", explode("hashes").alias("shingle")
    )
    shingle_stats = shingles.groupBy("shingle").agg(
        *named(common="min(component) < max(component)", holders="count(*)")
    )
    shingle_stats = shingle_stats.where(
        f"common OR holders > {settings.get_slice_rows(members.sparkSession)}"
    )
    overlap = join_group_aggregates(
        shingles, shingle_stats, ["shingle"], "holders"
    ).where("common")
    overlap = stage(overlap.groupBy("doc_id").agg(*named(shared="count(*)")))
    candidates = _with_neighbourhood_totals(members, smallest="min(n_shingles)").join(
        overlap, "doc_id"
    )
    max_jaccard = "shared / (n_shingles + greatest(smallest - shared, 0))"
    return candidates.where(
        f"{max_jaccard} >= {float(minhash.threshold) - 1e-9}"
    ).select(*members.columns)


def _assign_blocks(members: DataFrame, block_shingles: int) -> DataFrame:
    """Assign each member a ``block``, to be compared with the first ``meets`` blocks.

    The largest component of a neighbourhood gets the last blocks, which need not be compared with
    each other. Neighbourhoods with a single component are already resolved and are dropped.
    """
    component_weights = members.groupBy("neighbourhood", "component").agg(
        *named(weight=f"sum({_WEIGHT})", members="count(*)")
    )
    layout = component_weights.groupBy("neighbourhood").agg(
        *named(
            members="sum(members)",
            core="max_by(component, weight)",
            core_blocks=f"ceil(max(weight) / {block_shingles})",
            loose_blocks=f"ceil((sum(weight) - max(weight)) / {block_shingles})",
        )
    )
    return derive(
        join_group_aggregates(members, layout, ["neighbourhood"], "members").where(
            "loose_blocks > 0"
        ),
        block="""IF(component = core, loose_blocks + pmod(xxhash64(doc_id), core_blocks),
            pmod(xxhash64(doc_id), loose_blocks))""",
        meets="IF(component = core, loose_blocks, loose_blocks + core_blocks)",
    )
