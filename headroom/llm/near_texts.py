"""Near-duplicate detection with MinHash LSH, odd sketch filtering and exact Jaccard verification.

Three stages avoid expanding a large duplicate group into all of its pairs. First, texts with
identical shingle sets are reduced to one representative. Each representative is then compared with
one hub (a central member of one of its buckets), which connects most groups. Only buckets that
still contain multiple groups are searched exhaustively, tile by tile.
"""

from collections.abc import Iterator
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession

from headroom.cluster import save_step
from headroom.llm.columns import DOC_KEY, TEXT, with_struct_fields, make_text_udf
from headroom.llm.inputs import read_corpus
from headroom.llm.neighbours import (
    Tile,
    bucket_sizes,
    map_tiles,
    merge_components,
    assign_tiles,
)
from headroom.llm.odd_sketches import SimilarityConfig, sketch_distances
from headroom.llm.words import sizes_to_bounds, run_sums
from headroom.operators.frames import over_clause, project, aggregate_by
from headroom.operators.graph import connected_components
from headroom.operators.joins import lookup_join

DEFAULT_SIMILARITY = SimilarityConfig()
# Above this bucket size, counting shingles is cheaper than tiling. It does not affect results.
CROWD_PLACES = 1024

_TEXTS_PER_BATCH = 1024
# Long texts take up multiple slots in a tile, so that every tile fits in a single task.
_BLOCK_CAPACITY = 256
_TEXT_WEIGHT = f"least(ceil(n_shingles / 4096), {_BLOCK_CAPACITY})"
_HUB_DISTANCE = """aggregate(
    zip_with(sketch, hub_sketch, (own, hubs) -> bit_count(own ^ hubs)), 0, (sum, n) -> sum + n)"""


def group_near_duplicates(
    docs: DataFrame, alike: SimilarityConfig = DEFAULT_SIMILARITY
) -> DataFrame:
    """Group near duplicates, returning `doc_id`, `n_shingles`, `component_id` and `kept` per row.

    `component_id` is the smallest id in the row's group, and `kept` is true for rows with that id.
    Shingles are ASCII-lowercased word n-grams; a text with fewer than n words is a single shingle.
    Every match is verified on the full shingle sets, regardless of text length. A pair exactly at
    the threshold counts as a match, with a false negative rate below 1 in 100,000.

    Null texts and texts without words never match. Neither do rows with a null id, which are `kept`
    with a null `component_id`. Rows that share an id match only if their texts do. Other columns
    are ignored, and empty input produces empty output.
    """
    return project(
        _with_group_representative(docs, alike),
        doc_id="doc_key.id",
        n_shingles="n_shingles",
        component_id="first_key.id",
        kept="doc_id <=> component_id",
    )


def drop_near_duplicates(
    docs: DataFrame, alike: SimilarityConfig = DEFAULT_SIMILARITY
) -> DataFrame:
    """Keep the row with the smallest id in each `group_near_duplicates` group, with all columns.

    Rows with the same id and text are deduplicated even if they would otherwise match nothing.
    """
    grouped = _with_group_representative(docs, alike)
    keep_flags = aggregate_by(
        grouped, ["doc_key"], kept="every(doc_key = first_key)", rows="count(*)"
    )
    duplicate_keys = save_step(keep_flags.filter("NOT kept OR rows > 1"))
    rows = project(docs, doc_key=DOC_KEY, input="struct(*)")
    deduplicated = lookup_join(rows, duplicate_keys, ["doc_key"], "anti")
    if not (repeated_keys := duplicate_keys.filter("kept")).isEmpty():
        repeated_rows = lookup_join(rows, repeated_keys, ["doc_key"], "semi")
        deduplicated = deduplicated.union(repeated_rows.dropDuplicates(["doc_key"]))
    return deduplicated.select("input.*")


def _with_group_representative(docs: DataFrame, alike: SimilarityConfig) -> DataFrame:
    """Return each row's `doc_key` and `n_shingles`, and its group's smallest key as `first_key`.

    Rows are identified internally by a surrogate `id`, which is stable once materialized.
    """
    texts = project(docs, doc_key=DOC_KEY, text=TEXT)
    sketched = save_step(
        project(_sketch(texts, alike), "*", id="monotonically_increasing_id()")
    )
    eligible = sketched.filter("doc_key.id IS NOT NULL AND n_shingles > 0")
    representatives = aggregate_by(
        eligible, ["fingerprint"], original="min(id)", copies="count(*)"
    )
    with_representative = lookup_join(
        eligible, representatives.filter("copies > 1"), ["fingerprint"]
    )

    members = save_step(
        _find_colliding_buckets(
            with_representative.filter("original IS NULL OR original = id")
        )
    )
    signatures = eligible.select("id", "doc_key", "n_shingles", "bands", "sketch")
    candidates = save_step(signatures.join(members.select("id").distinct(), "id"))
    # Drop duplicate rows here so that they cannot inflate a tile.
    candidate_texts = lookup_join(texts, candidates, ["doc_key"], "inner")
    texts = save_step(candidate_texts.select("id", "text").distinct())

    hub_edges = _verify_candidates(
        _pair_with_nearest_hubs(members, candidates, alike), texts, alike
    )
    exact_edges = with_representative.filter("original != id").select("id", "original")
    clusters = save_step(
        connected_components(hub_edges.union(exact_edges)).toDF("id", "cluster")
    )
    weights = project(candidates, "id", places=_TEXT_WEIGHT).join(
        clusters, "id", "left"
    )
    members = save_step(lookup_join(members.drop("size"), weights, ["id"]))
    candidate_groups = _find_candidate_groups(
        _prune_large_buckets(members, texts, alike), candidates, alike
    )
    cluster_edges = _verify_candidates(candidate_groups, texts, alike)
    for endpoint in cluster_edges.columns:
        cluster_edges = _relabel(cluster_edges, endpoint, clusters)

    rows = _relabel(
        project(sketched, "doc_key", "n_shingles", group="id"), "group", clusters
    )
    rows = save_step(_relabel(rows, "group", connected_components(cluster_edges)))
    return lookup_join(
        rows, aggregate_by(rows, ["group"], first_key="min(doc_key)"), ["group"]
    )


def _relabel(rows: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace the ids in `column` with their labels, leaving unmatched ids unchanged."""
    joined = lookup_join(rows, labels.toDF(column, "label"), [column])
    exprs = {name: name for name in rows.columns} | {
        column: f"coalesce(label, {column})"
    }
    return project(joined, **exprs)


def _sketch(texts: DataFrame, alike: SimilarityConfig) -> DataFrame:
    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, shingle_sets in enumerate(
                batched(alike.shingle_sets(batch["text"]), _TEXTS_PER_BATCH)
            ):
                min_hashes = np.array(
                    [alike.min_hashes(shingles) for shingles in shingle_sets]
                )
                bands, sketches = alike.bands_and_sketches(min_hashes)
                yield pa.record_batch(
                    {
                        "doc_key": batch["doc_key"].slice(
                            i * _TEXTS_PER_BATCH, len(shingle_sets)
                        ),
                        "n_shingles": [len(shingles) for shingles in shingle_sets],
                        "fingerprint": [
                            xxhash.xxh3_128_digest(shingles)
                            for shingles in shingle_sets
                        ],
                        "bands": list(bands),
                        "sketch": list(sketches),
                    }
                )

    sketch_schema = (
        "n_shingles long, fingerprint binary, bands array<long>, sketch array<long>"
    )
    return texts.mapInArrow(
        sketch_batches,
        f"doc_key struct<id: long, version: long NOT NULL>, {sketch_schema}",
    )


def _find_colliding_buckets(sketched: DataFrame) -> DataFrame:
    """Return `id`, `bucket` and `size` for each member of a bucket with more than one member."""
    members = sketched.selectExpr("id", "explode(bands) AS bucket")
    sizes = aggregate_by(members, ["bucket"], size="count(*)").filter("size > 1")
    return lookup_join(members, sizes, ["bucket"], "inner")


def _pair_with_nearest_hubs(
    members: DataFrame, candidates: DataFrame, alike: SimilarityConfig
) -> DataFrame:
    """Pair each text with its nearest bucket hub within `max_distance`, as an `ids` array.

    A bucket's hub is the member with the most neighbours across all bands. Among edited copies,
    this tends to be the original.
    """
    sketches = candidates.select("id", "sketch")
    degrees = project(members, "bucket", "id", reach=f"sum(size) {over_clause(['id'])}")
    hubs = aggregate_by(degrees, ["bucket"], hub="min_by(id, (-reach, id))")
    pairs = (
        lookup_join(members, hubs, ["bucket"])
        .filter("id != hub")
        .select("id", "hub")
        .distinct()
    )
    pairs = lookup_join(
        pairs.join(sketches, "id"), sketches.toDF("hub", "hub_sketch"), ["hub"]
    )
    distances = project(pairs, "id", "hub", distance=_HUB_DISTANCE)
    nearest_hubs = aggregate_by(distances, ["id"], best="min((distance, hub))")
    candidate_pairs = nearest_hubs.filter(f"best.distance <= {alike.max_distance}")
    return project(candidate_pairs, ids="array(id, best.hub)")


def _prune_large_buckets(
    members: DataFrame, texts: DataFrame, alike: SimilarityConfig
) -> DataFrame:
    """Prune comparisons in large buckets that cannot reach the similarity threshold.

    Large buckets form when many texts share a passage. Shingles found in no other cluster of any
    large bucket only add to the union, which gives an upper bound on Jaccard similarity. A text
    with too many of them is removed from the large buckets. Two texts that each have over half
    that many cannot match either, so such texts share a sentinel cluster and are not compared.
    """
    large_buckets = bucket_sizes(members, "places").filter(
        f"size - core.known > {CROWD_PLACES}"
    )
    if large_buckets.isEmpty():
        return members
    large_bucket_members = lookup_join(members, large_buckets, ["bucket"], "semi")
    owners = project(
        large_bucket_members, "id", owner="coalesce(cluster, id)"
    ).distinct()
    shingle_udf = make_text_udf(
        "held array<long>", lambda: partial(_signed_shingle_sets, alike)
    )
    shingle_sets = with_struct_fields(texts.join(owners, "id"), shingle_udf("text"))
    shingles = shingle_sets.selectExpr("id", "owner", "explode(held) AS shingle")
    shared_shingles = aggregate_by(
        shingles, ["shingle"], common="min(owner) != max(owner)"
    ).filter("common")
    flagged_shingles = lookup_join(shingles, shared_shingles, ["shingle"])
    counts = save_step(
        aggregate_by(flagged_shingles, ["id"], n="count(*)", shared="count(common)")
    )

    def meets_threshold(union_size: str) -> str:
        return f"shared * {alike.ratio.denominator} >= ({union_size}) * {alike.ratio.numerator}"

    cluster_expr = (
        f"coalesce(cluster, if({meets_threshold('2 * n - shared')}, NULL, -1))"
    )
    viable_members = large_bucket_members.join(
        counts.filter(meets_threshold("n")), "id"
    )
    retained_members = project(
        viable_members, "bucket", "id", "places", cluster=cluster_expr
    )
    return lookup_join(members, large_buckets, ["bucket"], "anti").unionByName(
        retained_members
    )


def _signed_shingle_sets(alike: SimilarityConfig, texts: pa.Array) -> dict:
    return {"held": [shingles.view(np.int64) for shingles in alike.shingle_sets(texts)]}


def _find_candidate_groups(
    members: DataFrame, candidates: DataFrame, alike: SimilarityConfig
) -> DataFrame:
    """Return the `ids` of texts from different clusters connected by similar sketches in a tile.

    Each pair is considered only in the first band where it collides.
    """

    def find_tile_candidates(tile: Tile) -> Iterator[tuple]:
        distances = sketch_distances(np.stack(tile["sketch"]))
        left, right = tile.open_pairs(*np.nonzero(distances <= alike.max_distance))
        if len(left):
            earlier_bands = np.stack(tile["earlier_bands"])
            is_first_collision = (earlier_bands[left] != earlier_bands[right]).all(
                axis=1
            )
            left, right = left[is_first_collision], right[is_first_collision]
            roots = merge_components(np.arange(len(distances)), left, right)
            yield from (
                (np.unique(tile["id"][roots == root]),)
                for root in np.unique(roots[left])
            )

    tile_assignments = assign_tiles(members, _BLOCK_CAPACITY, weight="places")
    tiles = project(
        lookup_join(tile_assignments, candidates, ["id"], "inner"),
        *tile_assignments.drop("places").columns,
        "sketch",
        earlier_bands="slice(bands, 1, int(array_position(bands, bucket)) - 1)",
    )
    return map_tiles(tiles, find_tile_candidates, "ids array<long>").distinct()


def _verify_candidates(
    groups: DataFrame, texts: DataFrame, alike: SimilarityConfig
) -> DataFrame:
    """Return (id, other) edges spanning the components of verified near duplicates in each group."""

    def verify_group(rows: pa.Table) -> pa.Table:
        # Sort so that task retries emit the same edges; mixing attempts could split a component.
        rows = rows.sort_by("id")
        ids = rows["id"].to_numpy()
        roots = _cluster_shingle_sets(
            list(alike.shingle_sets(rows["text"].combine_chunks())), alike
        )
        is_non_root = ids != ids[roots]
        return pa.table({"id": ids[is_non_root], "other": ids[roots][is_non_root]})

    members = groups.selectExpr("xxhash64(ids) AS group", "explode(ids) AS id")
    member_texts = lookup_join(members, texts, ["id"], "inner")
    return member_texts.groupBy("group").applyInArrow(
        verify_group, "id long, other long"
    )


def _cluster_shingle_sets(
    shingle_sets: list[np.ndarray], alike: SimilarityConfig
) -> np.ndarray:
    """Return the smallest index in each set's component, skipping pairs already connected."""
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    distinct, codes = np.unique(np.concatenate(shingle_sets), return_inverse=True)
    encoded_sets = np.split(codes, sizes.cumsum()[:-1])
    roots = np.arange(len(shingle_sets))
    last_seen_row = np.full(len(distinct), -1)
    for row in np.flatnonzero(sizes):
        passes_size_filter = alike.holds(
            np.minimum(sizes, sizes[row]), np.maximum(sizes, sizes[row])
        )
        candidates = row + np.flatnonzero(
            (passes_size_filter & (roots != roots[row]))[row:]
        )
        if len(candidates):
            last_seen_row[encoded_sets[row]] = row
            is_shared = (
                last_seen_row[np.concatenate([encoded_sets[i] for i in candidates])]
                == row
            )
            n_shared = run_sums(is_shared, sizes_to_bounds(sizes[candidates]))
            matches = candidates[
                alike.holds(n_shared, sizes[candidates] + sizes[row] - n_shared)
            ]
            roots = merge_components(roots, np.full_like(matches, row), matches)
    return roots


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether it is the group's representative."""
    return group_near_duplicates(read_corpus(spark, data_dir))
