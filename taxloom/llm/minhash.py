"""Detect near duplicates using one-permutation MinHash with optimal densification.

Following Shrivastava (2017), each shingle is hashed once into one of many bins, and each bin keeps
its minimum. An empty bin copies the first non-empty bin in its own probe order. Bands of bins form
the LSH buckets. Documents with identical shingle sets collapse into one node. Each bucket generates
candidate edges in a star around its most central node, so n members need only n - 1 comparisons.
Every candidate edge is verified against the full shingle sets.

Members that do not match their bucket's centre may still match other members. An exact upper bound
on the overlap prunes most of these outliers. The rest are compared with their neighbours by matrix
multiplication, in tiles of bounded size that each return only a spanning forest of the matches.
This step costs O(outliers * members) per neighbourhood, but is needed to avoid missing edges in a
large group of copies whose similarity is just below the threshold.
"""

from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from taxloom.llm.arrays import (
    combine_hashes,
    mix64,
    counts_to_offsets,
    is_run_start,
    window_fingerprints,
)
from taxloom.llm.frames import (
    first_row_key,
    select_id_and_text,
    join_on_row_key,
    map_batches,
    materialize,
)
from taxloom.llm.set_overlaps import intersection_sizes, spanning_forest
from taxloom.llm.texts import TextBuffer
from taxloom.operators.components import connected_components
from taxloom.operators.joins import broadcast_if_small, salted_join
from taxloom.sources.scratch import Scratch

_TILE_NODES = 1024
_TILE_SHINGLES = 1 << 19
_EMPTY_BIN = np.iinfo(np.uint64).max
_SKETCH_SCHEMA = (
    "doc_id long, content long, size long, digest binary, buckets array<long>"
)


@dataclass(frozen=True)
class MinHashSettings:
    """Shingling, similarity threshold and LSH banding parameters.

    Two documents match if their sets of ``shingle_words``-word shingles have a Jaccard similarity
    of at least ``min_percent`` percent. A pair with similarity s shares no bucket with probability
    (1 - s ** band_bins) ** bands, which by default is 3 in a million at the threshold.
    """

    shingle_words: int = 5
    min_percent: int = 80
    bands: int = 32
    band_bins: int = 5


def find_near_duplicates(
    docs: DataFrame, settings: MinHashSettings = MinHashSettings()
) -> DataFrame:
    """Assign each document to a connected component of near duplicates.

    Returns one row per input row with ``doc_id``, ``n_shingles``, ``component_id`` (the smallest
    id in the component) and ``kept`` (whether ``doc_id`` equals ``component_id``).

    Texts are compared in full, with A-Z lowercased. A text shorter than a shingle counts as one
    shingle; a text that is null or has no words has no shingles and never matches. A row with a
    null id never matches either: its component is null and it is kept. Duplicate rows get the same
    result. Other columns are ignored, and empty input gives an empty result.
    """
    return _label_components(docs, settings).drop("content")


def drop_near_duplicates(
    docs: DataFrame, settings: MinHashSettings = MinHashSettings()
) -> DataFrame:
    """Return the rows kept by ``find_near_duplicates``, deduplicated and with all their columns."""
    kept_keys = _label_components(docs, settings).filter("kept").select(first_row_key())
    return join_on_row_key(docs, kept_keys.distinct())


def build_shingle_sets(text_column: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return each text's distinct shingles as a sorted array of 64-bit fingerprints."""
    texts = TextBuffer(text_column, lower=True)
    words = texts.words()
    word_hashes = texts.word_names(words)
    shingles = window_fingerprints(word_hashes, shingle_words)
    shingle_sets = []
    for start, end in pairwise(words.bounds.tolist()):
        if end - start < shingle_words:
            shingle_sets.append(
                mix64(window_fingerprints(word_hashes[start:end], end - start))
            )
        else:
            sorted_shingles = np.sort(shingles[start : end - shingle_words + 1])
            shingle_sets.append(sorted_shingles[is_run_start(sorted_shingles)])
    return shingle_sets


def compute_signatures(shingle_sets: list[np.ndarray], num_bins: int) -> np.ndarray:
    """Compute a densified MinHash signature for each set.

    Two signatures agree in a bin with probability equal to the Jaccard similarity of their sets.
    """
    sizes = [len(shingles) for shingles in shingle_sets]
    hashes = np.concatenate(shingle_sets)
    signatures = np.full((len(shingle_sets), num_bins), _EMPTY_BIN)
    bin_ids = ((hashes >> 32) * np.uint64(num_bins) >> 32).view(np.int64)
    np.minimum.at(
        signatures.reshape(-1),
        bin_ids + np.repeat(np.arange(len(shingle_sets)) * num_bins, sizes),
        hashes,
    )

    # Bin i probes each bin j in ascending order of probe_ranks[i, j], which is the same for all sets.
    probe_ranks = mix64(np.arange(1, num_bins * num_bins + 1, dtype=np.uint64)).astype(
        np.uint32
    )
    probe_ranks = probe_ranks.reshape(num_bins, num_bins)
    is_empty = signatures == _EMPTY_BIN
    for row in np.flatnonzero(is_empty.any(axis=1) & ~is_empty.all(axis=1)):
        empty_bins = np.flatnonzero(is_empty[row])
        filled_bins = np.flatnonzero(~is_empty[row])
        source_bins = filled_bins[
            probe_ranks[empty_bins].take(filled_bins, axis=1).argmin(axis=1)
        ]
        signatures[row, empty_bins] = signatures[row, source_bins]
    return signatures


def _label_components(docs: DataFrame, settings: MinHashSettings) -> DataFrame:
    texts = select_id_and_text(docs)
    with Scratch(docs.sparkSession, "minhash") as scratch:
        hashed = texts.withColumn("content", F.xxhash64("text"))
        sketches = materialize(
            map_batches(hashed, partial(_compute_sketches, settings), _SKETCH_SCHEMA)
        )
        is_matchable = F.expr("size > 0 and doc_id is not null")
        identical_sets = sketches.filter(is_matchable).groupBy(
            "digest", "size", "buckets"
        )
        nodes = materialize(identical_sets.agg(F.min("doc_id").alias("node")))

        labels = _cluster_bucket_members(_find_shared_buckets(nodes), texts, settings)
        min_ids = materialize(labels.groupBy("label").agg(F.min("node").alias("least")))
        node_min_ids = salted_join(
            labels, min_ids, ["label"], "inner", spread_by="node"
        )
        components = nodes.join(node_min_ids, "node", "left").select(
            "digest", F.coalesce("least", "node").alias("component_id")
        )
        doc_digests = sketches.drop("buckets")
        labelled = salted_join(
            doc_digests.filter(is_matchable),
            materialize(components),
            ["digest"],
            "inner",
            spread_by="doc_id",
        ).unionByName(
            doc_digests.filter(~is_matchable).withColumn(
                "component_id", F.col("doc_id")
            )
        )
        with scratch.outside():
            return materialize(
                labelled.selectExpr(
                    "doc_id",
                    "content",
                    "size as n_shingles",
                    "component_id",
                    "doc_id <=> component_id as kept",
                )
            )


def _compute_sketches(settings: MinHashSettings, batch: pa.RecordBatch) -> dict:
    shingle_sets = build_shingle_sets(batch["text"], settings.shingle_words)
    signatures = compute_signatures(shingle_sets, settings.bands * settings.band_bins)
    buckets = np.arange(settings.bands, dtype=np.uint64)
    for bin_values in np.split(signatures, settings.band_bins, axis=1):
        buckets = combine_hashes(buckets, bin_values)
    return {
        "doc_id": batch["doc_id"],
        "content": batch["content"],
        "size": [len(shingles) for shingles in shingle_sets],
        "digest": [xxh3_128_digest(shingles) for shingles in shingle_sets],
        "buckets": _lists(list(buckets)),
    }


def _lists(arrays: list[np.ndarray]) -> pa.ListArray:
    offsets = counts_to_offsets([len(array) for array in arrays]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate(arrays).view(np.int64))


def _find_shared_buckets(nodes: DataFrame) -> DataFrame:
    """Return ``bucket``, ``node``, ``size`` and the ``members`` count for multi-node buckets."""
    node_buckets = nodes.select("node", "size", F.explode("buckets").alias("bucket"))
    shared_buckets = (
        node_buckets.groupBy("bucket")
        .agg(F.count("*").alias("members"))
        .filter("members > 1")
    )
    return materialize(_join_on_bucket(node_buckets, shared_buckets))


def _cluster_bucket_members(
    members: DataFrame, texts: DataFrame, settings: MinHashSettings
) -> DataFrame:
    """Assign a connected-component ``label`` to each ``node`` in a shared bucket."""

    def compute_shingles(batch: pa.RecordBatch) -> dict:
        batch_sets = build_shingle_sets(batch["text"], settings.shingle_words)
        return {"node": batch["node"], "shingles": _lists(batch_sets)}

    centrality = members.groupBy("node").agg(F.sum("members").alias("centrality"))
    centrality = broadcast_if_small(materialize(centrality))
    member_texts = texts.toDF("node", "text").join(centrality, "node", "left_semi")
    shingle_sets = materialize(
        map_batches(member_texts, compute_shingles, "node long, shingles array<long>")
    )

    most_central = F.min_by("node", F.struct(-F.col("centrality"), "size", "node"))
    centres = (
        members.join(centrality, "node").groupBy("bucket").agg(most_central.alias("a"))
    )
    star_edges = (
        _join_on_bucket(members, centres).selectExpr("a", "node as b").filter("a != b")
    )
    labels = centrality.selectExpr("node", "node as label")
    labels = _merge_labels(
        labels, _verify_candidate_edges(star_edges, shingle_sets, settings)
    )

    extra_edges = _find_minority_edges(
        _collect_mixed_bucket_nodes(
            members.join(labels, "node"), shingle_sets, settings
        ),
        settings,
    )
    return labels if extra_edges.isEmpty() else _merge_labels(labels, extra_edges)


def _collect_mixed_bucket_nodes(
    members: DataFrame, shingle_sets: DataFrame, settings: MinHashSettings
) -> DataFrame:
    """Return candidate nodes, with their shingle sets, from buckets that contain multiple labels.

    ``main`` is the bucket's most frequent label. ``common`` counts a node's shingles that also
    occur under another label, which is an upper bound on its overlap with any node of a different
    label. This bound prunes documents that only share a passage, however many there are.
    """
    label_counts = members.groupBy("bucket", "label").count()
    bucket_stats = label_counts.groupBy("bucket").agg(
        F.max_by("label", F.struct("count", "label")).alias("main"),
        F.count("*").alias("groups"),
    )
    mixed_members = _join_on_bucket(members, bucket_stats.filter("groups > 1"))
    mixed_members = materialize(
        mixed_members.select("main", "node", "label", "size").distinct()
    )

    shingle_sets = materialize(
        shingle_sets.join(mixed_members.select("node", "label").distinct(), "node")
    )
    shingles = shingle_sets.select(
        "node", "label", F.explode("shingles").alias("shingle")
    )
    cross_label_shingles = shingles.groupBy("shingle").agg(
        (F.min("label") < F.max("label")).alias("spread")
    )
    cross_label_shingles = materialize(cross_label_shingles.filter("spread"))
    shared_shingles = salted_join(
        shingles, cross_label_shingles, ["shingle"], "left_semi", spread_by="node"
    )
    overlap_bounds = shared_shingles.groupBy("node").agg(F.count("*").alias("common"))
    candidates = mixed_members.join(overlap_bounds, "node").filter(
        f"100 * common >= {settings.min_percent} * size"
    )
    return materialize(candidates.join(shingle_sets.drop("label"), "node"))


def _find_minority_edges(candidates: DataFrame, settings: MinHashSettings) -> DataFrame:
    """Return edges between the labels of nodes outside the ``main`` group and of their matches."""

    def join_group_stats(df: DataFrame, stats: DataFrame) -> DataFrame:
        return salted_join(
            df, stats, ["main"], "inner", spread_by="node", keys_of=candidates
        )

    def count_tiles(axis: str) -> Column:
        tile_fraction = F.greatest(
            F.size("shingles") / _TILE_SHINGLES, F.lit(1 / _TILE_NODES)
        )
        return F.ceil(F.sum(tile_fraction)).alias(axis)

    group_stats = candidates.groupBy("main").agg(
        F.min("size").alias("smallest"), count_tiles("columns")
    )
    members = join_group_stats(candidates, materialize(group_stats))
    is_outlier = F.expr("label != main") & _is_similar(
        F.col("common"), F.expr("size + smallest"), settings
    )
    members = join_group_stats(
        members,
        materialize(
            members.filter(is_outlier).groupBy("main").agg(count_tiles("rows"))
        ),
    )

    def group_by_tile(
        df: DataFrame, hash_axis: str, replicate_axis: str
    ) -> GroupedData:
        hash_expr = f"pmod(xxhash64(node), {hash_axis}) as {hash_axis}_lane"
        replicate_expr = (
            f"explode(sequence(0L, {replicate_axis} - 1)) as {replicate_axis}_lane"
        )
        tiled = df.selectExpr(
            "main as area", "label as end", "shingles as set", hash_expr, replicate_expr
        )
        return tiled.groupBy("area", "rows_lane", "columns_lane")

    def compare_tile(outliers: pa.Table, neighbours: pa.Table) -> pa.Table:
        left_sets, right_sets = (
            table["set"].combine_chunks() for table in (outliers, neighbours)
        )
        size_sums = np.add.outer(
            left_sets.value_lengths(), right_sets.value_lengths(), dtype=np.int64
        )
        rows, columns = np.nonzero(
            _is_similar(intersection_sizes(left_sets, right_sets), size_sums, settings)
        )
        endpoints = (
            outliers["end"].to_numpy()[rows],
            neighbours["end"].to_numpy()[columns],
        )
        return pa.table(list(spanning_forest(*endpoints)), names=["a", "b"])

    tiles = group_by_tile(members.filter(is_outlier), "rows", "columns").cogroup(
        group_by_tile(members, "columns", "rows")
    )
    return materialize(tiles.applyInArrow(compare_tile, "a long, b long"))


def _verify_candidate_edges(
    edges: DataFrame, shingle_sets: DataFrame, settings: MinHashSettings
) -> DataFrame:
    edges = materialize(edges.distinct())
    with_b_set = salted_join(
        edges, shingle_sets.toDF("b", "second"), ["b"], "inner", spread_by="a"
    )
    with_both_sets = salted_join(
        with_b_set,
        shingle_sets.toDF("a", "first"),
        ["a"],
        "inner",
        spread_by="b",
        keys_of=edges,
    )
    overlap = F.size(F.array_intersect("first", "second")).cast("long")
    size_sum = F.size("first").cast("long") + F.size("second")
    return materialize(
        with_both_sets.filter(_is_similar(overlap, size_sum, settings)).select("a", "b")
    )


def _is_similar[Counts](
    overlap: Counts, size_sum: Counts, settings: MinHashSettings
) -> Counts:
    return (100 + settings.min_percent) * overlap >= settings.min_percent * size_sum


def _merge_labels(labels: DataFrame, edges: DataFrame) -> DataFrame:
    """Relabel nodes so that labels connected by ``edges`` merge into one."""
    label_mapping = connected_components(edges).toDF("label", "merged")
    joined = salted_join(labels, label_mapping, ["label"], "left", spread_by="node")
    return materialize(
        joined.select("node", F.coalesce("merged", "label").alias("label"))
    )


def _join_on_bucket(members: DataFrame, bucket_stats: DataFrame) -> DataFrame:
    return salted_join(
        members, materialize(bucket_stats), ["bucket"], "inner", spread_by="node"
    )
