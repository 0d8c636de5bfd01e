"""Self-join a corpus on the Jaccard similarity of word shingles and cluster the near-duplicates.

1. Compute a MinHash sketch of every text, and deduplicate texts with the same words into one node before comparing.
2. Treat nodes that share an LSH band as candidates. Bayesian pruning discards most candidate pairs using only their
   signatures, and the connected components of the remaining pairs form candidate groups.
3. Recompute shingles only for the nodes in those groups. Within each group, verify the pairs that pass pruning
   against their exact shingle sets.

Both comparison stages run in tiles, so a very large bucket or candidate group is distributed across executors without
skipping any pair, and pairs are never shuffled. Large sets of near-duplicates also avoid all-pairs comparison. In a
bucket, nodes that pass pruning against the pivot are already connected. In a large candidate group, nodes near the
centre are guaranteed to match each other. Only the remaining texts are compared with all the others.
"""

from __future__ import annotations

from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    arrow_udf,
    bit_xor,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    first,
    greatest,
    lit,
    min_by,
    monotonically_increasing_id,
    row_number,
    struct,
    substring,
    xxhash64,
)

from garoa.llm.documents import pack_with_key, map_texts, row_key, stored
from garoa.llm.minhash import (
    VALUE_TYPE,
    Pruner,
    SimilarityConfig,
    MinHasher,
    get_majority_shingles,
    is_near_centre,
    jaccard,
    shingle_sets,
)
from garoa.llm.tiles import Comparison, Tile, compare_in_tiles, assign_blocks, leaders
from garoa.operators.components import connected_components
from garoa.workspace import materialize

BLOCK_TEXTS = 384
BLOCK_SHINGLES = 500_000

_TEXTS_PER_CENTRE = 7


class JaccardJoin:
    """Find near-duplicate documents in ``docs``, reusing intermediate tables across the result methods.

    Words are case-insensitive runs of letters and digits. A text shorter than the shingle width yields one shingle of
    all its words. A text without words matches only identical texts, and null is treated as empty. Every row is a
    separate document, even if its id is null or duplicated. Other columns are ignored. ``block_texts`` and
    ``block_shingles`` control task size and do not affect the results.
    """

    def __init__(
        self,
        docs: DataFrame,
        similarity: SimilarityConfig = SimilarityConfig(),
        block_texts: int = BLOCK_TEXTS,
        block_shingles: int = BLOCK_SHINGLES,
    ):
        self.docs, self.similarity = docs, similarity
        self.block_texts = block_texts
        self.block_shingles = block_shingles

    def classes(self) -> DataFrame:
        """Return ``doc_id, class_id, n_links`` for every row.

        ``n_links`` counts the other rows that meet the similarity threshold with it, including exact duplicates.
        ``class_id`` is the smallest id in the row's cluster, the connected component formed by those matches.
        """
        clustered_df = self._sketches.select("key", "fingerprint").join(
            self._classified.drop("key"), "fingerprint"
        )
        return clustered_df.select(
            "key.doc_id", col("head.doc_id").alias("class_id"), "n_links"
        )

    def deduplicated(self) -> DataFrame:
        """Return the row with the smallest id in each cluster, with all its columns.

        Ties are broken by a hash of the text, then a hash of all columns, so the result is independent of row order.
        """
        canonical_keys_df = stored(
            self._classified.filter("key = head").select("key"), "class-heads"
        )
        keyed_df = pack_with_key(self.docs)
        if not self._sketches.groupBy("key").count().filter("count > 1").isEmpty():
            keyed_df = keyed_df.groupBy("key").agg(
                min_by("row", xxhash64(col("row").cast("string"))).alias("row")
            )
        return keyed_df.join(canonical_keys_df, "key", "left_semi").select("row.*")

    def copies(self) -> DataFrame:
        """Return ``doc_id, copy_of`` for every row, where ``copy_of`` is the smallest id with the same words."""
        canonical_df = self._nodes.select(
            "fingerprint", col("key.doc_id").alias("copy_of")
        )
        return self._sketches.join(canonical_df, "fingerprint").select(
            "key.doc_id", "copy_of"
        )

    def pairs(self) -> DataFrame:
        """Return ``doc_a, doc_b, jaccard`` for each matching pair of distinct texts, using their ``copy_of`` ids."""
        find_pairs = partial(
            _find_linked_pairs, Pruner(self.similarity), self.similarity.threshold
        )
        candidates_df = self._suspects.withColumn("settled", lit(False))
        pairs_df = self._verify(
            candidates_df, find_pairs, "a bigint, b bigint, jaccard double"
        )
        for side in "ab":
            pairs_df = pairs_df.join(
                self._nodes.select(
                    col("node").alias(side), col("key").alias(f"key_{side}")
                ),
                side,
            )
        ids = array_sort(array("key_a.doc_id", "key_b.doc_id"))
        return pairs_df.select(ids[0].alias("doc_a"), ids[1].alias("doc_b"), "jaccard")

    @cached_property
    def _sketches(self) -> DataFrame:
        sketch_schema = (
            "struct<fingerprint: binary, shingles: bigint, signature: binary>"
        )
        sketch = map_texts(partial(MinHasher, self.similarity), sketch_schema)
        sketches_df = self.docs.select(row_key().alias("key"), sketch.alias("sketch"))
        return stored(sketches_df.select("key", "sketch.*"), "sketches")

    @cached_property
    def _nodes(self) -> DataFrame:
        """One row per set of texts with the same words, with its smallest key and number of copies."""
        distinct_df = self._sketches.groupBy("fingerprint").agg(
            _min_key().alias("key"),
            count("*").alias("copies"),
            first("shingles").alias("shingles"),
            first("signature").alias("signature"),
        )
        return stored(
            distinct_df.withColumn("node", monotonically_increasing_id()),
            "distinct-texts",
        )

    def _buckets(self) -> DataFrame:
        """Return ``group, node, signature`` for shared LSH buckets; ``settled`` nodes pass pruning against ``pivot``."""
        signatures_df = self._nodes.filter("shingles > 0").select("node", "signature")
        band_bytes = self.similarity.band_values * VALUE_TYPE.itemsize
        band_hashes = [
            xxhash64(
                lit(band), substring("signature", band * band_bytes + 1, band_bytes)
            )
            for band in range(self.similarity.bands)
        ]
        bands_df = signatures_df.select(
            "node", explode(array(*band_hashes)).alias("group")
        )
        bucket_stats_df = bands_df.groupBy("group").agg(
            count("*").alias("size"),
            F.min("node").alias("pivot"),
            bit_xor(xxhash64("node")).alias("members"),
        )
        # Near-duplicates collide in most bands, so deduplicate buckets that have the same members.
        shared_df = (
            bucket_stats_df.filter("size > 1")
            .groupBy("pivot", "members")
            .agg(F.min("group").alias("group"))
        )
        buckets_df = stored(
            shared_df.drop("members").join(
                signatures_df.toDF("pivot", "pivot_signature"), "pivot"
            ),
            "buckets",
        )
        matches_pivot = _passes_pruning(
            Pruner(self.similarity), "signature", "pivot_signature"
        ).alias("settled")
        members_df = bands_df.join(buckets_df, "group").join(signatures_df, "node")
        return stored(
            members_df.select("group", "node", "signature", "pivot", matches_pivot),
            "bucket-members",
        )

    @cached_property
    def _suspects(self) -> DataFrame:
        """Nodes in at least one pair that passes pruning, with their candidate ``group`` and text."""
        buckets_df = self._buckets()
        find_edges = partial(_candidate_edges, Pruner(self.similarity))
        edges_df = compare_in_tiles(
            assign_blocks(buckets_df, lit(1 / self.block_texts)),
            find_edges,
            "a bigint, b bigint",
        )
        edges_df = edges_df.union(
            buckets_df.filter("settled AND node != pivot").select("pivot", "node")
        ).distinct()
        components_df = connected_components(
            edges_df.withColumn("graph", lit(0).cast("long"))
        )
        members_df = components_df.select("node", col("component").alias("group")).join(
            self._nodes.drop("fingerprint"), "node"
        )
        texts_df = self.docs.select(row_key().alias("key"), "text").join(
            stored(members_df, "neighbourhoods"), "key"
        )
        return stored(texts_df.drop("key").dropDuplicates(["node"]), "suspects")

    def _shingle_set(self) -> Column:
        width = self.similarity.shingle_words
        return map_texts(lambda: partial(shingle_sets, width), "binary")

    def _verify(
        self, members_df: DataFrame, compare: Comparison, schema: str
    ) -> DataFrame:
        block_fraction = greatest(
            col("shingles") / self.block_shingles, lit(1 / self.block_texts)
        )
        blocks_df = (
            assign_blocks(members_df, block_fraction)
            .withColumn("set", self._shingle_set())
            .drop("text")
        )
        return compare_in_tiles(blocks_df, compare, schema)

    def _cores(self, large_groups_df: DataFrame) -> DataFrame:
        """Return ``group, node, copies`` for the texts near the centre of each group in ``large_groups_df``."""
        members_df = self._suspects.join(large_groups_df, "group")
        rank = row_number().over(Window.partitionBy("group").orderBy(xxhash64("node")))
        sample_df = members_df.select("group", "text", rank.alias("rank")).filter(
            col("rank") <= _TEXTS_PER_CENTRE
        )
        sets_df = (
            sample_df.withColumn("set", self._shingle_set())
            .groupBy("group")
            .agg(collect_list("set").alias("sets"))
        )
        centres_df = stored(
            sets_df.select(
                "group", arrow_udf(_compute_centres, "binary")("sets").alias("centre")
            ),
            "centres",
        )
        shingled_df = (
            self._suspects.join(centres_df, "group")
            .repartition("node")
            .withColumn("set", self._shingle_set())
        )
        return stored(
            shingled_df.filter(_is_near_centre(self.similarity.threshold)).select(
                "group", "node", "copies"
            ),
            "cores",
        )

    def _links(self) -> DataFrame:
        """Return edges ``a, b`` spanning the clusters in each group (``graph``); ``links`` sums to a's match count."""
        count_links = partial(
            _count_links, Pruner(self.similarity), self.similarity.threshold
        )
        schema = "graph bigint, a bigint, b bigint, links bigint, whole boolean"
        group_sizes_df = self._suspects.groupBy("group").count()
        large_groups_df = stored(
            group_sizes_df.filter(col("count") > self.block_texts).select("group"),
            "crowds",
        )
        if large_groups_df.isEmpty():
            return materialize(
                self._verify(
                    self._suspects.withColumn("settled", lit(False)),
                    count_links,
                    schema,
                )
            )

        cores_df = self._cores(large_groups_df)
        members_df = self._suspects.join(
            cores_df.select("node", lit(True).alias("settled")), "node", "left"
        )
        verified_df = self._verify(
            members_df.fillna(False, "settled"), count_links, schema
        )
        core_sizes_df = cores_df.groupBy("group").agg(
            F.min("node").alias("leader"), F.sum("copies").alias("total")
        )
        inferred_df = cores_df.join(stored(core_sizes_df, "core-sizes"), "group")
        return materialize(
            verified_df.union(
                inferred_df.selectExpr(
                    "group", "node", "leader", "total - copies", "false"
                )
            )
        )

    @cached_property
    def _classified(self) -> DataFrame:
        """``fingerprint, key, n_links`` for every node, with the key of its cluster's canonical row as ``head``."""
        edges_df = self._links()
        # Groups that fit in one tile are already resolved; only the others need their partial components merged.
        resolved_df = edges_df.filter("whole").select(
            col("a").alias("node"), col("b").alias("component")
        )
        unresolved_df = edges_df.filter("NOT whole")
        components_df = (
            resolved_df
            if unresolved_df.isEmpty()
            else resolved_df.unionByName(
                connected_components(unresolved_df).drop("graph")
            )
        )
        link_counts_df = edges_df.groupBy(col("a").alias("node")).agg(
            F.sum("links").alias("links")
        )
        linked_df = components_df.join(link_counts_df, "node").join(
            self._nodes.select("node", "key"), "node"
        )
        canonical_keys_df = stored(
            linked_df.groupBy("component").agg(_min_key().alias("head")), "heads"
        )
        assignments_df = linked_df.join(canonical_keys_df, "component").select(
            "node", "head", "links"
        )
        return self._nodes.join(assignments_df, "node", "left").select(
            "fingerprint",
            "key",
            coalesce("head", "key").alias("head"),
            (coalesce("links", lit(0)) + col("copies") - 1).alias("n_links"),
        )


def _min_key() -> Column:
    """Aggregate to the key with the smallest id, ordering nulls last."""
    return F.min(struct(col("key.doc_id").isNull(), "key"))["key"]


def _passes_pruning(pruner: Pruner, *signature_cols: str) -> Column:
    @arrow_udf("boolean")
    def passes_pruning_udf(left: pa.Array, right: pa.Array) -> pa.Array:
        indices = np.arange(len(left))
        signatures = pa.concat_arrays([left, right]).to_numpy(zero_copy_only=False)
        return pa.array(
            np.isin(
                indices,
                pruner.survivors(signatures, indices, indices + len(indices))[0],
            )
        )

    return passes_pruning_udf(*signature_cols)


def _compute_centres(sets: pa.Array) -> pa.Array:
    return pa.array(
        [get_majority_shingles(group_sets.as_py()) for group_sets in sets], pa.binary()
    )


def _is_near_centre(threshold: float) -> Column:
    @arrow_udf("boolean")
    def is_near_centre_udf(sets: pa.Array, centres: pa.Array) -> pa.Array:
        return pa.array(
            [
                is_near_centre(shingles.as_py(), centre.as_py(), threshold)
                for shingles, centre in zip(sets, centres)
            ]
        )

    return is_near_centre_udf("set", "centre")


def _candidate_edges(
    pruner: Pruner, tile: Tile, a: np.ndarray, b: np.ndarray
) -> list[np.ndarray]:
    """Return at most one edge per node, preserving the connectivity of the pairs that pass pruning."""
    nodes = tile["node"]
    roots = leaders(nodes, *pruner.survivors(tile["signature"], a, b))
    return [roots[roots != nodes], nodes[roots != nodes]]


def _verify_pairs(
    pruner: Pruner, threshold: float, tile: Tile, a: np.ndarray, b: np.ndarray
) -> list[np.ndarray]:
    a, b = pruner.survivors(tile["signature"], a, b)
    similarity = jaccard(tile["set"], a, b)
    return [values[similarity >= threshold] for values in (a, b, similarity)]


def _find_linked_pairs(
    pruner: Pruner, threshold: float, tile: Tile, a: np.ndarray, b: np.ndarray
) -> list[np.ndarray]:
    a, b, similarity = _verify_pairs(pruner, threshold, tile, a, b)
    return [tile["node"][a], tile["node"][b], similarity]


def _count_links(
    pruner: Pruner, threshold: float, tile: Tile, a: np.ndarray, b: np.ndarray
) -> list[np.ndarray]:
    """Return the local component root and matching document count for each node with a match in this tile."""
    a, b, _ = _verify_pairs(pruner, threshold, tile, a, b)
    nodes = tile["node"]
    link_counts = np.zeros(len(tile["node"]), np.int64)
    np.add.at(link_counts, a, tile["copies"][b])
    np.add.at(link_counts, b, tile["copies"][a])
    return [
        values[link_counts > 0]
        for values in (
            tile["group"],
            nodes,
            leaders(nodes, a, b),
            link_counts,
            tile["blocks"] == 1,
        )
    ]
