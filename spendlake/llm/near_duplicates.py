"""Cluster near-duplicate documents into classes using ProbMinHash, LSH banding and exact verification.

1. Compute each text's signature in one pass. Exact duplicates are linked to the copy with the lowest ID, and only
   that copy is processed further.
2. Texts that match on a whole band of registers share a bucket. The best-connected member of each bucket is its
   pivot, and all buckets with the same pivot form one *candidate group*.
3. Verify each group in blocks of bounded size, each including the pivot. A block returns only the edges of a spanning
   forest rather than all pairs. This resolves every group that fits in one block, in time linear in its size.
4. In larger groups, counting each member's private shingles gives an upper bound on its similarity to the others.
   Members outside their group's main class are then compared with every block that the bound cannot prune, so no
   candidate is missed.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    flatten,
    floor,
    greatest,
    least,
    lit,
    max_by,
    octet_length,
    pmod,
    sequence,
    sha2,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from spendlake.llm.arrays import to_list_array, mix64
from spendlake.llm.frames import join_lookup, freeing_shuffles, unique_column_name
from spendlake.llm.private_shingles import (
    compute_overlap_bounds,
    similarity_upper_bound,
    aggregate_overlap_bounds,
)
from spendlake.llm.probminhash import ShingleBags
from spendlake.llm.texts import SHINGLE_WORDS, TextBuffer, map_texts, text_or_empty
from spendlake.scaling.components import connected_components
from spendlake.scaling.joins import broadcast_if_small, lookup
from spendlake.scaling.ranking import top_n_per_group
from spendlake.workspace import Materializer, materialize, scratch_space

_ROUNDING_TOLERANCE = 1e-9
_BLOCK_CAPACITY = 1_000_000
_OVERLAP_LEVELS = 100


@dataclass(frozen=True)
class NearDuplicates:
    """Links documents whose shingles have a probability Jaccard similarity of at least ``threshold``.

    A class is a connected component, identified by its lowest ``doc_id``. There are no false positives. A pair with
    similarity s is missed with probability ``(1 - s ** band_registers) ** bands``: by default 3 in a million at 0.8.
    A block holds about ``block_bytes`` of text or ``block_rows`` documents, whichever limit is reached first.

    A text shorter than a shingle is treated as a single shingle, so null, empty and blank texts form one class. Rows
    that share an ID are treated as one document with the edges of all their texts. Rows with a null ID have no class.
    """

    threshold: float = 0.8
    shingle_words: int = SHINGLE_WORDS
    bands: int = 32
    band_registers: int = 5
    block_bytes: int = 1 << 20
    block_rows: int = 256

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1:
            raise ValueError("threshold must be above 0 and at most 1")

    def with_classes(self, docs: DataFrame, output_col: str = "class_id") -> DataFrame:
        """Add each row's class ID. A document with no near duplicates gets its own ``doc_id``."""
        classes = self._classes(docs).select(
            col("node").alias("key"), col("root").alias("value")
        )
        labelled = join_lookup(
            docs, col("doc_id"), broadcast_if_small(classes), output_col
        )
        return labelled.withColumn(output_col, coalesce(output_col, "doc_id"))

    def keep_one_per_class(self, docs: DataFrame) -> DataFrame:
        """Deduplicate to one row per class, choosing the lowest ``doc_id``. All rows with a null ID are kept."""
        temp_col = unique_column_name(docs, "class")
        canonical = (
            self.with_classes(docs, temp_col)
            .where(col(temp_col).eqNullSafe(col("doc_id")))
            .drop(temp_col)
        )
        has_id = col("doc_id").isNotNull()
        if (
            docs.where(has_id)
            .groupBy("doc_id")
            .count()
            .where(col("count") > 1)
            .isEmpty()
        ):
            return canonical
        deduplicated = top_n_per_group(
            canonical.where(has_id), ["doc_id"], ["text"], 1, temp_col
        ).drop(temp_col)
        return deduplicated.union(canonical.where(~has_id))

    @property
    def _enough(self) -> float:
        return self.threshold - _ROUNDING_TOLERANCE

    def _classes(self, docs: DataFrame) -> DataFrame:
        """Return ``node`` and ``root`` for every document that is not the root of its class."""
        texts = docs.select(
            col("doc_id").cast("bigint"), text_or_empty().alias("text")
        ).dropna(subset="doc_id")
        with freeing_shuffles(docs.sparkSession), scratch_space(
            docs.sparkSession, "near-duplicates"
        ) as checkpoint:
            sketches = checkpoint(self._sketches(texts))
            digests = sketches.groupBy("digest").agg(
                F.min("doc_id").alias("first"), count("*").alias("copies")
            )
            exact_edges = checkpoint(
                lookup(sketches, digests.where(col("copies") > 1), ["digest"]).select(
                    "doc_id", "first"
                )
            )
            unique_sketches = sketches.groupBy("digest", "load", "buckets").agg(
                F.min("doc_id").alias("doc_id")
            )
            members = checkpoint(_build_candidate_groups(unique_sketches, checkpoint))

            candidate_ids = checkpoint(
                members.select(
                    explode(array("doc_id", "pivot")).alias("doc_id")
                ).distinct()
            )
            texts = checkpoint(
                texts.join(broadcast_if_small(candidate_ids), "doc_id").distinct()
            )
            edges = self._verified_links(_assign_pivot_tiles(members), texts).union(
                exact_edges
            )
            classes = connected_components(edges, checkpoint)

            large_groups = members.where(col("blocks") > 1)
            if not large_groups.isEmpty():
                tiles = _assign_cross_class_tiles(
                    self._unsettled(large_groups, classes, texts, checkpoint),
                    self._enough,
                )
                classes = connected_components(
                    self._verified_links(tiles, texts).union(classes), checkpoint
                )
            return materialize(classes, "duplicate-classes")

    def _unsettled(
        self,
        members: DataFrame,
        classes: DataFrame,
        texts: DataFrame,
        checkpoint: Materializer,
    ) -> DataFrame:
        """Return the members that could still match another class, with their ``class_id`` and ``overlap``."""
        labelled = members.join(classes, col("doc_id") == col("node"), "left")
        labelled = checkpoint(
            labelled.select(
                "pivot", "doc_id", "load", coalesce("root", "doc_id").alias("class_id")
            )
        )
        docs = labelled.groupBy("doc_id", "class_id").agg(F.max("load").alias("load"))
        (num_blocks,) = docs.agg(_required_blocks(F.sum("load"))).first()
        overlap_bounds = compute_overlap_bounds(
            docs.join(texts, "doc_id"), self.shingle_words, num_blocks
        )
        return checkpoint(
            labelled.join(
                overlap_bounds.where(col("overlap.weight") >= self._enough), "doc_id"
            )
        )

    def _sketches(self, texts: DataFrame) -> DataFrame:
        """Compute each text's digest, LSH buckets and ``load`` (its size in millionths of a block)."""
        bucket_fn = partial(
            _compute_lsh_buckets,
            shingle_words=self.shingle_words,
            bands=self.bands,
            registers=self.band_registers,
        )
        block_fraction = greatest(
            octet_length("text") / self.block_bytes, lit(1 / self.block_rows)
        )
        return texts.select(
            "doc_id",
            unhex(sha2("text", 256)).alias("digest"),
            ceil(least(block_fraction, lit(0.5)) * _BLOCK_CAPACITY).alias("load"),
            map_texts(bucket_fn, "array<bigint>", "text").alias("buckets"),
        )

    def _verified_links(self, tiles: DataFrame, texts: DataFrame) -> DataFrame:
        """Return enough edges between classes to connect all near duplicates assigned to the same ``tile``."""
        shingle_words = self.shingle_words
        threshold = self._enough

        def find_spanning_edges(tile: pa.Table) -> pa.Table:
            bags = ShingleBags.of(TextBuffer.of(tile["text"]), shingle_words)
            class_ids = tile["class_id"].to_numpy()
            merged_ids = _merge_similar_classes(bags, class_ids, threshold)
            return pa.table({"node": class_ids, "root": merged_ids}).filter(
                class_ids != merged_ids
            )

        tiled_texts = tiles.join(texts, "doc_id").select("tile", "class_id", "text")
        return tiled_texts.groupBy("tile").applyInArrow(
            find_spanning_edges, "node bigint, root bigint"
        )


def _compute_lsh_buckets(
    texts: pa.Array, shingle_words: int, bands: int, registers: int
) -> pa.Array:
    """Return one hash per signature band for each text."""
    signatures = ShingleBags.of(TextBuffer.of(texts), shingle_words).signatures(
        bands * registers
    )
    keys = np.arange(bands, dtype=np.uint64)
    for register in np.hsplit(signatures, registers):
        keys = mix64(keys + register)
    return to_list_array(keys.view(np.int64))


def _merge_similar_classes(
    bags: ShingleBags, classes: np.ndarray, threshold: float
) -> np.ndarray:
    """Merge the classes of similar texts, comparing only cross-class pairs whose upper bound meets ``threshold``."""
    classes = classes.copy()
    is_candidate = np.triu(bags.similarity_bounds() >= threshold, 1)
    for i in np.flatnonzero(is_candidate.any(axis=1)):
        for j in np.flatnonzero(is_candidate[i] & (classes != classes[i])):
            if classes[i] != classes[j] and bags.similarity(i, j) >= threshold:
                low, high = sorted(classes[[i, j]])
                classes[classes == high] = low
    return classes


def _required_blocks(load: Column) -> Column:
    return ceil(load / _BLOCK_CAPACITY)


def _assign_hash_bucket(num_buckets: Column | str) -> Column:
    return pmod(xxhash64("pivot", "doc_id"), num_buckets)


def _build_candidate_groups(sketches: DataFrame, checkpoint: Materializer) -> DataFrame:
    """Return each group's ``pivot``, its other members with their ``load``, and the number of ``blocks`` they need."""
    entries = sketches.select("doc_id", "load", explode("buckets").alias("bucket"))
    bucket_sizes = (
        entries.groupBy("bucket").agg(count("*").alias("crowd")).where(col("crowd") > 1)
    )
    degree = F.sum("crowd").over(Window.partitionBy("doc_id"))
    collisions = checkpoint(
        lookup(entries, bucket_sizes, ["bucket"]).select(
            "bucket", "doc_id", "load", degree.alias("reach")
        )
    )
    pivots = collisions.groupBy("bucket").agg(
        max_by("doc_id", struct("reach", "doc_id")).alias("pivot")
    )
    members = lookup(collisions, pivots, ["bucket"]).where(
        col("doc_id") != col("pivot")
    )
    members = checkpoint(members.select("pivot", "doc_id", "load").distinct())
    return lookup(
        members,
        members.groupBy("pivot").agg(_required_blocks(F.sum("load")).alias("blocks")),
        ["pivot"],
    )


def _assign_pivot_tiles(members: DataFrame) -> DataFrame:
    """Assign members to one tile per block, replicating the pivot to each tile."""
    tile = xxhash64("pivot", _assign_hash_bucket("blocks"))
    assignments = members.select(
        tile.alias("tile"), explode(array("doc_id", "pivot")).alias("doc_id")
    ).distinct()
    return assignments.withColumn("class_id", col("doc_id"))


def _assign_cross_class_tiles(large_groups: DataFrame, threshold: float) -> DataFrame:
    """Assign tiles for multi-block groups, pairing each block outside the main class with another block or itself.

    A member is assigned only to tiles with a cohort it could match. The main class is never compared with itself.
    """
    class_loads = large_groups.groupBy("pivot", "class_id").agg(
        F.sum("load").alias("load")
    )
    main_classes = class_loads.groupBy("pivot").agg(
        max_by("class_id", struct("load", "class_id")).alias("main_class")
    )
    is_main = col("class_id") == col("main_class")
    level = floor(col("overlap.weight") * _OVERLAP_LEVELS)
    members = lookup(large_groups, main_classes, ["pivot"]).withColumns(
        {"inside": is_main, "level": level}
    )

    def is_candidate(cohort: Column) -> Column:
        return ~(is_main & cohort["inside"]) & (
            similarity_upper_bound(col("overlap"), cohort["overlap"]) >= threshold
        )

    def get_block_ids(cohort: Column) -> Column:
        return sequence(
            _block_at_offset(cohort, lit(0)),
            _block_at_offset(cohort, cohort["load"] - 1),
        )

    own_cohort = F.filter(
        "cohorts",
        lambda cohort: (cohort["inside"] == is_main) & (cohort["level"] == level),
    )[0]
    candidate_blocks = array_distinct(
        flatten(transform(F.filter("cohorts", is_candidate), get_block_ids))
    )
    tile = xxhash64("pivot", least("block", "partner"), greatest("block", "partner"))
    return (
        lookup(members, _build_cohorts(members), ["pivot"])
        .withColumn("own", own_cohort)
        .withColumn(
            "block", _block_at_offset(col("own"), _assign_hash_bucket("own.load"))
        )
        .withColumn("partner", explode(candidate_blocks))
        .select(tile.alias("tile"), "doc_id", "class_id")
    )


def _build_cohorts(members: DataFrame) -> DataFrame:
    """Build the ``cohorts`` of each candidate group that has members outside its main class.

    There is at most one cohort per overlap level on each side (inside and outside the main class). Each side's cohorts
    are laid out contiguously from their ``start`` offsets, so small cohorts share a block.
    """
    start = F.sum("load").over(
        Window.partitionBy("pivot", "inside").orderBy("level")
    ) - col("load")
    return (
        members.groupBy("pivot", "inside", "level")
        .agg(
            F.sum("load").alias("load"),
            aggregate_overlap_bounds(col("overlap")).alias("overlap"),
        )
        .withColumn("start", start)
        .groupBy("pivot")
        .agg(
            collect_list(struct("inside", "level", "start", "load", "overlap")).alias(
                "cohorts"
            )
        )
        .where(array_contains("cohorts.inside", False))
    )


def _block_at_offset(cohort: Column, offset: Column) -> Column:
    """Return the ID of the block at ``offset`` within a cohort's load. Blocks of the main class have negative IDs."""
    block = floor((cohort["start"] + offset) / _BLOCK_CAPACITY)
    return when(cohort["inside"], -1 - block).otherwise(block)
