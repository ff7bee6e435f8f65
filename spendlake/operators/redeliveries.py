"""Detect export files that contain the same events: repeated uploads and overlapping export windows.

A self-join on event ID would produce every pair of files that share a placeholder ID, and one pair
per ID for duplicate files. Three optimizations avoid this while keeping the result exact:

- IDs that occur in exactly the same files are collapsed into one *bundle*, weighted by ID count.
- Two files that share n IDs must share one outside each file's n - 1 most frequent, so those are excluded
  from candidate generation and only counted afterwards (prefix filtering; Chaudhuri et al., 2006).
- When only groups are needed, files already in the same connected component are never paired.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    ceil,
    coalesce,
    col,
    count_distinct,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from spendlake.functions.measures import row_count
from spendlake.operators.validation import valid_rows
from spendlake.scaling.components import connected_components
from spendlake.scaling.joins import lookup
from spendlake.scaling.ranking import top_n_per_group
from spendlake.workspace import checkpoint

MIN_SHARED_IDS = 5

_FILES_PER_TILE = 256
_PAIR_KEYS = ["file_id", "other_file_id"]


def find_overlapping_files(
    raw: DataFrame, min_shared: int = MIN_SHARED_IDS
) -> DataFrame:
    """Return pairs of files whose valid rows share at least ``min_shared`` event IDs."""
    file_events = _distinct_file_events(raw)
    pairs = _find_linked_pairs(
        _bundle_shared_ids(file_events).withColumn("team", col("file_id")), min_shared
    )
    id_counts = file_events.groupBy("file_id").agg(row_count("ids"))
    pairs_with_counts = lookup(
        lookup(pairs, id_counts, ["file_id"]),
        id_counts.toDF("other_file_id", "other_ids"),
        ["other_file_id"],
    )
    return pairs_with_counts.select(
        *_PAIR_KEYS,
        "shared_ids",
        (col("shared_ids") / least("ids", "other_ids")).alias("containment")
    )


def group_overlapping_files(
    raw: DataFrame, min_shared: int = MIN_SHARED_IDS
) -> DataFrame:
    """Assign each file to a connected component, linking files that share at least ``min_shared`` event IDs."""
    file_events = _distinct_file_events(raw)
    bundles = _bundle_shared_ids(file_events)
    # Most edges can be found without a self-join, by linking each file to the first file with the same IDs.
    initial_edges = (
        bundles.groupBy("file_id", "first_file_id")
        .agg(F.sum("weight").alias("shared_ids"))
        .where(col("shared_ids") >= min_shared)
    )
    initial_components = connected_components(initial_edges.drop("shared_ids"))
    labeled_bundles = _with_component_root(bundles, initial_components, "team")
    spanning_bundles = (
        labeled_bundles.groupBy("bundle")
        .agg((F.min("team") < F.max("team")).alias("spans_teams"))
        .where("spans_teams")
    )
    cross_edges = _find_linked_pairs(
        checkpoint(lookup(labeled_bundles, spanning_bundles, ["bundle"], "left_semi")),
        min_shared,
    )
    components = connected_components(
        initial_components.union(cross_edges.select(_PAIR_KEYS))
    )

    group_keys = ["group_file_id"]
    files = _with_component_root(
        raw.select("file_id").distinct(), components, *group_keys
    )
    event_counts = (
        _with_component_root(file_events, components, *group_keys)
        .groupBy(group_keys)
        .agg(count_distinct("event_id").alias("group_events"))
    )
    files_with_counts = lookup(
        files, files.groupBy(group_keys).agg(row_count("group_files")), group_keys
    )
    return lookup(files_with_counts, event_counts, group_keys, "left").fillna(
        {"group_events": 0}
    )


def _distinct_file_events(raw: DataFrame) -> DataFrame:
    return checkpoint(valid_rows(raw).select("file_id", "event_id").distinct())


def _bundle_shared_ids(file_events: DataFrame) -> DataFrame:
    """Return one row per file and bundle of shared IDs. Each bundle is keyed by its minimum event ID."""
    fingerprint = struct(
        *(bit_xor(xxhash64(lit(salt), "file_id")) for salt in ("low", "high"))
    )
    bundles = (
        file_events.groupBy("event_id")
        .agg(
            row_count("files"),
            F.min("file_id").alias("first_file_id"),
            fingerprint.alias("fingerprint"),
        )
        .where(col("files") > 1)
        .groupBy("files", "first_file_id", "fingerprint")
        .agg(F.min("event_id").alias("event_id"), row_count("weight"))
    )
    return checkpoint(
        lookup(
            file_events, bundles.drop("fingerprint"), ["event_id"]
        ).withColumnRenamed("event_id", "bundle")
    )


def _with_component_root(
    df: DataFrame, components: DataFrame, root_column: str
) -> DataFrame:
    roots = components.select(
        col("node").alias("file_id"), col("root").alias(root_column)
    )
    return lookup(df, roots, ["file_id"], "left").withColumn(
        root_column, coalesce(root_column, "file_id")
    )


def _find_linked_pairs(bundles: DataFrame, min_shared: int) -> DataFrame:
    """Return cross-component file pairs sharing at least ``min_shared`` IDs, with the exact ``shared_ids`` count."""
    file_bundle_keys = ["file_id", "bundle"]
    frequency_window = Window.partitionBy("file_id").orderBy("rank")
    common_bundles = (
        top_n_per_group(
            bundles, ["file_id"], [desc("files"), "bundle"], min_shared, "rank"
        )
        .withColumn("ids_so_far", F.sum("weight").over(frequency_window))
        .where(col("ids_so_far") < min_shared)
        .select(*file_bundle_keys, "weight")
    )
    rare_matches = checkpoint(
        _match_across_components(
            bundles.join(common_bundles, file_bundle_keys, "left_anti")
        )
    )

    candidates = (
        rare_matches.select(_PAIR_KEYS)
        .distinct()
        .withColumn("holder", explode(array(*_PAIR_KEYS)))
    )
    paired_file_id = when(
        col("holder") == col("file_id"), col("other_file_id")
    ).otherwise(col("file_id"))
    common_matches = (
        lookup(
            candidates,
            common_bundles.withColumnRenamed("file_id", "holder"),
            ["holder"],
        )
        .withColumn("holder", paired_file_id)
        .join(
            bundles.withColumnRenamed("file_id", "holder"),
            ["holder", "bundle"],
            "left_semi",
        )
    )
    return (
        rare_matches.unionByName(common_matches.drop("holder").distinct())
        .groupBy(_PAIR_KEYS)
        .agg(F.sum("weight").alias("shared_ids"))
        .where(col("shared_ids") >= min_shared)
    )


def _match_across_components(rare_bundles: DataFrame) -> DataFrame:
    """Pair files from different components that share a bundle, salting the join for bundles in many files."""
    num_salts = ceil(col("files") / _FILES_PER_TILE)
    other_files = rare_bundles.select(
        "bundle",
        "files",
        col("team").alias("other_team"),
        col("file_id").alias("other_file_id"),
    )
    salt = pmod(xxhash64("other_team"), num_salts).alias("tile")
    other_components = other_files.select("bundle", "other_team", salt).distinct()
    return (
        rare_bundles.withColumn("tile", explode(sequence(lit(0), num_salts - 1)))
        .join(other_components, ["bundle", "tile"])
        .where(col("team") < col("other_team"))
        .join(other_files, ["bundle", "other_team"])
        .select(*_PAIR_KEYS, "bundle", "weight")
    )
