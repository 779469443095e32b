"""Near-duplicate detection: SetSketch LSH banding, likelihood estimation, exact verification and connected components.

1. Sketch each document. Documents with identical shingle sets are collapsed to one representative up front.
2. Hash bands of registers into buckets and pick one pivot per bucket. Buckets with the same pivot form a
   neighbourhood, so each text is shuffled once per neighbourhood rather than once per band or candidate pair.
3. Split each neighbourhood into bounded-size blocks, all of which include the pivot, and search each block.
4. Compare the remaining cross-block pairs. By now a large neighbourhood is mostly one component (duplicates) or mostly
   documents with too much unique content to match (pages sharing a template). Only the outliers need comparing with
   the other blocks. This is done in tiles of two blocks, with no cap, so no edges are lost.

Candidate pairs are never materialized as rows: each task returns only the edges that merged two components.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bayledger.llm import setsketch
from bayledger.llm.batches import slice_by_bytes, rebatch_by_group
from bayledger.llm.corpus import (
    NULL_ID_SENTINEL,
    ROW_KEY_TYPE,
    drop_rows,
    deduplicate_by_key,
    row_key,
    store,
    text_bytes,
    join_results,
)
from bayledger.llm.shingles import Similarity, Tile
from bayledger.operators.components import connected_components
from bayledger.operators.joins import join_groups

BLOCK_BYTES = 4 << 20
# Fixed overhead added to each document's text size, which also bounds the number of documents per block.
_DOCUMENT_BYTES = 8192
_TEXT_BYTES_PER_BATCH = 512 << 10
_TILE_KEYS = ("pivot", "first_block", "second_block")


def _compute_sketches(texts: DataFrame, similarity: Similarity) -> DataFrame:
    n_bands, band_width = similarity.banding()

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[rows]
            for batch in batches
            for rows in slice_by_bytes(batch["data"], _TEXT_BYTES_PER_BATCH)
        ):
            shingle_sets = [
                similarity.shingles(text) for text in chunk["data"].to_pylist()
            ]
            columns = {
                "row": chunk["row"],
                "weight": chunk["weight"],
                "n_shingles": [len(shingles) for shingles in shingle_sets],
                "set_digest": [
                    xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets
                ],
                "registers": [
                    registers.tobytes()
                    for registers in setsketch.sketch_sets(
                        shingle_sets, n_bands * band_width
                    )
                ],
            }
            yield pa.record_batch(columns)

    weighted = texts.withColumn(
        "weight", F.length("data").cast("bigint") + _DOCUMENT_BYTES
    )
    schema = f"row {ROW_KEY_TYPE}, weight bigint, n_shingles bigint, set_digest binary, registers binary"
    return store(deduplicate_by_key(weighted.mapInArrow(sketch_batches, schema), "row"))


def _find_identical_sets(sketches: DataFrame) -> DataFrame:
    """Map ``row`` to ``twin``, the smallest row key with the same non-empty shingle set, excluding self-matches."""
    digests = sketches.filter(F.col("n_shingles") > 0).select("row", "set_digest")
    groups = digests.groupBy("set_digest").agg(
        F.min("row").alias("twin"), F.count("*").alias("n")
    )
    duplicate_groups = store(groups.filter(F.col("n") > 1))
    members = join_groups(
        digests,
        duplicate_groups,
        ["set_digest"],
        "row",
        "inner",
        duplicate_groups,
        F.col("n"),
    )
    return store(
        members.filter(F.col("row") != F.col("twin")).select("row", "twin").distinct()
    )


def _assign_pivots(sketches: DataFrame, similarity: Similarity) -> DataFrame:
    """Return ``row``, ``pivot`` and ``owned_bands``, a bitmask of the bands that map the row to that pivot."""
    n_bands, band_width = similarity.banding()
    band_bytes = band_width * setsketch.REGISTER.itemsize
    band_registers = F.substring(
        "registers", F.col("band") * band_bytes + 1, F.lit(band_bytes)
    )
    banded = sketches.withColumn(
        "band", F.explode(F.sequence(F.lit(0), F.lit(n_bands - 1)))
    )
    entries = banded.select(
        "row", "band", F.xxhash64("band", band_registers).alias("bucket")
    )
    buckets = entries.groupBy("bucket").agg(
        F.min(F.xxhash64("row")).alias("pivot"), F.count("*").alias("n")
    )
    shared_buckets = store(buckets.filter(F.col("n") > 1))
    members = join_groups(
        entries, shared_buckets, ["bucket"], "row", "inner", shared_buckets, F.col("n")
    ).repartition("row")
    return members.groupBy("row", "pivot").agg(
        F.bit_or(F.expr("shiftleft(1L, band)")).alias("owned_bands")
    )


def _hash_to_block(n_blocks: Column) -> Column:
    return F.pmod(F.xxhash64("row", "pivot"), n_blocks)


def _index_sequence(limit: Column) -> Column:
    return F.sequence(F.lit(0).cast("bigint"), limit - 1)


def _build_intra_block_tiles(members: DataFrame, crowded: DataFrame) -> DataFrame:
    """Build one tile per block, replicating the pivot to each of its blocks to connect duplicates across them."""
    joined = join_groups(
        members,
        crowded.select("pivot", "blocks"),
        ["pivot"],
        "row",
        "left",
        crowded,
        F.col("n"),
    )
    n_blocks = F.coalesce("blocks", F.lit(1))
    block_ids = F.when(
        F.xxhash64("row") == F.col("pivot"), _index_sequence(n_blocks)
    ).otherwise(F.array(_hash_to_block(n_blocks)))
    tile_columns = {
        "first_block": F.col("block"),
        "second_block": F.col("block"),
        "root": F.col("row"),
    }
    return joined.withColumn("block", F.explode(block_ids)).withColumns(tile_columns)


def _with_shared_shingles(members: DataFrame, similarity: Similarity) -> DataFrame:
    """Add ``n_shared``, the number of a member's shingles found in another component, and drop members with none."""

    @F.arrow_udf("array<bigint>")
    def compute_shingles(texts: pa.Array) -> pa.Array:
        return pa.array(
            [similarity.shingles(text.as_py()).view(np.int64) for text in texts],
            pa.list_(pa.int64()),
        )

    shingle_sets = store(
        deduplicate_by_key(members, "row").select(
            "row", "root", compute_shingles("data").alias("shingles")
        )
    )
    entries = shingle_sets.select(
        "row",
        F.xxhash64("root").alias("component"),
        F.explode("shingles").alias("shingle"),
    )
    spans_components = (F.min("component") != F.max("component")).alias("in_several")
    shared = store(
        entries.groupBy("shingle")
        .agg(spans_components, F.count("*").alias("n"))
        .filter("in_several")
    )
    counts = (
        join_groups(
            entries, shared, ["shingle"], "row", "left_semi", shared, F.col("n")
        )
        .groupBy("row")
        .count()
    )
    return members.join(counts.withColumnRenamed("count", "n_shared"), "row")


def _assign_parts(members: DataFrame, similarity: Similarity) -> DataFrame:
    """Keep members that can still gain an edge, and assign each to a ``part`` that needs no internal comparisons.

    Each component forms a part, and all low-overlap documents share the null part. A low-overlap document has too
    many unique shingles to reach the similarity threshold with any document that has at least as many.
    """
    n_shared = F.col("n_shared")
    n_shingles = F.col("n_shingles")
    is_low_overlap = 100 * n_shared < similarity.percent * (2 * n_shingles - n_shared)
    candidates = _with_shared_shingles(members, similarity).filter(
        100 * n_shared >= similarity.percent * n_shingles
    )
    return store(candidates.withColumn("part", F.when(~is_low_overlap, F.col("root"))))


def _build_cross_block_tiles(members: DataFrame, block_bytes: int) -> DataFrame:
    """Build tiles pairing each outlier block with every other block. Outliers lie outside the highest-weight part."""
    parts = members.groupBy("pivot", "part").agg(
        F.sum("weight").alias("weight"), F.count("*").alias("n")
    )
    layouts = parts.groupBy("pivot").agg(
        F.max(F.struct("weight", "part"))["part"].alias("core"),
        F.ceil(F.max("weight") / block_bytes).alias("core_blocks"),
        F.ceil((F.sum("weight") - F.max("weight")) / block_bytes).alias("stray_blocks"),
        F.sum("n").alias("n"),
    )
    layouts = store(layouts.filter(F.col("stray_blocks") > 0))
    in_core = F.col("part").eqNullSafe(F.col("core"))
    core_blocks = F.col("core_blocks")
    outlier_blocks = F.col("stray_blocks")
    return (
        join_groups(members, layouts, ["pivot"], "row", "inner", layouts, F.col("n"))
        .withColumn(
            "block",
            F.when(in_core, outlier_blocks + _hash_to_block(core_blocks)).otherwise(
                _hash_to_block(outlier_blocks)
            ),
        )
        .withColumn(
            "other",
            F.explode(
                _index_sequence(
                    F.when(in_core, outlier_blocks).otherwise(
                        outlier_blocks + core_blocks
                    )
                )
            ),
        )
        .withColumns(
            {
                "first_block": F.least("block", "other"),
                "second_block": F.greatest("block", "other"),
            }
        )
    )


def _search(tiled: DataFrame, similarity: Similarity) -> DataFrame:
    """Search each tile for near-duplicates and return the edges between their ``root`` values."""

    def search_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, offsets in rebatch_by_group(batches, *_TILE_KEYS):
            registers = np.frombuffer(
                b"".join(table["registers"].to_pylist()), setsketch.REGISTER
            )
            numeric_columns = (
                table[name].to_numpy()
                for name in ("n_shingles", "owned_bands", "block")
            )
            roots = table["root"].combine_chunks()
            labels = np.unique(
                np.column_stack(roots.flatten()), axis=0, return_inverse=True
            )[1].ravel()
            columns = [
                table["data"].to_pylist(),
                registers.reshape(len(table), -1),
                *numeric_columns,
                labels,
            ]
            edges = [
                (start + src, start + dst)
                for start, stop in pairwise(offsets.tolist())
                for src, dst in Tile(*(column[start:stop] for column in columns)).links(
                    similarity
                )
            ]
            if edges:
                yield pa.record_batch(
                    [roots.take(endpoints) for endpoints in np.array(edges).T],
                    names=["one", "other"],
                )

    projected = tiled.select(
        *_TILE_KEYS, "block", "root", "data", "registers", "n_shingles", "owned_bands"
    )
    partitioned = projected.repartitionByRange(*_TILE_KEYS).sortWithinPartitions(
        *_TILE_KEYS, "root"
    )
    return partitioned.mapInArrow(
        search_tiles, f"one {ROW_KEY_TYPE}, other {ROW_KEY_TYPE}"
    )


def _with_root(rows: DataFrame, components: DataFrame, node: Column) -> DataFrame:
    joined = join_groups(
        rows.withColumn("node", node), components, ["node"], "row", "left"
    )
    return joined.withColumn("root", F.coalesce("root", "node")).drop("node")


def _find_components(
    texts: DataFrame, sketches: DataFrame, similarity: Similarity, block_bytes: int
) -> DataFrame:
    """Cluster documents with distinct shingle sets, returning ``node`` and ``root`` for those with an edge."""
    pivots_by_row = _assign_pivots(sketches, similarity).groupBy("row")
    pivot_lists = pivots_by_row.agg(
        F.collect_list(F.struct("pivot", "owned_bands")).alias("places")
    )
    candidates = store(
        deduplicate_by_key(
            pivot_lists.join(sketches.drop("set_digest"), "row").join(texts, "row"),
            "row",
        )
    )
    members = candidates.select("*", F.inline("places")).drop("places")

    sizes = members.groupBy("pivot").agg(
        F.ceil(F.sum("weight") / block_bytes).alias("blocks"), F.count("*").alias("n")
    )
    oversized = store(sizes.filter(F.col("blocks") > 1))
    components = connected_components(
        _search(_build_intra_block_tiles(members, oversized), similarity)
    )
    if oversized.isEmpty():
        return components
    multi_block_members = join_groups(
        members, oversized, ["pivot"], "row", "left_semi", oversized, F.col("n")
    )
    unresolved = _assign_parts(
        store(_with_root(multi_block_members, components, F.col("row"))), similarity
    )
    return connected_components(
        components.union(
            _search(_build_cross_block_tiles(unresolved, block_bytes), similarity)
        )
    )


def find_near_duplicates(
    docs: DataFrame, similarity: Similarity, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return ``row``, ``n_shingles`` and ``root`` (the smallest row key in the component) for each distinct row key.

    ``block_bytes`` limits how much data a task compares at a time. It does not affect the result.
    """
    texts = docs.select(row_key().alias("row"), text_bytes().alias("data"))
    sketches = _compute_sketches(texts, similarity)
    identical_sets = _find_identical_sets(sketches)
    representatives = store(
        sketches.filter(F.col("n_shingles") > 0).join(
            identical_sets, "row", "left_anti"
        )
    )
    components = _find_components(texts, representatives, similarity, block_bytes)
    shingle_counts = sketches.select("row", "n_shingles").join(
        identical_sets, "row", "left"
    )
    return _with_root(shingle_counts, components, F.coalesce("twin", "row")).drop(
        "twin"
    )


def mark_near_duplicates(
    docs: DataFrame, similarity: Similarity, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` (the smallest ID in the connected component) and ``kept`` to every document.

    Null or blank texts have no shingles and never match. Rows with the same ID and text get the same result. If
    different texts share a component's smallest ID, only one is kept. A row with a null ID is kept only if all IDs in
    its component are null.
    """

    def build_columns(result: Column) -> dict[str, Column]:
        component_id = F.nullif(result["root"]["id"], F.lit(NULL_ID_SENTINEL))
        return {
            "n_shingles": result["n_shingles"],
            "component_id": component_id,
            "kept": result["kept"],
        }

    components = find_near_duplicates(docs, similarity, block_bytes)
    return join_results(
        docs,
        components.withColumn("kept", F.col("row") == F.col("root")),
        build_columns,
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return exactly one unmodified row per connected component: the one with the smallest ID."""
    return drop_rows(
        docs,
        find_near_duplicates(docs, similarity, block_bytes).filter(
            F.col("row") != F.col("root")
        ),
    )
