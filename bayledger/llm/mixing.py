"""Mix sources to target weights with a Pfair schedule (Baruah et al., 1996).

Each source is shuffled and split into blocks. For a source with fraction w of the total weight, block j (zero-based)
is released at slot floor(j / w) and has its deadline at slot ceil((j + 1) / w). Every block is scheduled between the
two, so after any t slots each source's block count differs from t * w by less than one.

Sources of equal weight are scheduled round-robin in one lane with their combined weight. Each turn's release and
deadline fall within those of the block assigned to it, so the per-source bound still holds. Sources stay in DataFrames:
only their distinct sizes and weights are collected, and fewer than sqrt(2 * n) distinct positive integers can sum to n.

With integer weights the schedule is periodic. One period is planned, and each block's slot is computed from it.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bayledger.functions.rounding import integer_divide
from bayledger.llm.corpus import spare_name, store
from bayledger.llm.pfair import build_schedule
from bayledger.operators.joins import join_groups
from bayledger.operators.literals import literal_table
from bayledger.operators.numbering import with_row_number_by_sort
from bayledger.operators.skew import find_hot_keys, with_salt_count

BLOCK_SIZE = 4
# Catch-all key in a weights table, covering unlisted sources and documents with a null source.
OTHER_SOURCES = None
# A source is keyed by its weight and its row number among the sources with that weight.
_STREAM_KEYS = ["weight", "member"]
_RANGES_PER_BATCH = 4096


def temperature_weights(
    docs: DataFrame,
    temperature: float = 2.0,
    used_share: float = 0.8,
    parts: int | None = None,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return a ``weight`` per ``source`` for a mix of ``used_share`` of the documents, upweighting small sources.

    Sources are sampled in proportion to ``documents ** (1 / temperature)``, capped at their size. The weight is the
    number of blocks needed for the sampled documents, since a partial block still occupies a slot. If ``parts`` is
    set, the weights are instead scaled to sum to approximately ``parts``, with a minimum of 1 each.
    """
    sizes = store(docs.groupBy("source").agg(F.count("*").alias("size")))
    histogram = sorted(sizes.groupBy("size").count().collect())
    budget = target_docs = used_share * sum(
        size * n_sources for size, n_sources in histogram
    )
    normalizer = math.fsum(
        n_sources * size ** (1 / temperature) for size, n_sources in histogram
    )
    weights = []
    for size, n_sources in histogram:
        quota = min(size, budget * size ** (1 / temperature) / normalizer)
        weights.append(
            (
                size,
                max(
                    1,
                    (
                        round(parts * quota / target_docs)
                        if parts
                        else -(-round(quota) // block_size)
                    ),
                ),
            )
        )
        budget = budget - n_sources * quota
        normalizer = normalizer - n_sources * size ** (1 / temperature)
    return sizes.join(
        literal_table(docs.sparkSession, weights, "size", "weight"), "size"
    ).select("source", "weight")


def _rank_within_streams(df: DataFrame, seed: int) -> tuple[DataFrame, DataFrame]:
    """Return the rows with their ``rank`` in their shuffled stream, and the ``size`` of each non-empty stream.

    Large streams are split into hash ranges, each ranked in its own window. Ranks do not depend on the range count.
    """
    stream_key = F.xxhash64(*_STREAM_KEYS)
    sort_key = F.shiftrightunsigned(F.xxhash64(F.lit(f"seed {seed}"), "doc_id"), 32)
    salted = with_salt_count(
        df, stream_key, find_hot_keys(df, stream_key, min_rows=1), "shares"
    )
    bucketed = salted.withColumn("share", F.shiftright(sort_key * F.col("shares"), 32))
    offset = F.sum("count").over(
        Window.partitionBy(*_STREAM_KEYS).orderBy("share")
    ) - F.col("count")
    buckets = store(
        bucketed.groupBy(*_STREAM_KEYS, "share").count().withColumn("before", offset)
    )
    local_rank = F.row_number().over(
        Window.partitionBy(*_STREAM_KEYS, "share").orderBy(sort_key, "doc_id")
    )
    ranked = bucketed.join(buckets, [*_STREAM_KEYS, "share"]).withColumn(
        "rank", F.col("before") + local_rank - 1
    )
    return ranked.select(*df.columns, "rank"), buckets.groupBy(*_STREAM_KEYS).agg(
        F.sum("count").alias("size")
    )


def _find_cutoff_slot(
    first_empty_slots: DataFrame, stop: int, weight_budget: int
) -> int:
    """Return the first ``slot`` below ``stop`` where exhausted sources' weight exceeds ``weight_budget``, or 0."""
    start = 0
    while stop - start > 1:
        width = -(-(stop - start) // _RANGES_PER_BATCH)
        in_range = first_empty_slots.filter(F.col("slot").between(start, stop - 1))
        ranges = in_range.groupBy(
            integer_divide(F.col("slot") - start, F.lit(width))
        ).sum("weight")
        for range_index, exhausted_weight in sorted(ranges.collect()):
            if exhausted_weight > weight_budget:
                start, stop = (
                    start + range_index * width,
                    start + (range_index + 1) * width,
                )
                break
            weight_budget -= exhausted_weight
        else:
            return 0
    return start


def mix_sources(
    docs: DataFrame,
    weights: DataFrame | Mapping[str | None, int],
    block_size: int = BLOCK_SIZE,
    seed: int = 0,
    slack: float = 0.005,
) -> DataFrame:
    """Assign each document a position in a stream that interleaves sources in proportion to integer ``weights``.

    ``weights`` is a mapping, or a DataFrame of any size with ``source`` and ``weight`` columns.

    Adds ``block`` (the per-source index of a block of ``block_size`` documents), its ``release``, ``deadline`` and
    ``slot``, the document's ``position`` in the stream, and ``on_target``. An exhausted source leaves its slots empty,
    and the others keep their proportions. The stream is on target until exhausted sources account for more than
    ``slack`` of the total weight.

    No rows are dropped or duplicated. A source with a missing or zero weight gets nulls and is not on target; a null
    source falls under ``OTHER_SOURCES``. Text is not read. Rows with a null or duplicate ID each get a position.
    """
    spark = docs.sparkSession
    weight = F.col("weight")
    block = F.col("block")
    slot = F.col("slot")
    if isinstance(weights, Mapping):
        weights = spark.createDataFrame(
            list(weights.items()), "source string, weight bigint"
        )
    source_weights = weights.groupBy("source").agg(
        F.zeroifnull(F.sum(weight)).alias("weight")
    )
    streams = store(
        with_row_number_by_sort(source_weights, ["source"], "member", ["weight"])
    )
    default_stream = streams.filter(F.col("source").isNull()).select(
        *_STREAM_KEYS
    ).first() or (0, 0)
    doc_structs = docs.select(F.struct("*").alias("doc"), "doc_id", "source")
    joined = join_groups(doc_structs, streams, ["source"], "doc_id", "left")
    fallback = {
        name: F.coalesce(name, F.lit(value))
        for name, value in zip(_STREAM_KEYS, default_stream, strict=True)
    }
    ranked, sizes = _rank_within_streams(joined.withColumns(fallback), seed)

    n_blocks = integer_divide(F.zeroifnull("size") + block_size - 1, F.lit(block_size))
    first_empty_blocks = (
        streams.join(sizes, _STREAM_KEYS, "left")
        .filter(weight != 0)
        .withColumn("block", n_blocks)
    )
    lanes = sorted(
        first_empty_blocks.groupBy("weight").agg(F.count("*"), F.max(block)).collect()
    )
    if any(w < 0 for w, _, _ in lanes):
        raise ValueError("weights must not be negative")
    lane_weights = [w * n_sources for w, n_sources, _ in lanes]
    total_weight = sum(lane_weights)
    divisor = math.gcd(*lane_weights) or 1
    reduced_weights = [lane_weight // divisor for lane_weight in lane_weights]
    period = total_weight // divisor
    last_deadline = max(
        (-(-(max_block + 1) * total_weight // w) for w, _, max_block in lanes),
        default=0,
    )
    schedule = store(build_schedule(spark, reduced_weights, min(period, last_deadline)))
    lane_rows = [
        (w, lane, n_sources, reduced_weights[lane])
        for lane, (w, n_sources, _) in enumerate(lanes)
    ]

    def with_slots(df: DataFrame) -> DataFrame:
        turns = (
            df.join(
                literal_table(spark, lane_rows, "weight", "lane", "members", "part"),
                "weight",
                "left",
            )
            .withColumn("in_lane", block * F.col("members") + F.col("member") - 1)
            .withColumn("turn", F.col("in_lane") % F.col("part"))
        )
        scheduled = join_groups(turns, schedule, ["lane", "turn"], "in_lane", "left")
        return scheduled.withColumn(
            "slot",
            integer_divide(F.col("in_lane"), F.col("part")) * period + F.col("offset"),
        )

    def blocks_to_slots(
        block_count: Column, rounding_offset: Column | int = 0
    ) -> Column:
        # Cast to decimal because the product may overflow 64 bits.
        return integer_divide(
            block_count.cast("decimal(19, 0)") * total_weight + rounding_offset, weight
        )

    cutoff_slot = _find_cutoff_slot(
        store(with_slots(first_empty_blocks).select(slot, weight)),
        last_deadline,
        math.floor(slack * total_weight),
    )
    output_columns = {
        "block": block,
        "release": blocks_to_slots(block),
        "deadline": blocks_to_slots(block + 1, weight - 1),
        "slot": slot,
        "position": slot * block_size + F.col("rank") % block_size,
        "on_target": F.coalesce(slot < cutoff_slot, F.lit(False)),
    }
    struct_col = spare_name("place")
    return (
        with_slots(
            ranked.withColumn("block", integer_divide(F.col("rank"), F.lit(block_size)))
        )
        .select(
            "doc.*",
            F.struct(
                *(value.alias(name) for name, value in output_columns.items())
            ).alias(struct_col),
        )
        .withColumns({name: F.col(struct_col)[name] for name in output_columns})
        .drop(struct_col)
    )
