"""Best-fit packing of documents into training sequences, planned from a histogram of piece lengths.

The histogram has at most one entry per possible length, so planning time is independent of corpus size. For each
length, the plan lists ranges of sequences, the number of pieces per sequence and their starting offset. Each piece is
then assigned a slot by its rank among pieces of the same length (based on Krell et al., 2021, and Ding et al., 2024).
"""

from bisect import bisect_left, insort
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bayledger.functions.rounding import integer_divide
from bayledger.llm.batches import slice_by_bytes
from bayledger.llm.corpus import spare_name, store, text_or_empty
from bayledger.llm.ranks import rank_within_groups
from bayledger.llm.tokens import ID_BYTES, pack_ids, broadcast_encoder
from bayledger.operators.literals import literal_table

SEQUENCE_TOKENS = 2048
_TEXT_BYTES_PER_BATCH = 8 << 20


class SlotAllocation(NamedTuple):
    """A range of ``sequences`` consecutive sequences, each holding ``each`` equal-length pieces starting at ``offset``."""

    length: int
    first_rank: int
    first_sequence: int
    sequences: int
    each: int
    offset: int


def plan_slots(histogram: Mapping[int, int], capacity: int) -> list[SlotAllocation]:
    """Run best-fit decreasing on a length histogram, using the same number of sequences as piece-by-piece packing.

    Open sequences are tracked as ranges of ``(free space, first sequence, count)``. Each length adds at most three
    ranges, and a sequence holds fewer than ``sqrt(2 * capacity)`` distinct lengths, so capacity alone bounds plan size.
    """
    if not all(
        isinstance(length, int) and 0 < length <= capacity for length in histogram
    ):
        raise ValueError(f"pieces must have 1 to {capacity} tokens")
    plan, open_ranges, num_sequences = [], [], 0
    for length in sorted(histogram, reverse=True):
        placed = 0
        while remaining := histogram[length] - placed:
            best_fit = bisect_left(open_ranges, (length,))
            free, first, available = (
                open_ranges.pop(best_fit)
                if best_fit < len(open_ranges)
                else (capacity, num_sequences, remaining)
            )
            per_sequence = min(free // length, remaining)
            used = min(available, remaining // per_sequence)
            plan.append(
                SlotAllocation(
                    length, placed, first, used, per_sequence, capacity - free
                )
            )
            placed += used * per_sequence
            if free == capacity:
                num_sequences += used
            elif used < available:
                insort(open_ranges, (free, first + used, available - used))
            if free > per_sequence * length:
                insort(open_ranges, (free - per_sequence * length, first, used))
    return plan


def tokenize_and_split(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = 0,
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split it only if it exceeds ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length`` and ``ids`` (packed
    as little-endian unsigned 32-bit integers). A null or empty text yields one piece containing only ``end_id``. Rows
    with null or duplicate ids are processed too. All other columns are dropped.
    """
    encoder = broadcast_encoder(docs.sparkSession, tokenizer_file)
    end_token = pack_ids([end_id])
    piece_bytes = capacity * ID_BYTES

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[rows]
            for batch in batches
            for rows in slice_by_bytes(batch["text"], _TEXT_BYTES_PER_BATCH)
        ):
            encoded_docs = (
                ids.as_py() + end_token for ids in encoder().encode(chunk["text"])
            )
            pieces = [
                (row, start // piece_bytes, ids[start : start + piece_bytes])
                for row, ids in enumerate(encoded_docs)
                for start in range(0, len(ids), piece_bytes)
            ]
            rows, piece_indices, ids = zip(*pieces, strict=True)
            columns = [
                chunk["doc_id"].take(pa.array(rows)),
                pa.array(piece_indices, pa.int32()),
                pa.array(ids, pa.binary()),
            ]
            yield pa.record_batch(columns, names=["doc_id", "piece", "ids"])

    texts = docs.select(F.col("doc_id").cast("bigint"), text_or_empty().alias("text"))
    return texts.mapInArrow(
        tokenize_batches, "doc_id bigint, piece int, ids binary"
    ).select(
        "doc_id",
        "piece",
        (F.col("piece").cast("bigint") * capacity).alias("start"),
        (F.length("ids") / ID_BYTES).cast("bigint").alias("length"),
        "ids",
    )


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add zero-based, gapless ``sequence_id`` and ``offset`` to rows with ``doc_id``, ``piece`` and ``length``.

    Pieces of equal length are ranked by a hash, so adjacent pieces in a sequence are unrelated and the result does not
    depend on partitioning. Duplicate rows each get their own slot. Empty input returns no rows.
    """
    pieces = store(pieces)
    histogram = dict(pieces.groupBy("length").count().collect())
    slots_col = spare_name("slots")
    rank_col = spare_name("rank")
    plan = literal_table(
        pieces.sparkSession, plan_slots(histogram, capacity), *SlotAllocation._fields
    )
    allocation = F.col(slots_col)
    length = F.col("length")
    index = F.col(rank_col) - allocation["first_rank"]
    join_condition = (
        (length == allocation["length"])
        & (index >= 0)
        & (index < allocation["sequences"] * allocation["each"])
    )
    placement = {
        "sequence_id": allocation["first_sequence"]
        + integer_divide(index, allocation["each"]),
        "offset": allocation["offset"] + index % allocation["each"] * length,
    }
    ranked = rank_within_groups(
        pieces, "length", histogram, [F.col("doc_id"), F.col("piece")], rank_col
    )
    return (
        ranked.join(plan.select(F.struct("*").alias(slots_col)), join_condition)
        .withColumns(placement)
        .drop(slots_col, rank_col)
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per sequence with its packed ``ids``, ``n_tokens``, and its pieces' ``doc_ids`` and ``offsets``."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    sequences = packed_pieces.groupBy("sequence_id").agg(
        sorted_pieces.alias("parts"), F.sum("length").alias("n_tokens")
    )
    return sequences.select(
        "sequence_id",
        F.aggregate("parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)).alias(
            "ids"
        ),
        "n_tokens",
        F.col("parts.doc_id").alias("doc_ids"),
        F.col("parts.offset").alias("offsets"),
    )
