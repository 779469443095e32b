"""Quality filtering by labelling each line of a document as content or boilerplate.

A conditional random field labels a document's lines jointly, so short lines are classified by their context.
A document is kept if it passes two base rules and a large enough fraction of its words is in content lines.
"""

import random
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bayledger.llm.batches import slice_by_bytes, find_run_boundaries
from bayledger.llm.corpus import spare_name, text_bytes
from bayledger.llm.crf import ChainModel, fit_crf
from bayledger.llm.line_features import FEATURES, compute_line_stats
from bayledger.llm.spans import remove_spans

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
# Initial model for training, and the fallback without labels. Symbols, repetition and digits indicate boilerplate.
PRIOR = ChainModel(
    weights=(1.0, 3.0, -8.0, -8.0, -3.0, -5.0, -1.0, 0.5, -3.0),
    transitions=((1.0, 0.0), (0.0, 1.0)),
)

_COUNT_COLUMNS = {
    "n_words": "words",
    "word_chars": "word_chars",
    "n_symbols": "symbols",
    "n_dup_lines": "is_duplicate",
    "n_repeat_words": "repeated_words",
}
_TEXT_BYTES_PER_BATCH = 256 << 10
_RUN_LINES, _CHAIN_LINES = 6, 16


def fit_line_model(
    docs: DataFrame, labels: DataFrame, max_documents: int = 4000
) -> ChainModel:
    """Train the line model on a sample of at most ``max_documents`` documents with a ``quality`` label of 0 or 1.

    No line-level labels are needed. Each document contributes a run of up to six lines that inherit its label. Runs
    are concatenated into chains so the model also sees transitions between content and boilerplate. Returns ``PRIOR``
    unless the sample contains both classes.
    """
    valid_labels = labels.filter(F.col("quality").isin(0, 1)).select(
        "doc_id", F.col("quality").cast("int")
    )
    sampled_labels = valid_labels.orderBy(F.xxhash64("doc_id"), "quality").limit(
        max_documents
    )
    sample = docs.select("doc_id", text_bytes().alias("data")).join(
        F.broadcast(sampled_labels), "doc_id"
    )

    def sample_line_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[rows]
            for batch in batches
            for rows in slice_by_bytes(batch["data"], _TEXT_BYTES_PER_BATCH)
        ):
            lines = compute_line_stats(chunk["data"].to_pylist())
            features = lines.features()
            boundaries = find_run_boundaries(lines.text)
            runs = []
            source_docs = chunk.take(lines.text[boundaries[:-1]])
            for seed, (start, stop) in zip(
                source_docs["draw"].to_pylist(),
                pairwise(boundaries.tolist()),
                strict=True,
            ):
                run_start = random.Random(seed).randint(
                    start, max(start, stop - _RUN_LINES)
                )
                runs.append(
                    features[run_start : min(stop, run_start + _RUN_LINES)].ravel()
                )
            yield source_docs.select(["draw", "quality"]).append_column(
                "run", pa.array(runs, pa.list_(pa.float64()))
            )

    seeded_sample = sample.select(
        F.xxhash64("doc_id", "data").alias("draw"), "quality", "data"
    )
    runs = seeded_sample.mapInArrow(
        sample_line_runs, "draw bigint, quality int, run array<double>"
    )
    examples = runs.orderBy("draw", "quality").limit(max_documents).collect()
    features = np.array(
        [value for example in examples for value in example.run]
    ).reshape(-1, len(FEATURES))
    targets = np.array(
        [example.quality for example in examples for _ in example.run[:: len(FEATURES)]]
    )
    if len(set(targets.tolist())) < 2:
        return PRIOR
    chain_indices = np.resize(
        np.arange(len(targets)), (-(-len(targets) // _CHAIN_LINES), _CHAIN_LINES)
    )
    return fit_crf(features[chain_indices], targets[chain_indices], PRIOR)


def _label_batch(texts: list[bytes], model: ChainModel) -> pa.StructArray:
    lines = compute_line_stats(texts)
    is_content = model.decode(lines.features(), find_run_boundaries(lines.text))

    def sum_per_text(values: np.ndarray) -> np.ndarray:
        return np.bincount(lines.text, values, len(texts)).astype(np.int64)

    fields = {
        name: sum_per_text(getattr(lines, attr))
        for name, attr in _COUNT_COLUMNS.items()
    }
    fields["content_words"] = sum_per_text(lines.words * is_content)
    spans = pa.StructArray.from_arrays(
        [lines.start[~is_content], lines.end[~is_content]], ["start", "end"]
    )
    fields["spans"] = pa.ListArray.from_arrays(
        np.cumsum([0, *sum_per_text(~is_content)], dtype=np.int32), spans
    )
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def _line_labels_column(model: ChainModel) -> Column:
    counts_ddl = "".join(
        f"{name} bigint, " for name in [*_COUNT_COLUMNS, "content_words"]
    )

    @F.arrow_udf(f"struct<{counts_ddl}spans array<struct<start bigint, end bigint>>>")
    def label_lines(data: pa.Array) -> pa.Array:
        chunks = (data[rows] for rows in slice_by_bytes(data, _TEXT_BYTES_PER_BATCH))
        return pa.concat_arrays(
            [_label_batch(chunk.to_pylist(), model) for chunk in chunks]
        )

    # Mark the UDF nondeterministic so Spark does not evaluate the model again when filtering on its output.
    return label_lines.asNondeterministic()(text_bytes())


def score_quality(
    docs: DataFrame, model: ChainModel = PRIOR, min_content_share: float = 0.5
) -> DataFrame:
    """Add text statistics, line classification results and a ``kept`` flag to each document.

    The statistics are ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_dup_lines`` (duplicates of
    an earlier line) and ``n_repeat_words`` (words in repeated trigrams). ``base_failed`` flags texts with too few words
    or too much repetition. ``boilerplate_spans`` are byte ranges, ``content`` is the text with those ranges removed,
    and ``content_share`` is the fraction of words remaining, which must be at least ``min_content_share`` to pass.

    A null or empty text has zero counts and fails. Rows are scored independently, regardless of id or length.
    """
    labels_col = spare_name("lines")
    labels = F.col(labels_col)
    num_words = labels["n_words"]
    base_failed = (num_words < MIN_WORDS) | (
        100 * labels["n_repeat_words"] > MAX_REPEATED_PERCENT * num_words
    )
    content_share = labels["content_words"] / F.greatest(num_words, F.lit(1))
    quality_columns = {
        "base_failed": base_failed,
        "boilerplate_spans": labels["spans"],
        "content": remove_spans(text_bytes(), labels["spans"]),
        "content_share": content_share,
        "kept": ~base_failed & (content_share >= min_content_share),
    }
    count_columns = {name: labels[name] for name in _COUNT_COLUMNS}
    return (
        docs.withColumn(labels_col, _line_labels_column(model))
        .withColumns(count_columns | quality_columns)
        .drop(labels_col)
    )
