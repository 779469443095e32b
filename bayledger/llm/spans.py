"""Remove byte ranges from documents. A span is the half-open range ``[start, end)`` of 0-based UTF-8 byte offsets."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bayledger.llm.corpus import evaluate_once

EMPTY_SPANS_SQL = "cast(array() as array<struct<start: bigint, end: bigint>>)"


def collect_spans(spans: DataFrame) -> DataFrame:
    """Group by ``row`` and collect the distinct spans into a sorted ``spans`` array."""
    return spans.groupBy("row").agg(
        F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans")
    )


def merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans and aggregate them as in ``collect_spans``, using a single shuffle."""
    span_window = Window.partitionBy("row").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_run_starts = spans.withColumn(
        "run",
        F.when(prev_max_end.isNull() | (F.col("start") > prev_max_end), F.col("start")),
    )
    runs = with_run_starts.withColumn("run", F.max("run").over(span_window)).groupBy(
        "row", "run"
    )
    return collect_spans(
        runs.agg(F.max("end").alias("end")).withColumnRenamed("run", "start")
    )


def remove_spans(data: Column, spans: Column) -> Column:
    """Remove sorted, disjoint spans from ``data``. The resulting string is valid UTF-8 if no character is split."""

    def extract_gaps(content: Column) -> Column:
        starts = F.array_prepend(spans["end"], F.lit(0).cast("bigint"))
        ends = F.array_append(spans["start"], F.length(content).cast("bigint"))
        return F.zip_with(
            starts,
            ends,
            lambda start, end: F.substring(content, start + 1, end - start).cast(
                "string"
            ),
        )

    return F.concat_ws("", evaluate_once(data, extract_gaps))
