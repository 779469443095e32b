"""Read and write text files as DataFrames of numbered lines.

A delivery in a landing folder is either a single file or, if it was written in parallel, a
``file_name=<name>`` folder whose part files form one logical file when concatenated in name order.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bayledger.operators.joins import join_dimension
from bayledger.operators.numbering import with_row_number
from bayledger.sources.scratch import materialize

# Spark's placeholder for an empty partition value in a folder name.
HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# A line cannot contain CR or LF, so they are escaped as two Unicode noncharacters reserved for internal use.
_LINE_BREAKS, _STAND_INS = "\r\n", "\ufdd0\ufdd1"


def had_line_break(line: Column) -> Column:
    """Return whether ``write_lines_as_files`` escaped a line break in this line."""
    return line.contains(_STAND_INS[0]) | line.contains(_STAND_INS[1])


def restore_line_breaks(line: Column) -> Column:
    """Restore the line breaks escaped by ``write_lines_as_files``."""
    return F.translate(line, _STAND_INS, _LINE_BREAKS)


def _unescape(text: Column) -> Column:
    return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))


def delivery_name(uri: Column) -> Column:
    """Extract the delivery name from the URI of a single file or a part file."""
    path = _unescape(uri)
    partition_value = F.regexp_extract(path, "/file_name=([^/]+)/[^/]+$", 1)
    return (
        F.when(partition_value == HIVE_DEFAULT_PARTITION, "")
        .when(partition_value != "", _unescape(partition_value))
        .otherwise(F.substring_index(path, "/", -1))
    )


def _delivery_path(path: Column) -> Column:
    """Return the parent folder of a part file, or the unchanged path of a single file."""
    return F.regexp_replace(path, "(/file_name=[^/]+)/[^/]+$", "$1")


def with_file_metadata(text_df: DataFrame) -> DataFrame:
    """Select each line of a batch or streaming text source with its file URI and split offset."""
    return text_df.select(
        F.col("_metadata.file_path").alias("uri"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.col("value").alias("line_text"),
    )


def number_lines(
    text_df: DataFrame, parse_header: Callable[[Column], Column]
) -> DataFrame:
    """Add ``file_name``, ``line_no``, ``src_order`` and the parsed file ``header`` to ``with_file_metadata`` output.

    ``src_order`` numbers lines across all files in name order. A large file is read by many tasks, each of which
    only knows positions within its own split, so one summary row per split supplies the offsets and the header.
    The lines themselves are not sorted or grouped, and there is at most one summary row per input split.
    """
    lines_df = materialize(text_df.withColumn("place", F.monotonically_increasing_id()))
    lines_df = lines_df.select(
        F.struct("uri", "split_start").alias("split"), "place", "line_text"
    )
    file_window = Window.partitionBy("delivery").orderBy("split")
    global_window = Window.orderBy("file_name", "split")
    splits_df = (
        lines_df.groupBy("split")
        .agg(
            F.count("*").alias("lines"),
            F.max("place").alias("last_place"),
            F.min_by("line_text", "place").alias("first_line"),
        )
        .withColumns(
            {
                "file_name": delivery_name(F.col("split.uri")),
                "delivery": _delivery_path(F.col("split.uri")),
            }
        )
        .withColumn("first_line", F.first("first_line").over(file_window))
        .select(
            "split",
            "file_name",
            parse_header(F.col("first_line")).alias("header"),
            (F.sum("lines").over(file_window) - F.col("last_place")).alias(
                "file_shift"
            ),
            (F.sum("lines").over(global_window) - F.col("last_place")).alias(
                "overall_shift"
            ),
        )
    )
    return join_dimension(lines_df, splits_df, "split", "place").select(
        "file_name",
        (F.col("place") + F.col("file_shift")).alias("line_no"),
        (F.col("place") + F.col("overall_shift")).alias("src_order"),
        "line_text",
        "header",
    )


def read_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Recursively read the UTF-8 files at the given paths and apply ``with_file_metadata``."""
    paths = [paths] if isinstance(paths, str) else list(paths)
    return with_file_metadata(spark.read.text(paths, recursiveFileLookup=True))


def list_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """List the ``file_name`` and ``path`` of each non-empty delivery under a folder, without reading its contents."""
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
    )
    glob_escaped_path = F.regexp_replace(
        _delivery_path(F.col("path")), r"([*?\[\]{}\\])", r"\\$1"
    )
    name = delivery_name(F.col("_metadata.file_path"))
    return files_df.select(
        name.alias("file_name"), glob_escaped_path.alias("path")
    ).distinct()


def write_lines_as_files(lines_df: DataFrame, folder: str) -> None:
    """Write ``(file_name, line_no, line_text)`` rows as deliveries in a folder, splitting large files into parts."""
    (
        lines_df.repartitionByRange("file_name", "line_no")
        .sortWithinPartitions("file_name", "line_no")
        .select(
            "file_name",
            F.translate("line_text", _LINE_BREAKS, _STAND_INS).alias("value"),
        )
        .write.mode("append")
        .partitionBy("file_name")
        .text(folder)
    )


def restore_line_numbers(df: DataFrame, lines_df: DataFrame) -> DataFrame:
    """Restore the original line numbers from ``lines_df``, which may have gaps, on rows read from landed files."""
    has_gaps = (F.min("line_no") != 1) | (F.max("line_no") != F.count("*"))
    if (
        lines_df.groupBy("file_name")
        .agg(has_gaps.alias("has_gaps"))
        .filter("has_gaps")
        .isEmpty()
    ):
        return df
    original_numbers_df = lines_df.select(
        "file_name", F.col("line_no").alias("listed_no")
    )
    mapping_df = with_row_number(
        original_numbers_df, "listed_no", "line_no", within=["file_name"]
    )
    return (
        df.join(mapping_df, ["file_name", "line_no"])
        .withColumn("line_no", F.col("listed_no"))
        .select(*df.columns)
    )
