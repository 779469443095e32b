"""CSV exports that round-trip every value losslessly.

The dialect is RFC 4180. As in PostgreSQL's ``COPY``, null is an empty field and the empty string is ``""``.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from bayledger.sources import files

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "lineSep": "\n",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def write_csv(rows: DataFrame, folder: str) -> None:
    """Overwrite the CSV export in ``folder``. Sort order is preserved when part files are read in filename order."""
    with files.replacing(rows.sparkSession, folder) as output_path:
        rows.write.options(**_CSV_OPTIONS, timestampNTZFormat=_TIME_FORMAT).csv(
            output_path
        )


def read_csv(spark: SparkSession, folder: str, schema: StructType | str) -> DataFrame:
    """Read a CSV export, failing on any header or value that does not match the schema."""
    # Unquoted empty fields are always null. With the default ``nullValue``, quoted empty strings would be as well.
    null_sentinel = uuid.uuid4().hex
    reader = spark.read.options(
        **_CSV_OPTIONS, multiLine=True, nullValue=null_sentinel, enforceSchema=False
    )
    return reader.csv(folder, schema=schema, mode="FAILFAST")
