"""CSV, JSON and text exports for consumers outside Spark.

Each write supersedes the previous export by publishing a new version; see ``VersionedOutput``.
Writers return the version name, and readers use the latest version unless one is specified.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from quarterlight.sources.folders import SUCCESS_MARKER_OPTIONS, VersionedOutput

# Quotes are doubled as in RFC 4180, and nothing is trimmed. A null is written as an empty field
# and an empty string as "". Setting lineSep explicitly preserves line breaks inside values.
_CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Multiline CSV files are not splittable, so each must be small enough for a single task.
_ROWS_PER_FILE = 2_000_000


def _publish(
    frame: DataFrame, path: str, file_format: str, **options: str | bool
) -> str:
    version = VersionedOutput(frame.sparkSession, path).begin()
    writer = frame.write.format(file_format).option("maxRecordsPerFile", _ROWS_PER_FILE)
    writer.options(**SUCCESS_MARKER_OPTIONS, **options).save(version.path)
    return version.path.rpartition("/")[2]


def _version_path(spark: SparkSession, path: str, version: str | None) -> str:
    return (
        f"{path}/{version}" if version else VersionedOutput(spark, path).current().path
    )


def write_csv(frame: DataFrame, path: str) -> str:
    """Export rows as CSV files with headers; file names follow the DataFrame's sort order."""
    return _publish(frame, path, "csv", **_CSV_DIALECT)


def read_csv_files(
    spark: SparkSession, path: str, schema: StructType | str, **options: str | bool
) -> DataFrame:
    """Read CSV files with headers, failing if a value or header does not match ``schema``."""
    # With the default nullValue, the empty string "" would also be read as null.
    reader = spark.read.schema(schema).options(**options, nullValue=uuid.uuid4().hex)
    return reader.csv(
        path,
        header=True,
        escape='"',
        multiLine=True,
        enforceSchema=False,
        mode="FAILFAST",
    )


def read_csv(
    spark: SparkSession, path: str, schema: StructType | str, version: str | None = None
) -> DataFrame:
    """Read a CSV export, preserving every value exactly as written."""
    return read_csv_files(
        spark, _version_path(spark, path, version), schema, **_CSV_DIALECT
    )


def write_json(frame: DataFrame, path: str) -> str:
    """Export rows as JSON Lines with ISO dates, including null fields."""
    return _publish(frame, path, "json", ignoreNullFields=False)


def read_json(
    spark: SparkSession, path: str, schema: StructType | str, version: str | None = None
) -> DataFrame:
    """Read a JSON export, ignoring fields that are not in ``schema``."""
    return spark.read.schema(schema).json(
        _version_path(spark, path, version), mode="FAILFAST"
    )


def write_text(frame: DataFrame, path: str) -> str:
    """Export a single string column as plain text."""
    return _publish(frame, path, "text")
