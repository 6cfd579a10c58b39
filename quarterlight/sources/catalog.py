"""Register tables and views in a session catalog database so SQL can query them by name."""

import hashlib
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quarterlight.sources.folders import Folder
from quarterlight.sources.stored import OverwriteTable


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


class Database:
    """External Parquet tables under ``base_path``. The default ``name`` is derived from the path."""

    def __init__(self, spark: SparkSession, base_path: str, name: str | None = None):
        self._spark = spark
        self._folder = base_path
        self.name = (
            name or f"sales_{hashlib.sha256(base_path.encode()).hexdigest()[:12]}"
        )
        if not self.name.isidentifier():
            raise ValueError(f"Not a valid database name: {self.name!r}")
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.name} LOCATION {_quote_sql_string(base_path)}"
        )

    def qualified(self, name: str) -> str:
        """Return the database-qualified name of a table or view."""
        return f"{self.name}.{name}"

    def read(self, name: str) -> DataFrame:
        """Read a table or view as a DataFrame."""
        return self._spark.table(self.qualified(name))

    def _write(self, name: str, df: DataFrame, split_by: Sequence[str] = ()) -> Folder:
        table = OverwriteTable(self._spark, f"{self._folder}/{name}", df.schema)
        table.replace(df, split_by=split_by)
        return table.versions.current()

    def _switch(self, name: str, schema: StructType, table_dir: Folder) -> None:
        table_dir.create()
        qualified_name = self.qualified(name)
        location = _quote_sql_string(table_dir.path)
        schema_ddl = schema.toNullable().toDDL()
        self._spark.sql(
            f"CREATE TABLE IF NOT EXISTS {qualified_name} ({schema_ddl}) USING parquet LOCATION {location}"
        )
        self._spark.sql(f"ALTER TABLE {qualified_name} SET LOCATION {location}")

    def fill(self, name: str, df: DataFrame) -> None:
        """Write ``df`` in full, then point the table at the new files, creating it if needed."""
        self._switch(name, df.schema, self._write(name, df))

    def fill_and_quarantine(
        self, name: str, schema: StructType, df: DataFrame, is_valid: Column
    ) -> None:
        """Overwrite the table with the valid rows and ``<name>_quarantine`` with the rest.

        The main table exposes the columns in ``schema``; the quarantine table exposes all columns.
        One partitioned write stores both, so ``df`` is computed once and they share the same load.
        """
        tagged_df = df.withColumn(
            "zone", F.when(is_valid, "sound").otherwise("quarantine")
        )
        version_dir = self._write(name, tagged_df, split_by=["zone"])
        self._switch(name, schema, version_dir / "zone=sound")
        self._switch(f"{name}_quarantine", df.schema, version_dir / "zone=quarantine")

    def define_view(self, name: str, query: str) -> None:
        """Create or replace a view, which reflects later changes to its underlying tables."""
        self._spark.sql(f"CREATE OR REPLACE VIEW {self.qualified(name)} AS {query}")
