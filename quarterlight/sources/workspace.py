"""Shared storage for checkpoints and for outputs without an explicit directory."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from quarterlight.session import session_settings
from quarterlight.sources.folders import VersionedOutput

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Small row groups allow finer input splits downstream and keep writer memory low.
# By default, Parquet buffers 100 rows before its first size check, however large they are.
_ROW_GROUP_OPTIONS = {
    "parquet.block.size": 16 << 20,
    "parquet.page.size.row.check.min": 1,
}
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def runs_on_one_machine(spark: SparkSession) -> bool:
    """Return whether the session is in local mode."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def get_shared_dir(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may go without the setting; it gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not runs_on_one_machine(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
            )
        shared_dir = tempfile.mkdtemp(prefix="quarterlight-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if given, otherwise a unique path under the shared directory."""
    return output_dir or f"{get_shared_dir(spark)}/quarterlight-{uuid.uuid4().hex}"


def materialize(frame: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to the shared directory, so the result survives executor loss."""
    get_shared_dir(frame.sparkSession)
    return frame.checkpoint()


def _round_trip_parquet(frame: DataFrame, path: str) -> DataFrame:
    frame.write.options(**_ROW_GROUP_OPTIONS).parquet(path, compression="zstd")
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def materialize_as_table(frame: DataFrame) -> DataFrame:
    """Like ``materialize``, but write compressed Parquet so the planner knows the actual size.

    A checkpoint retains the plan's size estimate, which every join multiplies until arithmetic
    on the huge value stalls the planner.
    """
    return _round_trip_parquet(frame, resolve_output_dir(frame.sparkSession, None))


class Scratch:
    """A context manager for a computation's intermediate tables, which are deleted on exit.

    Results read after the block must be stored with ``materialize_as_table``. With
    ``free_shuffles``, a table's shuffle files are deleted as soon as it is written. This changes
    a session-wide setting during the write, so do not run concurrent queries in the same session.
    """

    def __init__(self, spark: SparkSession, free_shuffles: bool = False):
        self._settings = _SHUFFLE_CLEANUP_SETTINGS if free_shuffles else {}
        self._steps = VersionedOutput(spark, resolve_output_dir(spark, None))
        self._paths: dict[DataFrame, str] = {}

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *_: object) -> None:
        self.drop(*self._paths)

    def keep(self, frame: DataFrame, instead_of: DataFrame | None = None) -> DataFrame:
        """Materialize a DataFrame in the shared directory, then drop ``instead_of`` if given."""
        path = self._steps.begin(uuid.uuid4().hex).path
        with session_settings(frame.sparkSession, self._settings):
            table = _round_trip_parquet(frame, path)
        self._paths[table] = path
        if instead_of is not None:
            self.drop(instead_of)
        return table

    def drop(self, *tables: DataFrame) -> None:
        """Delete tables returned by ``keep``; they must not be read afterwards."""
        for table in tables:
            del self._paths[table]
        self._steps.discard_own(set(self._paths.values()))
