"""Table storage on any Hadoop file system, and scratch space shared by all executors."""

import json
import tempfile
import uuid
from dataclasses import dataclass
from typing import Any, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructType

# RFC 4180 quoting, leading and trailing whitespace preserved, timestamps like 2015-08-31 23:59.
CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd HH:mm",
    "timeZone": "UTC",
}
# Multiline CSV is not splittable (one task reads the whole file), so cap the file size.
CSV_ROWS_PER_FILE = 1_000_000
# Directory where Spark's streaming file sink records committed batches.
STREAM_METADATA_DIR = "_spark_metadata"


def get_checkpoint_root(spark: SparkSession) -> str:
    """The folder that the cluster names in ``spark.checkpoint.dir``.

    Only a session on a single machine may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors can reach"
            )
        root = tempfile.mkdtemp(prefix="cartlift-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root


@dataclass(frozen=True)
class TableStore:
    """A directory of named tables. Writing a table overwrites it and reads the result back."""

    spark: SparkSession
    path: str

    @classmethod
    def for_output(cls, spark: SparkSession, path: str | None = None) -> Self:
        """Return a store at ``path``, defaulting to a new directory under the checkpoint root."""
        return cls(
            spark, path or f"{get_checkpoint_root(spark)}/cartlift-{uuid.uuid4().hex}"
        )

    def path_of(self, name: str) -> str:
        return f"{self.path.rstrip('/')}/{name}"

    def child(self, name: str) -> Self:
        return type(self)(self.spark, self.path_of(name))

    def read_parquet(self, name: str, schema: StructType) -> DataFrame:
        """Read a Parquet table, dropping any partition columns that are not in ``schema``."""
        df = self.spark.read.schema(schema).parquet(self.path_of(name))
        return df.drop(*set(df.columns) - set(schema.fieldNames()))

    def write_parquet(
        self, name: str, rows: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        if self.exists(f"{name}/{STREAM_METADATA_DIR}"):
            raise ValueError(
                f"{self.path_of(name)} is kept by a stream, and cannot be replaced"
            )
        writer = rows.write.option("partitionOverwriteMode", "static")
        writer.parquet(self.path_of(name), mode="overwrite", partitionBy=partition_by)
        written_df = self.read_parquet(name, rows.schema)
        return written_df.select(rows.columns) if partition_by else written_df

    def read_csv(self, name: str, schema: StructType) -> DataFrame:
        """Read CSV whose header must match the schema. Empty and malformed values become null."""
        has_string_columns = any(
            isinstance(field.dataType, StringType) for field in schema
        )
        reader = self.spark.read.schema(schema).options(**CSV_DIALECT)
        return reader.csv(
            self.path_of(name), multiLine=has_string_columns, enforceSchema=False
        )

    def write_csv(
        self, name: str, rows: DataFrame, compression: str | None = None
    ) -> DataFrame:
        writer = rows.write.options(**CSV_DIALECT, maxRecordsPerFile=CSV_ROWS_PER_FILE)
        writer = writer.option("zlib.compress.level", "BEST_SPEED")
        writer.csv(self.path_of(name), mode="overwrite", compression=compression)
        return self.read_csv(name, rows.schema)

    def read_note(self, name: str) -> Any:
        """Read a small JSON document. Return None if it is missing or only partly written."""
        if not self.exists(name):
            return None
        file_system, path = self._locate(name)
        stream = file_system.open(path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        except json.JSONDecodeError:
            return None
        finally:
            stream.close()

    def write_note(self, name: str, content: Any) -> None:
        """Write a small JSON document, such as a run's progress, without starting a Spark job."""
        file_system, path = self._locate(name)
        stream = file_system.create(path, True)
        try:
            stream.write(json.dumps(content, indent=2).encode())
        finally:
            stream.close()

    def exists(self, name: str = "") -> bool:
        file_system, path = self._locate(name)
        return file_system.exists(path)

    def names(self) -> list[str]:
        """Return the sorted names of this directory's immediate children."""
        if not self.exists():
            return []
        file_system, path = self._locate("")
        return sorted(
            entry.getPath().getName() for entry in file_system.listStatus(path)
        )

    def size(self, name: str) -> int:
        """Return the total size of a table's files in bytes."""
        file_system, path = self._locate(name)
        return file_system.getContentSummary(path).getLength()

    def _locate(self, name: str) -> tuple[Any, Any]:
        return _resolve_hadoop_path(self.spark, self.path_of(name))


class ScratchDir:
    """A uniquely named temporary directory, deleted by ``remove`` or on leaving a ``with`` block.

    It is located under ``parent``, which defaults to the checkpoint root.
    """

    def __init__(
        self,
        spark: SparkSession,
        parent: TableStore | None = None,
        prefix: str = "cartlift-scratch-",
    ):
        self.name = f"{prefix}{uuid.uuid4().hex}"
        self.folder = (parent or TableStore(spark, get_checkpoint_root(spark))).child(
            self.name
        )
        self._file_system, self._path = _resolve_hadoop_path(spark, self.folder.path)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.remove()

    def materialize(
        self, rows: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Write ``rows`` to Parquet and read it back, so it is computed only once."""
        return self.folder.write_parquet(uuid.uuid4().hex, rows, partition_by)

    def remove(self) -> None:
        self._file_system.delete(self._path, True)

    def remove_at_exit(self) -> None:
        self._file_system.deleteOnExit(self._path)


def materialize(rows: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Write ``rows`` under the checkpoint root and read it back, so it is computed only once.

    Unlike a cache, the table survives executor loss and gives the optimizer accurate size stats.
    It is kept until the application exits; use ``ScratchDir`` for tables no result depends on.
    """
    scratch = ScratchDir(rows.sparkSession)
    materialized_df = scratch.materialize(rows, partition_by)
    scratch.remove_at_exit()
    return materialized_df


def _resolve_hadoop_path(spark: SparkSession, location: str) -> tuple[Any, Any]:
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
