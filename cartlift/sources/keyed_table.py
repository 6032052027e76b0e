"""Upserts on plain Parquet."""

import re
from collections.abc import Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit
from pyspark.sql.types import StructType

from cartlift.sources import schemas
from cartlift.sources.storage import TableStore, ScratchDir

_COMMIT_FILE = "_commit.json"
_ROWS_DIR = "rows"


class _Version(NamedTuple):
    """A committed directory containing the changes from versions ``first`` through ``number``."""

    number: int
    name: str
    first: int
    size: int


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one row per key, stored as versioned directories of changed rows.

    An upsert writes only its input rows, and reads return the latest row per key. A version becomes
    visible once its commit file exists, so an interrupted write can be safely retried. Once
    ``merge_every`` versions accumulate, the next upsert compacts the most recent ones, stopping at
    any version over twice the combined size of the newer ones. This keeps small updates from
    rewriting a large table.

    The writer deletes its superseded directories one compaction later, giving readers time to
    finish. Directories from earlier runs are not deleted. Concurrent writers are not supported.
    """

    folder: TableStore
    schema: StructType
    keys: Sequence[str]
    merge_every: int = 16
    _written: dict[str, ScratchDir] = field(
        default_factory=dict, init=False, repr=False
    )

    def read(self, only: DataFrame | None = None) -> DataFrame:
        """Return the latest row per key, optionally filtered to the keys in ``only``."""
        df = self._stored(self._live_versions())
        return self._newest(
            df if only is None else df.join(only, list(self.keys), "left_semi")
        )

    def written_in(self, version: int) -> DataFrame:
        """Return the stored rows written by ``version``."""
        df = self._stored(self._live_versions())
        return df.filter(col("version") == version).drop("version")

    def next_version(self) -> int:
        return (
            max((version.number for version in self._live_versions()), default=-1) + 1
        )

    def upsert(self, df: DataFrame, version: int) -> bool:
        """Upsert one row per key. Return False without writing if already at ``version``."""
        live_versions = self._live_versions()
        latest_version = live_versions[0].number if live_versions else -1
        if version == latest_version:
            return False
        if version < latest_version:
            raise ValueError(
                f"{self.folder.path} is at version {latest_version}, past {version}"
            )
        df = df.select(
            *self.schema.fieldNames(), lit(version).cast("long").alias("version")
        )
        to_compact = (
            _select_versions_to_compact(live_versions)
            if len(live_versions) >= self.merge_every
            else []
        )
        if to_compact:
            df = self._newest(self._stored(to_compact).unionByName(df), "version")
            for name in self._written.keys() - {
                version.name for version in live_versions
            }:
                self._written.pop(name).remove()

        version_dir = ScratchDir(self.folder.spark, self.folder, f"version-{version}-")
        self._written[version_dir.name] = version_dir
        version_dir.folder.write_parquet(_ROWS_DIR, df)
        first_version = to_compact[-1].first if to_compact else version
        version_dir.folder.write_note(
            _COMMIT_FILE,
            {"first": first_version, "size": version_dir.folder.size(_ROWS_DIR)},
        )
        return True

    def _live_versions(self) -> list[_Version]:
        """Return the committed versions not superseded by compaction, newest first."""
        matches = (
            re.fullmatch(r"version-(\d+)-\w+", name) for name in self.folder.names()
        )
        live_versions = []
        for number, name in sorted(
            ((int(m[1]), m[0]) for m in matches if m), reverse=True
        ):
            is_superseded = live_versions and number >= live_versions[-1].first
            if not is_superseded and (
                commit := self.folder.child(name).read_note(_COMMIT_FILE)
            ):
                live_versions.append(_Version(number, name, **commit))
        return live_versions

    def _stored(self, versions: Sequence[_Version]) -> DataFrame:
        reader = self.folder.spark.read.schema(
            schemas.schema(self.schema, version=schemas.BIGINT)
        )
        return reader.parquet(
            *(self.folder.child(v.name).path_of(_ROWS_DIR) for v in versions)
        )

    def _newest(self, df: DataFrame, *extra_columns: str) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*self.keys).orderBy(desc("version"))
        )
        latest_df = df.withColumn("age", row_number).filter("age = 1")
        return latest_df.select(*self.schema.fieldNames(), *extra_columns)


def _select_versions_to_compact(live_versions: Sequence[_Version]) -> list[_Version]:
    to_compact = [live_versions[0]]
    for version in live_versions[1:]:
        if version.size > 2 * sum(newer.size for newer in to_compact):
            break
        to_compact.append(version)
    return to_compact
