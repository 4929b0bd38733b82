"""Append-only Parquet tables with immutable, numbered versions."""

import re
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from pairlink import filesystem

_MARK_SUCCESS_SETTING = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
_COMMIT_MARKER_PATTERN = re.compile(r"(.*/version=(\d+)/attempt=\w+)/_SUCCESS")


@dataclass(frozen=True)
class VersionedTable:
    """Stores versions at ``<folder>/version=<n>/attempt=<id>``, committed by a ``_SUCCESS`` marker.

    Nothing is overwritten, renamed or deleted. Partial writes are invisible, readers of earlier
    versions are unaffected, and writes are idempotent. Concurrent writers are not supported.
    """

    spark: SparkSession
    folder: str

    def versions(self, pattern: int | str = "*") -> dict[int, str]:
        """Map each committed version number matching the glob pattern to its path."""
        marker_glob = f"{self.folder}/version={pattern}/attempt=*/_SUCCESS"
        matches = map(
            _COMMIT_MARKER_PATTERN.fullmatch,
            filesystem.matching(self.spark, marker_glob),
        )
        return {int(match[2]): match[1] for match in matches if match}

    def has(self, version: int) -> bool:
        """Return whether the version is committed."""
        return version in self.versions(version)

    def write(
        self, version: int, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        """Write ``df`` as the given version, unless that version is already committed."""
        if not self.has(version):
            writer = df.write.partitionBy(*partition_by).option(
                _MARK_SUCCESS_SETTING, True
            )
            writer.parquet(
                f"{self.folder}/version={version}/attempt={uuid.uuid4().hex}"
            )

    def write_next(self, df: DataFrame) -> None:
        """Write ``df`` as the next version."""
        self.write(max(self.versions(), default=-1) + 1, df)

    def read(self, version: int) -> DataFrame:
        """Read a committed version."""
        return self.spark.read.parquet(self.versions(version)[version])

    def latest(self) -> DataFrame | None:
        """Read the latest version, or return None if there is none."""
        versions = self.versions()
        return self.read(max(versions)) if versions else None

    def latest_or_create(self, build: Callable[[], DataFrame]) -> DataFrame:
        """Read the latest version, first writing ``build()`` as version 0 if there is none."""
        if not self.versions():
            self.write(0, build())
        return self.latest()

    def appended(self, after: int = -1) -> DataFrame | None:
        """Return the union of all versions greater than ``after``, or None if there are none."""
        paths = [path for version, path in self.versions().items() if version > after]
        reader = self.spark.read.option("recursiveFileLookup", True)
        return reader.parquet(*paths) if paths else None
