"""A star schema table that stays readable while its next release is written."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from tickmart.sources.files import HadoopFileSystem
from tickmart.sources.parquet_table import ParquetTable


@dataclass(frozen=True)
class Mart:
    """A mart table with blue-green releases.

    Releases alternate between two directories, so a failed write never affects the published one.
    An empty marker file under ``releases`` publishes a release. In-flight queries can finish on
    the previous directory, which is not overwritten until the following release.
    """

    layout: ParquetTable
    database: str
    name: str

    def published(self) -> ParquetTable:
        """Return the published release, or an empty table if there is none yet."""
        return self._folder_of(self._release())

    def write_aside(self, df: DataFrame) -> DataFrame:
        """Stage the next release without publishing it, and read it back."""
        staged_table = self._folder_of(self._release() + 1)
        if self.published().exists():
            # A previous run may have stopped between publishing a release and updating the catalog.
            self.published().take_name(self.database, self.name)
        staged_table.overwrite(df)
        return staged_table.read()

    def publish(self) -> None:
        """Publish the release staged by ``write_aside`` and point the catalog at it."""
        self._files().mark(f"{self.layout.path}/releases/{self._release() + 1:09d}")
        self.published().take_name(self.database, self.name)

    def _files(self) -> HadoopFileSystem:
        return HadoopFileSystem(self.layout.spark, self.layout.path)

    def _release(self) -> int:
        markers = self._files().matching(f"{self.layout.path}/releases/[0-9]*")
        return int(markers[-1].rpartition("/")[2]) if markers else 0

    def _folder_of(self, release: int) -> ParquetTable:
        return replace(
            self.layout, path=f"{self.layout.path}/{('even', 'odd')[release % 2]}"
        )
