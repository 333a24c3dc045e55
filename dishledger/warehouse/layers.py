"""Access to a warehouse directory and its staging, model and reports layers."""

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from enum import StrEnum
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from dishledger.operators.constraints import OnViolation
from dishledger.session import configure
from dishledger.storage.cursors import CursorTable
from dishledger.storage.files import Folder, Journal
from dishledger.storage.scratch import scratch_folder
from dishledger.storage.spec import TableSpec
from dishledger.storage.table import Table


class Layer(StrEnum):
    """Warehouse layers, ordered from upstream to downstream."""

    STAGING = "staging"
    MODEL = "model"
    REPORTS = "reports"


class LayerNotReady(RuntimeError):
    """Raised when the upstream layer has never been refreshed, is still refreshing, or failed its last refresh."""


@dataclass(frozen=True)
class Warehouse:
    """A stateless handle to a warehouse directory. All state needed to resume a run is persisted in storage."""

    spark: SparkSession
    folder: str
    on_violation: OnViolation = OnViolation.SET_ASIDE

    def __post_init__(self) -> None:
        configure(self.spark)

    @classmethod
    def empty(cls, spark: SparkSession) -> Self:
        """Create an empty warehouse in the cluster's shared scratch space."""
        return cls(spark, scratch_folder(spark, "warehouse"))

    def table(self, spec: TableSpec) -> Table:
        """Return the warehouse table for `spec`."""
        return Table(self.spark, f"{self.folder}/{spec.name}", spec, self.on_violation)

    def read(self, spec: TableSpec) -> DataFrame:
        """Read the current rows of a warehouse table."""
        return self.table(spec).read()

    def cursors(self, layer: Layer) -> CursorTable:
        """Return the cursor table for a layer's loads."""
        return CursorTable(self.spark, f"{self.folder}/{layer}/cursors")

    def is_ready(self, layer: Layer) -> bool:
        """Return whether the layer has been refreshed and the latest refresh of each part succeeded."""
        parts = Folder(self.spark, self.folder).names(f"{layer}/_refreshes/*")
        latest_entries = [self._refreshes(layer, part).last() for part in parts]
        return bool(latest_entries) and all(
            entry and entry["status"] == "succeeded" for entry in latest_entries
        )

    @contextmanager
    def refreshing(
        self, layer: Layer, parts: Iterable[str] = ("all",), after: Layer | None = None
    ) -> Iterator[None]:
        """Record refresh status for parts of a layer. Raise `LayerNotReady` if upstream layer `after` is not ready.

        The status is persisted, so layers and parts can be scheduled as separate applications.
        """
        if after and not self.is_ready(after):
            raise LayerNotReady(f"{layer} waits for a successful refresh of {after}")
        journals = [self._refreshes(layer, part) for part in parts]
        for journal in journals:
            journal.add({"status": "started"}, journal.last())
        yield
        for journal in journals:
            journal.add({"status": "succeeded"}, journal.last())

    def _refreshes(self, layer: Layer, part: str) -> Journal:
        return Journal(self.spark, f"{self.folder}/{layer}/_refreshes/{part}")
