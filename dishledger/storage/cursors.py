"""The cursor table, which stores each incremental load's watermarks as a JSON object."""

import json
import re
from collections.abc import Iterable, Mapping
from datetime import datetime
from typing import Any, TypedDict
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession

from dishledger.functions.sql import literal
from dishledger.operators.incremental import Watermark
from dishledger.operators.merge import latest_per_key
from dishledger.storage.files import Folder, Journal

_ID_PATTERN = re.compile(r"-?(0|[1-9][0-9]{0,18})")
_TIMESTAMP_PATTERN = re.compile(
    r"[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?"
)


class CursorUpdate(TypedDict):
    """A pending cursor row and the journal entry it is expected to follow."""

    row: dict[str, str]
    after: dict[str, Any] | None


class CursorTable:
    """A table of `workflow_key` and `workflow_settings`, stored as small JSON files.

    Each key has its own files, so concurrent loads never block or overwrite each other, and
    reading or saving a watermark does not trigger a Spark job. Watermarks whose names end in `_ts`
    are timestamps; all others are integers.
    """

    SCHEMA = "workflow_key string, workflow_settings string"

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def create(self) -> None:
        """Create an empty table if it does not exist."""
        Folder(self.spark, self.path).create()

    def read(self) -> DataFrame:
        """Return the latest row for each workflow key."""
        reader = self.spark.read.schema(f"{self.SCHEMA}, number bigint").option(
            "recursiveFileLookup", "true"
        )
        return latest_per_key(
            reader.json(self.path), ["workflow_key"], ["number"]
        ).drop("number")

    def marks(self, key: str) -> dict[str, Watermark] | None:
        """Return the key's valid watermarks by name, or None if the key has no row."""
        entry = self._journal(key).last()
        if entry is None:
            return None
        watermarks = {
            name: _parse_watermark(name, value)
            for name, value in _parse_settings(entry).items()
        }
        return {
            name: watermark
            for name, watermark in watermarks.items()
            if watermark is not None
        }

    def mark(
        self, key: str, name: str, default: Watermark | None = None
    ) -> Watermark | None:
        """Return the named watermark, or `default` if the row or watermark is missing, null or invalid."""
        return (self.marks(key) or {}).get(name, default)

    def save(self, key: str, watermarks: Mapping[str, Watermark | None]) -> None:
        """Atomically update the given watermarks, keeping the key's others. Call only after the data is written.

        None values are ignored, so an empty input never resets a watermark.
        """
        self.complete(self.prepare(key, watermarks))

    def prepare(
        self, key: str, watermarks: Mapping[str, Watermark | None]
    ) -> CursorUpdate | None:
        """Return a pending update, or None if nothing changed. It can be stored with the data and committed later."""
        entry = self._journal(key).last()
        current_settings = _parse_settings(entry) if entry else {}
        changed_watermarks = {
            name: (
                watermark.isoformat() if isinstance(watermark, datetime) else watermark
            )
            for name, watermark in watermarks.items()
            if watermark is not None
            and watermark != _parse_watermark(name, current_settings.get(name))
        }
        row = {
            "workflow_key": key,
            "workflow_settings": json.dumps({**current_settings, **changed_watermarks}),
        }
        return CursorUpdate(row=row, after=entry) if changed_watermarks else None

    def complete(self, update: CursorUpdate | None) -> None:
        """Commit a prepared update, unless the cursor has been saved since it was prepared."""
        if update:
            journal = self._journal(update["row"]["workflow_key"])
            if journal.last() == update["after"]:
                journal.add(update["row"], update["after"])

    def restore(self, saved_cursors_df: DataFrame, keys: Iterable[str]) -> None:
        """Import the rows for the given keys from another cursor table, such as that of an older warehouse."""
        selected_df = saved_cursors_df.filter(
            f"workflow_key IN ({', '.join(map(literal, keys))})"
        )
        for row in selected_df.select("workflow_key", "workflow_settings").collect():
            journal = self._journal(row.workflow_key)
            journal.add(row.asDict(), journal.last())

    def _journal(self, key: str) -> Journal:
        return Journal(self.spark, f"{self.path}/{quote(key, safe='')}")


def _parse_settings(entry: Mapping[str, str]) -> dict[str, object]:
    try:
        settings = json.loads(entry["workflow_settings"], parse_constant=int)
    except ValueError:
        return {}
    return settings if isinstance(settings, dict) else {}


def _parse_watermark(name: str, value: object) -> Watermark | None:
    text = str(value)
    if not name.endswith("_ts"):
        return (
            int(text)
            if _ID_PATTERN.fullmatch(text) and -(2**63) <= int(text) < 2**63
            else None
        )
    try:
        return (
            datetime.fromisoformat(text) if _TIMESTAMP_PATTERN.fullmatch(text) else None
        )
    except ValueError:
        return None
