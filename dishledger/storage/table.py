"""Keyed tables on plain Parquet, with constraint validation and atomic loads.

Each load is one ordinary Spark write of sorted files into a new folder:

    load-<number>-<tag>/outcome=accepted   rows that replace earlier rows with the same key
    load-<number>-<tag>/outcome=rejected   rows that violate a constraint, with the reason
    load-<number>-<tag>/outcome=held       rows whose parent has not arrived, to be retried

A load is committed once a journal entry in `_loads` lists its folders. Nothing is overwritten, so a load that
fails at any point leaves the table unchanged, and a load writes only its batch, not the whole table.
Each later load records the existing keys it replaces at write time, so reads need not shuffle the table to find them.
"""

import logging
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import datetime
from typing import Any, NotRequired, Self, TypedDict

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from dishledger.functions.sql import as_columns, to_ddl, literal, quote
from dishledger.functions.times import epoch_micros, micros_of
from dishledger.operators.conform import conform_columns
from dishledger.operators.constraints import (
    IS_FLAGGED,
    REASON_COLUMN,
    OnViolation,
    find_duplicate_keys,
    flag_duplicates,
    flag_violations,
    raise_on_violations,
)
from dishledger.operators.lookup import lookup
from dishledger.operators.merge import filter_newer_rows
from dishledger.operators.pruning import build_pruning_predicate
from dishledger.storage.files import Journal
from dishledger.storage.scratch import compressed_writer, materialize
from dishledger.storage.spec import TableSpec

# The audit column that holds the number of the load that last wrote a row.
LOAD_NO = "load_no"
# Tombstone marker: upserting a row with this reason deletes the stored row with the same key.
WITHDRAWN = "withdrawn"

# A load triggers compaction when the number of folders exceeds this limit.
MAX_LIVE_FOLDERS = 8
# Compaction rewrites the oldest folder only once the newer ones reach this fraction of its row count.
REWRITE_RATIO = 0.25
# A scan skips whole Parquet pages, so a lookup reads about this many rows from each file.
PAGE_ROWS = 2000
# Maximum number of replaced keys to broadcast. Larger sets use a shuffle join, with the same result.
BROADCAST_KEYS = 2**19

# The change time is also stored as epoch microseconds, as Spark cannot push TIMESTAMP_NTZ filters down to Parquet.
_CHANGED_MICROS = "changed_micros"
_OUTCOMES = ("accepted", "rejected", "held")
_IS_INVALID = f"({REASON_COLUMN} != {literal(WITHDRAWN)})"

logger = logging.getLogger(__name__)


class _Part(TypedDict):
    folder: str
    rows: int
    replaces: NotRequired["_Part"]


@dataclass(frozen=True)
class LoadResult:
    """Row counts by outcome for one batch, plus any metrics the caller requested.

    `unmet` counts, by reason, the accepted rows that fail one of the table's expectations.
    """

    accepted: int = 0
    rejected: int = 0
    held: int = 0
    unmet: Mapping[str, int] = field(default_factory=dict)
    metrics: Mapping[str, Any] = field(default_factory=dict, repr=False, compare=False)


class Table:
    """A Parquet-backed table. Assumes a single writer; readers always see a fully committed snapshot."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        spec: TableSpec,
        on_violation: OnViolation = OnViolation.STOP,
    ):
        self.spark = spark
        self.path = path
        self.spec = spec
        self.on_violation = on_violation
        self._loads = Journal(spark, f"{path}/_loads")
        self._file_columns = {
            **spec.columns,
            **spec.traced_by,
            LOAD_NO: "bigint",
            REASON_COLUMN: "string",
        }
        if spec.changed_at:
            self._file_columns[_CHANGED_MICROS] = "bigint"
        self._replace_by = spec.replace_by or spec.key
        self._sorted_by = spec.sorted_by or spec.key

    def exists(self) -> bool:
        """Return whether the table has been created."""
        return self._loads.last() is not None

    def create(self) -> Self:
        """Create an empty table with the declared schema if it does not exist."""
        if not self.exists():
            self._publish(
                {"live": [], "held": [], "rejected": [], "receipt": None}, after=None
            )
        return self

    def last_load_no(self) -> int:
        """Return the latest load number, or 0 if the table has been created but never loaded."""
        return self._state()["number"]

    def last_receipt(self) -> Any:
        """Return the commit metadata (`receipt`) of the latest load, if any."""
        return self._state()["receipt"]

    def count(self) -> int:
        """Return the current row count, from metadata unless there are multiple live folders."""
        live_parts = self._state()["live"]
        return _count_rows(live_parts) if len(live_parts) <= 1 else self.read().count()

    def held_count(self) -> int:
        """Return the number of rows held because their parent is missing."""
        return _count_rows(self._state()["held"])

    def folders(self) -> set[str]:
        """Return the folders containing current, held and rejected rows, relative to the table path."""
        state = self._state()
        return {
            part["folder"] for part in state["live"] + state["held"] + state["rejected"]
        }

    def read(self, *, with_load_no: bool = False) -> DataFrame:
        """Return the current rows."""
        df = self._visible(self._newest(self._state()["live"]))
        return df if with_load_no else df.drop(LOAD_NO)

    def read_where(self, condition: str) -> DataFrame:
        """Return the current rows matching a condition. Scans of later loads are pruned to the matching keys."""
        parts = self._state()["live"]
        key_filter = (
            build_pruning_predicate(
                self._scan(parts).filter(condition), self._replace_by[0]
            )
            if len(parts) > 1
            else "true"
        )
        return self._visible(self._newest(parts, key_filter).filter(condition)).drop(
            LOAD_NO
        )

    def changed_after(self, mark: datetime) -> DataFrame:
        """Return the current rows changed after the high-water mark."""
        return self.read_where(f"{_CHANGED_MICROS} > {micros_of(mark)}")

    def read_candidates(self, wanted: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Return the current rows, pruned for a join with `wanted` on `columns`. May include non-matching rows."""
        live_parts = self._state()["live"]
        pruning_column = (
            self._sorted_by[0] if self._sorted_by[0] in columns else columns[0]
        )
        condition = (
            build_pruning_predicate(wanted, pruning_column) if live_parts else "false"
        )
        if pruning_column not in self._replace_by and condition != "false":
            return self.read_where(condition)
        return self._visible(self._newest(live_parts, condition)).drop(LOAD_NO)

    def read_matching(self, wanted: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Return only the current rows that match `wanted` on `columns` (a left semi join)."""
        return lookup(
            self.read_candidates(wanted, columns),
            wanted.select(*columns).distinct(),
            columns,
            "left_semi",
        )

    def loaded_after(self, load_no: int) -> DataFrame:
        """Return the current rows written after the given load, with their `load_no`. Older folders are skipped."""
        newer_parts = [
            part
            for part in self._state()["live"]
            if int(part["folder"].split("-")[1]) > load_no
        ]
        return self._visible(self._newest(newer_parts, f"{LOAD_NO} > {load_no}"))

    def rejected(self) -> DataFrame:
        """Return the rejected rows with their `reason`, deduplicated across all loads."""
        return self._scan(self._state()["rejected"]).drop(LOAD_NO).distinct()

    def held(self) -> DataFrame:
        """Return the rows that the last load could not match to a parent. The next load must resubmit them."""
        return self._scan(self._state()["held"]).drop(LOAD_NO)

    def upsert(
        self,
        batch_df: DataFrame,
        *,
        check_key: bool = True,
        only_newer: bool = False,
        is_materialized: bool = False,
        metrics: Mapping[str, str] | None = None,
        receipt: Any = None,
    ) -> LoadResult:
        """Validate a batch and atomically upsert its valid rows by key.

        Args:
            batch_df: Rows with the table's columns. A row with a `reason` other than `WITHDRAWN` counts as invalid.
            check_key: Set to False to skip the uniqueness check when the batch is already grouped by key.
            only_newer: Skip rows whose `version` is not greater than that of the stored row.
            is_materialized: The batch is cheap to reread, so `only_newer` joins on its keys rather than its full rows.
            metrics: SQL aggregates over the batch, computed during the write.
            receipt: JSON metadata to commit with the rows, available later from `last_receipt`.

        Raises:
            ConstraintViolation: If a row violates a rule or an expectation and `on_violation` is `STOP`.
        """
        state = self.create()._state()
        load_no = state["number"] + 1
        flagged_df = flag_violations(
            self.spec.with_defaults(batch_df), self.spec.row_rules
        )
        if only_newer and state["live"]:
            stored_df = self.read_candidates(flagged_df, self.spec.key)
            if is_materialized:
                stored_df = self._versions_met(stored_df, flagged_df)
            flagged_df = filter_newer_rows(
                stored_df,
                flagged_df,
                self.spec.key,
                self.spec.version,
                exempt=IS_FLAGGED,
            )
        flagged_df = flag_violations(flagged_df, self.spec.parent_rules)
        if self.on_violation is OnViolation.STOP and (
            self.spec.rules or self.spec.parents
        ):
            invalid_df = flag_violations(flagged_df, self.spec.expectations).filter(
                _IS_INVALID
            )
            raise_on_violations(invalid_df, f"rows do not fit {self.spec.name}")

        load, parts = self._write_load(flagged_df, load_no, metrics or {})
        if check_key and load.accepted > 1 and self._has_duplicates(parts["accepted"]):
            written_df = self._scan(
                [part for outcome in _OUTCOMES for part in parts[outcome]]
            )
            rewritten_load, parts = self._write_load(
                flag_duplicates(written_df, self.spec.key), load_no, {}
            )
            load = replace(rewritten_load, metrics=load.metrics)
        if self.on_violation is OnViolation.STOP and load.rejected:
            raise_on_violations(
                self._scan(parts["rejected"]), f"rows do not fit {self.spec.name}"
            )

        if any(parts.values()) or state["held"]:
            accepted = [
                self._with_replaced_keys(part, state["live"])
                for part in parts["accepted"]
            ]
            live = self._folded(state["live"] + accepted, "accepted", load_no)
            rejected = self._folded(
                state["rejected"] + parts["rejected"], "rejected", load_no
            )
            self._publish(
                {
                    "live": live,
                    "held": parts["held"],
                    "rejected": rejected,
                    "receipt": receipt,
                },
                after=state,
            )
        logger.info(
            "%s: %d accepted, %d rejected, %d held",
            self.spec.name,
            load.accepted,
            load.rejected,
            load.held,
        )
        for reason, count in load.unmet.items():
            logger.warning("%s: %d accepted although %s", self.spec.name, count, reason)
        return load

    def _state(self) -> dict[str, Any]:
        state = self._loads.last()
        if state is None:
            raise FileNotFoundError(f"there is no table at {self.path}")
        return state

    def _publish(self, state: Mapping[str, Any], after: dict[str, Any] | None) -> None:
        self._loads.add(
            {"columns": dict(self.spec.columns), "key": self.spec.key, **state}, after
        )

    def _scan(self, parts: Sequence[_Part]) -> DataFrame:
        if not parts:
            empty_df = self.spark.range(0).limit(0).select()
            return conform_columns(
                empty_df, self._file_columns, dict.fromkeys(self._file_columns)
            )
        reader = self.spark.read.schema(to_ddl(self._file_columns)).option(
            "recursiveFileLookup", "true"
        )
        return reader.parquet(*(f"{self.path}/{part['folder']}" for part in parts))

    def _newest(self, parts: Sequence[_Part], condition: str = "true") -> DataFrame:
        """Return rows not superseded by a later folder. If a row matches `condition`, its later versions must too."""
        df = self._scan(parts).filter(condition)
        key_parts = [
            key_parts
            for part in parts[1:]
            if (key_parts := part.get("replaces", part))["rows"]
        ]
        if not key_parts or condition == "false":
            return df
        max_load_no = F.expr(f"max({LOAD_NO}) AS _newest")
        if _count_rows(key_parts) <= BROADCAST_KEYS:
            replaced_keys_df = F.broadcast(
                self._scan(key_parts).groupBy(*self._replace_by).agg(max_load_no)
            )
        else:
            replaced_keys_df = (
                self._scan(parts[1:])
                .filter(condition)
                .groupBy(*self._replace_by)
                .agg(max_load_no)
            )
        return lookup(df, replaced_keys_df, self._replace_by).filter(
            f"_newest IS NULL OR _newest = {LOAD_NO}"
        )

    def _with_replaced_keys(self, part: _Part, earlier_parts: Sequence[_Part]) -> _Part:
        """Write the keys that a new folder shares with earlier ones to a subfolder that data scans ignore."""
        if not earlier_parts:
            return part
        new_df = self._scan([part])
        key_part = _Part(folder=f"{part['folder']}/_replaces/keys", rows=0)
        pruning_column = (
            self._sorted_by[0]
            if self._sorted_by[0] in self._replace_by
            else self._replace_by[0]
        )
        stored_df = self._scan(earlier_parts).filter(
            build_pruning_predicate(new_df, pruning_column)
        )
        keys_df = (
            new_df.select(*self._replace_by, LOAD_NO)
            .join(stored_df, list(self._replace_by), "left_semi")
            .distinct()
        )
        compressed_writer(keys_df).parquet(f"{self.path}/{key_part['folder']}")
        return _Part(
            **part, replaces=key_part | {"rows": self._scan([key_part]).count()}
        )

    def _versions_met(self, stored_df: DataFrame, batch_df: DataFrame) -> DataFrame:
        """Return the key and version of each stored row whose key appears in the batch."""
        versions_df = stored_df.select(
            *dict.fromkeys((*self.spec.key, *self.spec.version))
        )
        matched_df = materialize(
            versions_df.join(
                batch_df.select(*self.spec.key), list(self.spec.key), "left_semi"
            )
        )
        return (
            F.broadcast(matched_df)
            if matched_df.count() <= BROADCAST_KEYS
            else matched_df
        )

    def _visible(self, rows: DataFrame) -> DataFrame:
        return rows.filter(f"NOT {IS_FLAGGED}").selectExpr(
            *map(quote, self.spec.columns), LOAD_NO
        )

    def _write_load(
        self, flagged_df: DataFrame, number: int, metrics: Mapping[str, str]
    ) -> tuple[LoadResult, dict[str, list[_Part]]]:
        """Write a batch, partitioned by outcome, to an uncommitted folder that readers cannot see yet."""
        is_held = (
            " OR ".join(
                f"{REASON_COLUMN} = {literal(rule.reason)}"
                for rule in self.spec.parent_rules
            )
            or "false"
        )
        outcome = f"CASE WHEN {is_held} THEN 'held' WHEN {_IS_INVALID} THEN 'rejected' ELSE 'accepted' END"
        df = flagged_df.drop(LOAD_NO).selectExpr(
            "*", f"{number} AS {LOAD_NO}", f"{outcome} AS outcome"
        )
        unmet = {
            rule.reason: f"count_if(NOT {IS_FLAGGED} AND {rule.broken_if})"
            for rule in self.spec.expectations
        }
        parts, observed = self._write(df, number, {**unmet, **metrics})
        counts = (observed[name] for name in _OUTCOMES)
        return (
            LoadResult(
                *counts,
                {reason: observed[reason] for reason in unmet if observed[reason]},
                observed,
            ),
            parts,
        )

    def _write(
        self, rows: DataFrame, number: int, metrics: Mapping[str, str]
    ) -> tuple[dict[str, list[_Part]], dict[str, Any]]:
        """Write rows partitioned by outcome. Metrics are observed in the write stage, so retried tasks count once."""
        folder = f"load-{number:010d}-{uuid.uuid4().hex[:8]}"
        observation = Observation()
        count_exprs = {name: f"count_if(outcome = '{name}')" for name in _OUTCOMES}
        rows = rows.observe(observation, *as_columns({**count_exprs, **metrics}))
        if self.spec.changed_at:
            rows = rows.withColumn(
                _CHANGED_MICROS, F.expr(epoch_micros(quote(self.spec.changed_at)))
            )
        defaults = dict.fromkeys([REASON_COLUMN, *self.spec.traced_by])
        rows = conform_columns(
            rows, {**self._file_columns, "outcome": "string"}, defaults
        )
        partition_by = ["outcome"]
        if self.spec.period:
            rows = rows.selectExpr("*", f"{self.spec.period} AS period")
            partition_by = ["outcome", "period"]
        writer = compressed_writer(
            rows.sortWithinPartitions(*partition_by, *self._sorted_by)
        ).partitionBy(partition_by)
        writer.option("parquet.page.row.count.limit", PAGE_ROWS).parquet(
            f"{self.path}/{folder}"
        )

        observed = observation.get
        parts = {
            name: _Part(folder=f"{folder}/outcome={name}", rows=observed[name])
            for name in _OUTCOMES
        }
        return {
            name: [part] if part["rows"] else [] for name, part in parts.items()
        }, observed

    def _has_duplicates(self, parts: Sequence[_Part]) -> bool:
        """Check for duplicate keys. Compare hashes first to reduce shuffle size, and full keys only on a match."""
        df = self._scan(parts).withColumn(
            "_hash", F.xxhash64(*map(quote, self.spec.key))
        )
        return not (
            find_duplicate_keys(df, ["_hash"]).isEmpty()
            or find_duplicate_keys(df, self.spec.key).isEmpty()
        )

    def _folded(self, parts: list[_Part], outcome: str, number: int) -> list[_Part]:
        """Compact folders once they exceed `MAX_LIVE_FOLDERS`, to keep reads cheap and journal entries small."""
        if len(parts) <= MAX_LIVE_FOLDERS:
            return parts
        num_retained = (
            1 if _count_rows(parts[1:]) < REWRITE_RATIO * parts[0]["rows"] else 0
        )
        if outcome == "rejected":
            df = self._scan(parts[num_retained:])
        else:
            df = (
                self._newest(parts[1:])
                if num_retained
                else self._visible(self._newest(parts))
            )
        repartitioned_df = df.repartitionByRange(*self._sorted_by).selectExpr(
            "*", f"{literal(outcome)} AS outcome"
        )
        retained = parts[:num_retained]
        compacted = self._write(repartitioned_df, number, {})[0][outcome]
        return retained + [
            self._with_replaced_keys(part, retained if outcome == "accepted" else [])
            for part in compacted
        ]


def _count_rows(parts: Sequence[_Part]) -> int:
    return sum(part["rows"] for part in parts)
