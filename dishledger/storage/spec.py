"""Declarative table definitions: schema, primary key and constraints."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from dishledger.functions.sql import Value, literal, as_select_exprs, quote
from dishledger.operators.constraints import Rule, required


@dataclass(frozen=True, eq=False)
class TableSpec:
    """A table's schema, constraints and storage layout.

    Attributes:
        name: The table's folder, relative to the warehouse root.
        columns: Column names mapped to Spark types.
        key: Primary key columns. The key must be non-null and unique.
        rules: Additional validation rules that every row must satisfy.
        parents: Foreign key columns mapped to their parent table names.
            A row with a null foreign key is deferred rather than rejected.
        defaults: Default values for columns missing from a batch.
        version: Ordering columns that determine the latest row for a key.
        changed_at: The timestamp column that incremental readers use as their watermark.
        replace_by: A subset of the key. If set, a load replaces all rows matching on it instead of on the full key.
        sorted_by: Sort order within files, which enables data skipping. Defaults to the key.
        period: The expression used to partition files into folders.
        expectations: Non-blocking rules. Violating rows are still stored, and the load reports their count.
        traced_by: Extra lineage columns in a batch, stored with rejected rows to identify their source.
    """

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...]
    rules: tuple[Rule, ...] = ()
    parents: Mapping[str, str] = field(default_factory=dict)
    defaults: Mapping[str, Value] = field(default_factory=dict)
    version: tuple[str, ...] = ()
    changed_at: str | None = None
    replace_by: tuple[str, ...] = ()
    sorted_by: tuple[str, ...] = ()
    period: str | None = None
    expectations: tuple[Rule, ...] = ()
    traced_by: Mapping[str, str] = field(default_factory=dict)

    @property
    def short_name(self) -> str:
        """The table name without its layer prefix."""
        return self.name.rpartition("/")[2]

    @property
    def row_rules(self) -> tuple[Rule, ...]:
        """Validation rules that reject a row when violated."""
        non_foreign_key_columns = [
            name for name in self.key if name not in self.parents
        ]
        return tuple(dict.fromkeys((*self.rules, *required(*non_foreign_key_columns))))

    @property
    def parent_rules(self) -> tuple[Rule, ...]:
        """Foreign key rules that defer a row when violated."""
        return tuple(
            Rule(name, f"is not in {table}", f"{quote(name)} IS NULL")
            for name, table in self.parents.items()
        )

    def with_defaults(self, batch_df: DataFrame) -> DataFrame:
        """Add default values for columns missing from the batch. Nulls in existing columns are preserved."""
        default_exprs = {
            name: literal(value)
            for name, value in self.defaults.items()
            if name not in batch_df.columns
        }
        return (
            batch_df.selectExpr("*", *as_select_exprs(default_exprs))
            if default_exprs
            else batch_df
        )
