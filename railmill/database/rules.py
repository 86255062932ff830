"""Constraint types for database tables."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime
from enum import Enum
from functools import cached_property, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railmill.functions.times import timestamp
from railmill.sources.schemas import Table


@dataclass(frozen=True)
class Field:
    """A column's data type and constraints.

    Nulls in a ``defaulted`` column are replaced with the load time, or zero if it is numeric. A
    ``secret`` column is never copied out of its table.
    """

    kind: str
    required: bool = True
    unique: bool = False
    defaulted: bool = False
    secret: bool = False
    max_length: int | None = None
    at_least: int | None = None
    above: int | None = None

    def out_of_bounds(self, value: Column) -> Column | None:
        """Return the condition for a length or range violation, or None if unconstrained."""
        if self.max_length is not None:
            return F.length(value) > self.max_length
        if self.at_least is not None:
            return value < self.at_least
        if self.above is not None:
            return value <= self.above
        return None


class OnDelete(Enum):
    """The referential action to take when a parent row is deleted."""

    RESTRICT = "restrict"
    CASCADE = "cascade"
    SET_NULL = "set null"


@dataclass(frozen=True)
class ForeignKey:
    """Columns that reference the primary key of ``parent``. Not enforced if any of them is null.

    With ``follows_key``, changes to the parent key propagate (ON UPDATE CASCADE); otherwise they
    are rejected (ON UPDATE RESTRICT).
    """

    columns: tuple[str, ...]
    parent: "Relation"
    on_delete: OnDelete = OnDelete.RESTRICT
    follows_key: bool = False


@dataclass(frozen=True, eq=False)
class Relation(Table):
    """A database table and its constraints."""

    fields: Mapping[str, Field] = field(default_factory=dict)
    foreign_keys: tuple[ForeignKey, ...] = ()

    @property
    def parents(self) -> list["Relation"]:
        return [fk.parent for fk in self.foreign_keys]

    @property
    def secrets(self) -> list[str]:
        return [name for name, spec in self.fields.items() if spec.secret]

    @cached_property
    def quarantine(self) -> Table:
        """The quarantine table for rejected rows and their ``outcome``, without secret columns.

        Rejected rows may share a primary key, so this table is keyed on all non-defaulted columns.
        """
        public_fields = {
            name: spec for name, spec in self.fields.items() if not spec.secret
        }
        types = {name: spec.kind for name, spec in public_fields.items()} | {
            "outcome": "string"
        }
        key = (
            *(name for name, spec in public_fields.items() if not spec.defaulted),
            "outcome",
        )
        return Table(
            f"{self.name}_quarantine", types, key, self.event_time, dense=self.dense
        )

    def out_of_bounds(self, *columns: str) -> Column:
        """Return a condition that is true if any of the columns is out of range or too long."""
        conditions = (self.fields[name].out_of_bounds(F.col(name)) for name in columns)
        return reduce(
            or_, (condition for condition in conditions if condition is not None)
        )

    def with_defaults(self, rows: DataFrame, now: datetime) -> DataFrame:
        """Fill nulls in the columns that have a default."""
        for name, spec in self.fields.items():
            if spec.defaulted:
                default = (
                    F.lit(0) if spec.kind == "int" else timestamp(now).cast(spec.kind)
                )
                rows = rows.withColumn(name, F.coalesce(name, default))
        return rows
