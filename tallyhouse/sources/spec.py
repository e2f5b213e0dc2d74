"""Table specifications: schemas and constraints."""

from __future__ import annotations

from dataclasses import dataclass
from enum import Enum


class GeneratedDefault(Enum):
    """A column default generated at load time."""

    LOAD_TIME = "load time"


class OnDelete(Enum):
    """The referential action applied to child rows when their parent is deleted."""

    RESTRICT = "restrict"
    CASCADE = "cascade"
    SET_NULL = "set null"


@dataclass(frozen=True)
class Field:
    """A column definition and its constraints.

    Attributes:
        type: The Spark data type, as a DDL string.
        required: Whether the column is NOT NULL.
        max_length: The maximum string length, in code points.
        capacity: The minimum and maximum values that the operational database can store.
        allowed: The allowed string values, compared ignoring case and accents.
        check: A SQL check constraint on the row, reported under this column. A null result passes.
        holds_json: Whether values must be valid JSON.
        default: The value to use when a load omits the column.
    """

    name: str
    type: str = "string"
    required: bool = False
    max_length: int | None = None
    capacity: tuple[int, int] | None = None
    allowed: tuple[str, ...] = ()
    check: str | None = None
    holds_json: bool = False
    default: object = None


@dataclass(frozen=True)
class ForeignKey:
    """A column whose non-null values must exist in a column of the parent table."""

    column: str
    parent: str
    parent_column: str
    on_delete: OnDelete = OnDelete.RESTRICT


@dataclass(frozen=True)
class TableSpec:
    """A table's schema and constraints.

    Attributes:
        key: The primary key column; raw exports have none.
        unique: Additional unique constraints, each a tuple of column names.
    """

    name: str
    fields: tuple[Field, ...]
    key: str | None = None
    unique: tuple[tuple[str, ...], ...] = ()
    foreign_keys: tuple[ForeignKey, ...] = ()

    @classmethod
    def of_text(cls, name: str, columns: str) -> TableSpec:
        """Build an all-string spec for a raw export from whitespace-separated column names."""
        return cls(name, tuple(Field(column) for column in columns.split()))

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def schema(self) -> str:
        """The table schema as a DDL string."""
        return ", ".join(f"`{field.name}` {field.type}" for field in self.fields)

    def field(self, name: str) -> Field:
        return self.fields[self.columns.index(name)]
