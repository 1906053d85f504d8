"""Declarative specs for CSV layouts and star schemas. They hold no data and run no jobs."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Field:
    """A CSV field and the staging column it maps to.

    `data_type` is "string", "bigint", "date" or "decimal(p,s)". `max_bytes` limits string length,
    in UTF-8 bytes.
    """

    column: str
    header: str
    data_type: str = "string"
    max_bytes: int | None = None
    required: bool = False


@dataclass(frozen=True)
class Layout:
    """The fields of a CSV file in positional order, with its separator and quote character."""

    fields: tuple[Field, ...]
    separator: str = ","
    quote: str = '"'

    @property
    def columns(self) -> list[str]:
        return [field.column for field in self.fields]

    @property
    def headers(self) -> list[str]:
        return [field.header for field in self.fields]

    @property
    def max_text_bytes(self) -> int | None:
        """The largest byte limit among the string fields, or None if any is unbounded."""
        limits = [
            field.max_bytes for field in self.fields if field.data_type == "string"
        ]
        return None if None in limits else max(limits, default=0)

    @property
    def schema(self) -> str:
        """The staging table's schema as a DDL string."""
        return ", ".join(f"{field.column} {field.data_type}" for field in self.fields)


@dataclass(frozen=True)
class Dimension:
    """A dimension table with one member per distinct combination of the given staging columns.

    Facts join to members on `natural_key`. If `attributes` vary within one natural key,
    that key has multiple members.
    """

    table: str
    key: str
    natural_key: tuple[str, ...]
    attributes: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return [*self.natural_key, *self.attributes]


@dataclass(frozen=True, kw_only=True)
class DateDimension(Dimension):
    """A dimension of the dates in the `source` column, which may hold strings, dates or timestamps.

    With `calendar_key` the key is the integer yyyyMMdd; otherwise dates are numbered from 1.
    `natural_key` names the date column. Staged rows that already have a date column of that name
    are treated as parsed.
    """

    source: str
    natural_key: tuple[str, ...] = ("full_date",)
    calendar_key: bool = True
    weekday: bool = True

    @property
    def day_column(self) -> str:
        return self.natural_key[0]


@dataclass(frozen=True)
class Star:
    """A fact table and its dimensions.

    The fact columns are, in order: the surrogate key, the pass-through staging columns (`kept`),
    one foreign key per dimension and the measures. The surrogate key may be omitted if a
    pass-through column identifies each fact.
    """

    fact_table: str
    fact_key: str | None
    dimensions: tuple[Dimension, ...]
    measures: tuple[str, ...]
    kept: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        date_cols = [
            dimension.day_column
            for dimension in self.dimensions
            if isinstance(dimension, DateDimension)
        ]
        for names in (self.tables, self.dimension_keys, date_cols):
            if len(set(names)) < len(names):
                raise ValueError(f"the names {names} must differ")

    @property
    def dimension_keys(self) -> list[str]:
        return [dimension.key for dimension in self.dimensions]

    @property
    def tables(self) -> list[str]:
        return [*(dimension.table for dimension in self.dimensions), self.fact_table]
