"""Split CSV records into fields.

Spark's `from_csv` silently repairs malformed quoting, and it cannot strip leading spaces while
preserving tabs. Loads must reject malformed records, so the quoting rules are defined as regexes:

* A field that starts with a quote ends at its closing quote; a doubled quote is an escaped quote.
* Quotes anywhere else are literal characters.
* Quoting is malformed if a closing quote is missing, or is followed by anything other than a
  separator or the end of the record.

All quantifiers are possessive, so matching takes linear time and constant stack on any record.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    ltrim,
    regexp_extract_all,
    replace,
    when,
)

from starmart.functions.casts import empty_to_null


def is_blank(text: Column) -> Column:
    """Check whether the text is empty or all spaces, and therefore not a record."""
    return ltrim(text) == ""


@dataclass(frozen=True)
class Dialect:
    """CSV dialect: the separator, the quote character and whether to strip leading spaces."""

    separator: str = ","
    quote: str = '"'
    skip_spaces: bool = False

    def split(self, record: Column) -> Column:
        """Split a record into raw fields, including quotes. Return null if quoting is malformed."""
        separator = re.escape(self.separator)
        field = self._field
        prefixed_record = concat(lit(self.separator), record)
        return when(~record.contains(self.quote), F.split(record, separator)).when(
            record.rlike(rf"\A{field}(?:{separator}{field})*+\z"),
            regexp_extract_all(prefixed_record, lit(f"{separator}({field})")),
        )

    def value(self, field: Column) -> Column:
        """Unquote and unescape a raw field from `split`. Return null if the value is empty."""
        if self.skip_spaces:
            field = ltrim(field)
        inner = field.substr(lit(2), length(field) - 2)
        unquoted = replace(inner, lit(self.quote * 2), lit(self.quote))
        return empty_to_null(
            when(field.startswith(self.quote), unquoted).otherwise(field)
        )

    def opens_quote(self, line: Column) -> Column:
        """Check whether the first line of a record ends inside a quoted field."""
        return line.rlike(rf"\A{self._unfinished_record}\z")

    def stays_in_field(self, line: Column) -> Column:
        """Check whether a line starting inside a quoted field lies entirely within that field."""
        return line.rlike(rf"\A{self._quoted}\z")

    def keeps_quote_open(self, line: Column) -> Column:
        """Check whether a line starting inside a quoted field is valid and also ends inside one."""
        quote = re.escape(self.quote)
        separator = re.escape(self.separator)
        return line.rlike(
            rf"\A{self._quoted}(?:{quote}{separator}{self._unfinished_record})?+\z"
        )

    def closes_quote(self, line: Column) -> Column:
        """Check whether a line starting inside a quoted field is valid and ends its record."""
        quote = re.escape(self.quote)
        separator = re.escape(self.separator)
        return line.rlike(rf"\A{self._quoted}{quote}(?:{separator}{self._field})*+\z")

    @property
    def _lead(self) -> str:
        return " *+" if self.skip_spaces else ""

    @property
    def _quoted(self) -> str:
        quote = re.escape(self.quote)
        return f"[^{quote}]*+(?:{quote}{quote}[^{quote}]*+)*+"

    @property
    def _field(self) -> str:
        quote = re.escape(self.quote)
        separator = re.escape(self.separator)
        return (
            f"{self._lead}(?:{quote}{self._quoted}{quote}|(?!{quote})[^{separator}]*+)"
        )

    @property
    def _unfinished_record(self) -> str:
        quote = re.escape(self.quote)
        separator = re.escape(self.separator)
        return f"(?:{self._field}{separator})*+{self._lead}{quote}{self._quoted}"
