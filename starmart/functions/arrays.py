"""Helpers for array literals and for vectors indexed by the words of a small vocabulary.

Summing these vectors by word yields all co-occurrence counts without a self-join.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr, from_json, lit


def constant_array(values: Sequence[str | int], element_type: str) -> Column:
    """Return the values as a single array constant; `lit` would create one expression per value."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def unrolled_array(template: str, size: int) -> Column:
    """Build an array by substituting each index from 0 to `size` - 1 for `{}` in a SQL template.

    Unlike `transform`, this supports aggregate expressions and code generation.
    """
    return expr(f"array({', '.join(template.format(index) for index in range(size))})")
