"""Extract the host and path from a URL. Both are empty if the URL is null or has no `://`."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import regexp_extract

from starmart.llm.columns import ascii_lower, null_to_empty

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


def url_host(url: Column | str) -> Column:
    """Return the text between the first `://` and the path, query or fragment, ASCII-lowercased."""
    return ascii_lower(regexp_extract(null_to_empty(url), _HOST_AND_PATH_PATTERN, 1))


def url_path(url: Column | str) -> Column:
    return regexp_extract(null_to_empty(url), _HOST_AND_PATH_PATTERN, 2)
