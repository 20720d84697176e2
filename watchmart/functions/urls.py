"""Extract components from raw URLs.

Landing URLs often lack a scheme or contain unencoded spaces and accents, which `parse_url` rejects.
Values are not decoded, and ports and fragments remain in the component that contains them.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import lit, regexp_extract, replace, substring_index, when

from watchmart.functions.columns import ColumnOrName, as_column
from watchmart.functions.text import empty_to_null

# Schemes stripped from anywhere in a URL before it is parsed.
WEB_SCHEMES = ("http://", "https://")
APP_SCHEMES = ("android-app://",)


def url_host(url: ColumnOrName) -> Column:
    """Extract the host: the text before the first slash or question mark once schemes are stripped."""
    return substring_index(
        substring_index(_strip_schemes(url, APP_SCHEMES + WEB_SCHEMES), "/", 1), "?", 1
    )


def url_path(url: ColumnOrName) -> Column:
    """Extract the path between the first slash and the query: null for a bare host, '' for a host with only a query."""
    stripped_url = _strip_schemes(url, WEB_SCHEMES)
    return when(stripped_url.rlike("[/?]"), regexp_extract(stripped_url, "/([^?]*)", 1))


def url_parameter(url: ColumnOrName, name: str) -> Column:
    """Return the first value of the query parameter with exactly this name, or null if it is absent or empty."""
    return empty_to_null(regexp_extract(url, f"[?&]{re.escape(name)}=([^&]*)", 1))


def _strip_schemes(url: ColumnOrName, schemes: tuple[str, ...]) -> Column:
    stripped_url = as_column(url)
    for scheme in schemes:
        stripped_url = replace(stripped_url, lit(scheme))
    return stripped_url
