"""Column expressions for parsing URLs that tolerate malformed input."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    regexp_extract,
    regexp_replace,
    substring_index,
    when,
)

from tallyboard.functions.names import ColumnOrName, as_column
from tallyboard.llm.columns import lower_ascii

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"


def _extract_url_part(url: ColumnOrName, group_index: int) -> Column:
    return coalesce(
        regexp_extract(as_column(url), _URL_PARTS_PATTERN, group_index), lit("")
    )


def url_host(url: ColumnOrName) -> Column:
    """Extract the ASCII-lowercased host, between the first ``://`` and ``/``, ``?`` or ``#``; empty if missing."""
    return lower_ascii(_extract_url_part(url, 1))


def url_path(url: ColumnOrName) -> Column:
    """Extract the path, between the host and ``?`` or ``#``."""
    return _extract_url_part(url, 2)


def url_query(url: ColumnOrName) -> Column:
    """Extract the query string, without the leading ``?`` or the fragment."""
    return _extract_url_part(url, 3)


def host_name(host: Column) -> Column:
    """Strip the user info, port and trailing dot from a host."""
    return regexp_replace(substring_index(host, "@", -1), r"\.?(:[0-9]*)?\z", "")


def host_suffix(hostname: Column) -> Column:
    """Return the top-level domain, such as ``org``, or an empty string for a single-label hostname."""
    return when(hostname.contains("."), substring_index(hostname, ".", -1)).otherwise(
        ""
    )


def host_domain(hostname: Column) -> Column:
    """Return the last two hostname labels, or three under a country-code second-level domain such as ``co.uk``."""
    has_country_sld = hostname.rlike(r"\.(ac|co|com|edu|gov|net|org)\.[a-z]{2}\z")
    return when(has_country_sld, substring_index(hostname, ".", -3)).otherwise(
        substring_index(hostname, ".", -2)
    )
