"""Column expressions that parse URLs without failing on null or malformed input."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"


def url_host(url: Column) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z lowercased. Empty if missing."""
    return F.translate(_extract_url_part(url, 1), ascii_uppercase, ascii_lowercase)


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``. Empty if the URL is null or has no ``://``."""
    return _extract_url_part(url, 2)


def host_suffix(host: Column, num_labels: int) -> Column:
    """Return the last ``num_labels`` labels of a host, without the port: 1 for the TLD, 2 for the domain."""
    return F.substring_index(
        F.regexp_replace(host, r"\.?(?::[0-9]*)?\z", ""), ".", -num_labels
    )


def _extract_url_part(url: Column, group: int) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH, group)
