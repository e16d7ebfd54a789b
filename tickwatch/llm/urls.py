"""Column expressions for parsing and normalizing URLs."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"

# Query parameters that identify the traffic source rather than the page.
_TRACKING_PARAM_PATTERN = r"(?i)&(?:utm_\w+|fbclid|gclid|msclkid)=[^&]*"


def _extract_url_part(url: Column, group: int) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PARTS_PATTERN, group)


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def extract_host(url: Column) -> Column:
    """Return the lowercased host between the first `://` and `/`, `?` or `#`; empty if absent."""
    return ascii_lower(_extract_url_part(url, 1))


def extract_path(url: Column) -> Column:
    """Return the path between the host and `?` or `#`, or an empty string if there is no `://`."""
    return _extract_url_part(url, 2)


def normalize_url(url: Column) -> Column:
    """Return a normalized key shared by equivalent URLs, or null if the URL has no host.

    Strips the scheme, default port, tracking parameters and fragment.
    """
    host = F.nullif(
        F.regexp_replace(extract_host(url), r":(?:80|443)\z", ""), F.lit("")
    )
    path = F.coalesce(F.nullif(extract_path(url), F.lit("")), F.lit("/"))
    query = F.regexp_replace(
        F.concat(F.lit("&"), _extract_url_part(url, 3)), _TRACKING_PARAM_PATTERN, ""
    )
    return F.concat(
        host, path, F.regexp_replace(F.ltrim(query, F.lit("&")), r"(?s)\A(?=.)", "?")
    )
