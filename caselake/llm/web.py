"""Column expressions for parsing URLs and HTML. Null input is treated as an empty string."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    regexp_extract,
    regexp_replace,
    translate,
)

_URL_PATTERN = r"://([^/?#]*)([^?#]*)"
# Matches comments, non-content elements, tags and entities.
_BOILERPLATE_PATTERN = r"(?is)<!--.*?(?:-->|$)|<(script|style|nav|footer)\b.*?(?:</\1\s*>|$)|<[^<>]*>|&#?\w+;"
_DECLARED_LANGUAGE_PATTERN = r"""(?i)<html\b[^<>]*?\blang\s*=\s*["']?([a-z][\w-]*)"""
# Matches a robots meta tag that opts the page out of indexing or AI training.
_OPT_OUT_PATTERN = (
    r"""(?i)<meta\b(?=[^<>]*\bname\s*=\s*["']?robots\b)[^<>]*\b(?:noai|noindex)\b"""
)


def url_host(url: Column | str) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, lowercasing ASCII only."""
    return translate(
        _extract_or_empty(url, _URL_PATTERN, 1),
        string.ascii_uppercase,
        string.ascii_lowercase,
    )


def url_path(url: Column | str) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return _extract_or_empty(url, _URL_PATTERN, 2)


def visible_text(html: Column | str) -> Column:
    """Extract a page's text, stripping markup, scripts, styles, navigation and footers."""
    return coalesce(regexp_replace(html, _BOILERPLATE_PATTERN, " "), lit(""))


def declared_language(html: Column | str) -> Column:
    """Extract the ``lang`` attribute of the ``<html>`` element."""
    return _extract_or_empty(html, _DECLARED_LANGUAGE_PATTERN, 1)


def opts_out(html: Column | str) -> Column:
    """Return whether the page's robots meta tag contains ``noindex`` or ``noai``."""
    return _extract_or_empty(html, _OPT_OUT_PATTERN, 0) != ""


def _extract_or_empty(text: Column | str, pattern: str, group: int) -> Column:
    return coalesce(regexp_extract(text, pattern, group), lit(""))
