"""URL allowlists and blocklists, applied with a single Bloom filter cascade.

Each URL is expanded into every lookup key that a list entry could match. The cascade's universe
is the set of these keys over the whole corpus, so matching is exact and needs no join. This avoids
skew: a host with a third of all pages needs no special handling. If the lists are too large to
send the cascade to every task, matching falls back to joins, which give the same verdicts.
"""

import logging
import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_max,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    explode,
    flatten,
    left,
    lit,
    regexp_replace,
    size,
    split,
    struct,
    substring_index,
    transform,
    translate,
    when,
)

from caselake.llm.bloom_cascade import CascadeTooLargeError, build_cascade
from caselake.llm.web import url_host, url_path
from caselake.operators.joins import skew_join

log = logging.getLogger(__name__)

VERDICTS = "allow", "block"

_PAGE_KIND = "page"
_ADDRESS_COLUMNS = ["host", "path"]
_RESULT_COLUMNS = "host", "path", "rule", "verdict"


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    blocked_urls: DataFrame | None = None,
    max_bytes: int = 2**27,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` columns to rows with a ``url``.

    ``rules`` has ``host``, ``path`` and ``verdict``. A rule matches URLs on its host or any
    subdomain whose path starts with the rule's path. The longest match wins; ties go to block
    rules, then to the alphabetically last rule. If no rule matches, a URL is blocked when its host
    and path match a ``url`` in ``blocked_urls``, and allowed otherwise.

    A URL that is null or has no ``://`` gets an empty host and path and is allowed. A rule
    without a path covers the whole host, and one without a host or a known verdict is skipped.
    URLs may be of any length, and lists may be empty or contain duplicates. Duplicate rows are
    preserved, empty input gives empty output, and existing columns with the output names are
    replaced. ``pages`` is read twice and must not change between reads. ``max_bytes`` limits the
    size of the cascade sent to every task, and does not affect the result.
    """
    rules = _normalise_rules(rules)
    max_labels, path_lengths = rules.agg(
        F.max(size(split("host", r"\."))), collect_set(F.length("path"))
    ).first()
    list_keys_df = rules.select(_lookup_key(col("verdict"), concat("host", "path")))
    if blocked_urls is not None:
        valid_urls_df = blocked_urls.filter(url_host("url") != "")
        host_and_path = concat(url_host("url"), url_path("url"))
        list_keys_df = list_keys_df.union(
            valid_urls_df.select(_lookup_key(lit(_PAGE_KIND), host_and_path))
        )

    parsed_df = pages.select(
        struct("*").alias("row"),
        url_host("url").alias("host"),
        url_path("url").alias("path"),
    )
    candidates = _candidate_keys(max_labels or 1, sorted(path_lengths) or [0])
    try:
        matched_df = _match_with_cascade(parsed_df, candidates, list_keys_df, max_bytes)
    except CascadeTooLargeError as exc:
        log.warning("%s, so the lists are joined instead", exc)
        matched_df = _match_with_joins(parsed_df, candidates, list_keys_df)

    best_rule = array_max(F.filter("hits", lambda hit: hit["kind"] != _PAGE_KIND))
    fallback_verdict = when(size("hits") > 0, "block").otherwise("allow")
    return matched_df.select(
        *(
            col("row")[name].alias(name)
            for name in pages.columns
            if name.lower() not in _RESULT_COLUMNS
        ),
        "host",
        "path",
        best_rule["name"].alias("rule"),
        coalesce(best_rule["kind"], fallback_verdict).alias("verdict"),
    )


def _match_with_cascade(
    parsed_df: DataFrame, candidates: Column, list_keys_df: DataFrame, max_bytes: int
) -> DataFrame:
    """Add a ``hits`` column with each URL's ``candidates`` that appear in ``list_keys_df``."""
    candidates_df = parsed_df.withColumn("mentions", candidates)
    keys = transform(
        "mentions", lambda candidate: _lookup_key(candidate["kind"], candidate["name"])
    )
    cascade = build_cascade(
        list_keys_df, candidates_df.select(explode(keys)), max_bytes
    )
    flagged_df = candidates_df.withColumn("flags", cascade.listed(keys))
    return flagged_df.withColumn(
        "hits", F.filter("mentions", lambda _, index: col("flags")[index])
    )


def _match_with_joins(
    parsed_df: DataFrame, candidates: Column, list_keys_df: DataFrame
) -> DataFrame:
    """Add ``hits`` like :func:`_match_with_cascade`, but using joins and with null for no hits.

    Each distinct host and path is looked up once, however many pages share it.
    """
    candidates_df = (
        parsed_df.select(_ADDRESS_COLUMNS)
        .distinct()
        .withColumn("hit", explode(candidates))
    )
    keyed_df = candidates_df.withColumn(
        "key", _lookup_key(col("hit.kind"), col("hit.name"))
    )
    matched_df = skew_join(
        keyed_df, list_keys_df.toDF("key").distinct(), ["key"], "left_semi"
    )
    hits_df = matched_df.groupBy(_ADDRESS_COLUMNS).agg(
        collect_list("hit").alias("hits")
    )
    return skew_join(parsed_df, hits_df, _ADDRESS_COLUMNS, "left")


def _normalise_rules(rules: DataFrame) -> DataFrame:
    host = translate("host", string.ascii_uppercase, string.ascii_lowercase)
    path = regexp_replace(coalesce("path", lit("")), "^(?=[^/])", "/")
    valid_df = rules.filter((col("host") != "") & col("verdict").isin(*VERDICTS))
    return valid_df.select(host.alias("host"), path.alias("path"), "verdict")


def _lookup_key(kind: Column, name: Column) -> Column:
    return concat_ws(" ", kind, name)


def _candidate_keys(max_labels: int, path_lengths: list[int]) -> Column:
    """Return every list entry that could match a URL, given the rules' host depth and path lengths."""

    def make_candidate(kind: str, name: Column) -> Column:
        return struct(
            F.length(name).alias("size"), lit(kind).alias("kind"), name.alias("name")
        )

    def expand_domain(domain: Column) -> Column:
        prefix_lengths = F.filter(
            lit(path_lengths), lambda length: length <= F.length("path")
        )
        names = transform(
            prefix_lengths, lambda length: concat(domain, left("path", length))
        )
        candidates = transform(
            names,
            lambda name: array(*(make_candidate(kind, name) for kind in VERDICTS)),
        )
        return flatten(candidates)

    domains = array(
        *(substring_index("host", ".", -n) for n in range(1, max_labels + 1))
    )
    rule_candidates = flatten(transform(array_distinct(domains), expand_domain))
    return array_append(
        rule_candidates, make_candidate(_PAGE_KIND, concat("host", "path"))
    )
