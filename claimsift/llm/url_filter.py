"""Filter URLs by site rules and a blocklist, either of which may be too large to broadcast.

Rules and blocklisted URLs are stored as keys in one lookup table. Each page's few candidate keys
are checked against a Bloom filter of that table. Pages with no possible match are allowed without
a shuffle. The rest go through an exact shuffle hash join that removes the false positives.
"""

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_compact,
    array_join,
    bool_or,
    call_function,
    coalesce,
    col,
    concat,
    explode,
    left,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
)

from claimsift.llm.bloom import build_bloom_filter
from claimsift.llm.documents import text_or_empty
from claimsift.llm.plumbing import with_columns_evaluated_once, constant, stored
from claimsift.operators.joins import join_lookup

ALLOW, BLOCK = "allow", "block"

# Captures the host, path and query string of a URL.
_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"
# Tracking parameters identify the traffic source rather than the page.
_TRACKING_PARAM_PATTERN = r"^(utm_\w+|fbclid|gclid|msclkid|ref)(=|$)"


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, between the first ``://`` and ``/``, ``?`` or ``#``."""
    return _ascii_lower(regexp_extract(url, _URL_PARTS_PATTERN, 1))


def extract_path(url: Column) -> Column:
    """Extract the path, up to ``?`` or ``#``. Without ``://``, both host and path are empty."""
    return regexp_extract(url, _URL_PARTS_PATTERN, 2)


def canonicalize_url(url: Column) -> Column:
    """Return the canonical form of a URL, or null if it has no host.

    Removes the scheme, user info, default port, ``www.``, fragment, tracking parameters, and
    repeated or trailing slashes, and sorts the remaining query parameters.
    """
    host = regexp_replace(extract_host(url), r"^(.*@)?(www\.)?|\.?(:80|:443)?\z", "")
    path = regexp_replace(regexp_replace(extract_path(url), "/+", "/"), r"/\z", "")
    parameters = F.filter(
        split(regexp_extract(url, _URL_PARTS_PATTERN, 3), "&"),
        lambda parameter: (parameter != "") & ~parameter.rlike(_TRACKING_PARAM_PATTERN),
    )
    query = array_join(sort_array(parameters), "&")
    normalized_url = concat(host, path, lit("?"), query)
    return when(host != "", regexp_replace(normalized_url, r"\?\z", ""))


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, blocklist: DataFrame, **bloom_options: int
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``listed`` for each page.

    A row of ``rules`` (``host``, ``path``, ``verdict``) matches its host and all subdomains by path
    prefix. The longest matching rule wins; ties go to the longer host, then to ``BLOCK``. If no
    rule matches, a page is blocked when its canonical URL equals that of a ``url`` in
    ``blocklist``, and allowed otherwise. ``bloom_options`` is passed to ``build_bloom_filter``.

    A null URL has an empty host and path, and is allowed. Rules and blocklist URLs without a host
    are ignored, as are rules with an unknown verdict; a null rule path is treated as empty. Null
    ids and duplicate pages are preserved, any input may be empty, and extra columns are ignored.
    """
    rules = rules.select(
        _ascii_lower(text_or_empty("host")).alias("host"),
        text_or_empty("path").alias("path"),
        "verdict",
    ).filter((col("host") != "") & col("verdict").isin(ALLOW, BLOCK))
    lookup_df = stored(_build_lookup_table(rules, blocklist))
    bloom_filter = build_bloom_filter(lookup_df, **bloom_options)

    url = text_or_empty("url")
    parsed_df = with_columns_evaluated_once(
        pages.select("page_id", "url"), host=extract_host(url), path=extract_path(url)
    )
    keyed_df = with_columns_evaluated_once(
        parsed_df, keys=_build_lookup_keys(_collect_rule_shapes(rules), url)
    )
    flagged_df = keyed_df.withColumn("flags", bloom_filter.might_contain(col("keys")))
    hits = F.filter("keys", lambda _, i: col("flags")[i]).alias("hits")
    probed_df = stored(flagged_df.select("page_id", "host", "path", hits))

    candidates_df = probed_df.filter(size("hits") > 0)
    matches_df = (
        candidates_df.select("hits")
        .distinct()
        .withColumn("key", explode("hits"))
        .join(lookup_df.hint("shuffle_hash"), "key")
        .groupBy("hits")
        .agg(
            F.max("ruling").alias("ruling"),
            bool_or(col("ruling").isNull()).alias("listed"),
        )
    )
    result_df = join_lookup(candidates_df, matches_df, ["hits"], "left").unionByName(
        probed_df.filter(size("hits") == 0), allowMissingColumns=True
    )
    is_blocklisted = coalesce("listed", lit(False))
    verdict = coalesce("ruling.verdict", when(is_blocklisted, BLOCK).otherwise(ALLOW))
    return result_df.select(
        "page_id",
        "host",
        "path",
        "ruling.rule",
        verdict.alias("verdict"),
        is_blocklisted.alias("listed"),
    )


def _ascii_lower(text: Column) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)


def _rule_key(host: Column, path: Column) -> Column:
    """Build a rule's join key. No host, path or canonical URL has ``#``, so keys can't collide."""
    return concat(host, lit("#"), path)


def _build_lookup_table(rules: DataFrame, blocklist: DataFrame) -> DataFrame:
    """Return one row per ``key``. Rule keys have a ``ruling``; the greatest takes precedence."""
    rule = concat("host", "path")
    ranked_rule = struct(
        length(rule).alias("length"),
        length("host").alias("host_length"),
        (col("verdict") == BLOCK).alias("blocks"),
        rule.alias("rule"),
        "verdict",
    )
    key = _rule_key(col("host"), col("path")).alias("key")
    blocklist_keys_df = (
        blocklist.select(canonicalize_url(text_or_empty("url")).alias("key"))
        .dropna()
        .distinct()
    )
    rule_keys_df = rules.groupBy(key).agg(F.max(ranked_rule).alias("ruling"))
    return rule_keys_df.unionByName(blocklist_keys_df, allowMissingColumns=True)


def _count_host_labels(host: Column | str) -> Column:
    return size(split(host, r"\."))


def _collect_rule_shapes(rules: DataFrame) -> list[dict]:
    """Collect distinct (host label count, path length) pairs. Rule lengths bound their number."""
    shapes_df = rules.select(
        _count_host_labels("host").alias("labels"), length("path").alias("chars")
    )
    return [shape.asDict() for shape in sorted(shapes_df.distinct().collect())]


def _build_lookup_keys(shapes: Sequence[dict], url: Column) -> Column:
    """Build a page's lookup keys: one rule key per applicable shape, plus the canonical URL."""
    host, path = col("host"), col("path")
    applicable_shapes = F.filter(
        constant(shapes, "array<struct<labels: int, chars: int>>"),
        lambda shape: (shape.labels <= _count_host_labels(host))
        & (shape.chars <= length(path)),
    )

    def build_key(shape: Column) -> Column:
        domain = call_function("substring_index", host, lit("."), -shape.labels)
        return _rule_key(domain, left(path, shape.chars))

    return array_compact(
        array_append(transform(applicable_shapes, build_key), canonicalize_url(url))
    )
