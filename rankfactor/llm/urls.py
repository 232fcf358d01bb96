"""Filter URLs against allowlists and blocklists of any size, using only DataFrame functions.

Each list entry is a join key, and each URL expands to a few candidate keys. A blocked Bloom filter
(Putze, Sanders and Singler, 2007) drops nearly all unlisted keys map-side. Only possible matches
reach the exact join, which removes the false positives.
"""

import math
from collections.abc import Iterable
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rankfactor.options import require_positive
from rankfactor.plans.lineage import materialize
from rankfactor.plans.skew import lookup_join

# A block is one cache line of eight words, and a key sets one bit in each word.
_BLOCK_WORDS = 8
# Caps the broadcast filter at 32 MiB. Longer lists just send more keys to the exact join.
_MAX_BLOCKS = 1 << 19

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"
# Query parameters that identify the traffic source rather than the page.
_TRACKING_PARAM_PATTERN = r"^(utm_[^=]*|gclid|fbclid|msclkid|ref)(=|$)"


def url_host(url: Column) -> Column:
    """Extract the host, from the first ``://`` to ``/``, ``?`` or ``#``, and lowercase A-Z."""
    return _ascii_lower(_extract_url_part(url, 1))


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host to ``?`` or ``#``."""
    return _extract_url_part(url, 2)


def canonical_url(url: Column) -> Column:
    """Normalize a URL to its canonical form.

    Strips the scheme, user info, ``www.``, default port, trailing slash, tracking parameters and
    fragment, and sorts the remaining query parameters.
    """
    host = F.regexp_replace(url_host(url), r"^(.*@)?(www\.)?|\.?(:80|:443)?$", "")
    params = F.filter(
        F.split(_extract_url_part(url, 3), "&"),
        lambda param: (param != "") & ~param.rlike(_TRACKING_PARAM_PATTERN),
    )
    query = F.nullif(F.array_join(F.sort_array(params), "&"), F.lit(""))
    return F.concat_ws("?", F.concat(host, F.rtrim(url_path(url), F.lit("/"))), query)


def build_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Build a DataFrame from a small set of ``(verdict, host, path)`` rules."""
    rows = F.array(*(F.struct(*map(F.lit, rule)) for rule in rules))
    typed_rows = rows.cast("ARRAY<STRUCT<verdict: STRING, host: STRING, path: STRING>>")
    return spark.range(1, numPartitions=1).select(F.inline(typed_rows))


def filter_urls(
    pages: DataFrame,
    rules: DataFrame,
    blocklist: DataFrame | None = None,
    bits_per_key: float = 16,
) -> DataFrame:
    """Return ``page_id, url, host, path, rule, verdict`` for every input row.

    A rule (``verdict, host, path``) matches its host and all subdomains if its path is a prefix of
    the URL's path. The longest match wins, and ties resolve to ``block``. If no rule matches,
    ``rule`` is null, and the URL is blocked if ``blocklist`` has a ``url`` with the same canonical
    form.

    A null URL or one without ``://`` has an empty host and path, and is allowed. List entries with
    nulls are skipped. Duplicate rows get the same verdict. Other columns are ignored.
    """
    require_positive(bits_per_key=bits_per_key)
    rules = rules.select(
        "verdict", _ascii_lower(F.col("host")).alias("host"), "path"
    ).dropna()
    entries = rules.selectExpr("host || path AS key", "host || path AS rule", "verdict")
    keys = _build_rule_keys(rules)
    if blocklist is not None:
        # Hosts and paths never contain '#', so these keys cannot collide with rule keys.
        page_key = F.concat(
            F.lit("#"), F.nullif(canonical_url(F.col("url")), F.lit(""))
        )
        entries = entries.union(blocklist.select(page_key, F.lit(None), F.lit("block")))
        keys = F.array_append(keys, page_key)

    url = F.col("url")
    urls = pages.select(
        "page_id", url, url_host(url).alias("host"), url_path(url).alias("path")
    )
    probes = urls.select("page_id", url, F.explode(keys).alias("key")).filter(
        "key IS NOT NULL"
    )
    # The entries are counted, hashed and joined. Materialize them to canonicalize only once.
    entries = materialize(
        entries.groupBy("key", "rule").agg(F.max("verdict").alias("verdict"))
    )
    matches = lookup_join(
        apply_bloom_filter(probes, entries, bits_per_key), {"key": entries}
    )
    best_match_expr = F.expr("max(struct(length(rule), verdict, rule)) AS best")
    verdicts = matches.groupBy(F.struct("page_id", "url").alias("page")).agg(
        best_match_expr
    )
    return urls.join(
        verdicts, F.struct("page_id", "url") == F.col("page"), "left"
    ).selectExpr(*urls.columns, "best.rule", "nvl(best.verdict, 'allow') AS verdict")


def apply_bloom_filter(
    probes: DataFrame, entries: DataFrame, bits_per_key: float
) -> DataFrame:
    """Keep the rows of ``probes`` whose ``key`` passes a Bloom filter built from ``entries``."""
    n_blocks = math.ceil(entries.count() * bits_per_key / (64 * _BLOCK_WORDS))
    block = F.pmod(F.xxhash64("key"), F.lit(min(max(n_blocks, 1), _MAX_BLOCKS)))
    hash_cols = {"block": block, "bits": F.xxhash64(F.lit("bits"), "key")}
    masks = {
        f"word{i}": F.expr(f"shiftleft(1L, int(shiftright(bits, {6 * i}) & 63))")
        for i in range(_BLOCK_WORDS)
    }
    blocks = (
        entries.withColumns(hash_cols)
        .groupBy("block")
        .agg(*(F.bit_or(mask).alias(word) for word, mask in masks.items()))
    )
    all_bits_set = reduce(
        and_, (mask.bitwiseAND(F.col(word)) != 0 for word, mask in masks.items())
    )
    joined = probes.withColumns(hash_cols).join(F.broadcast(blocks), "block")
    return joined.filter(all_bits_set).select(*probes.columns)


def _build_rule_keys(rules: DataFrame) -> Column:
    """Build a URL's join keys: a host suffix plus path prefix for each length pair in the rules."""
    lengths = (
        rules.selectExpr(r"size(split(host, '\\.'))", "length(path)")
        .distinct()
        .collect()
    )
    length_pairs = F.lit([list(pair) for pair in lengths]).cast("ARRAY<ARRAY<INT>>")
    keys = F.transform(
        length_pairs,
        lambda length_pair: F.concat(
            F.call_function(
                "substring_index", F.col("host"), F.lit("."), -length_pair[0]
            ),
            F.left("path", length_pair[1]),
        ),
    )
    return F.array_distinct(keys)


def _extract_url_part(url: Column, group: int) -> Column:
    return F.coalesce(F.regexp_extract(url, _URL_PARTS_PATTERN, group), F.lit(""))


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
