"""URL allowlist and blocklist filtering using only DataFrame functions.

Each page URL is expanded into the few canonical forms that a rule could match. A blocked Bloom filter of the rules
discards nearly all of these candidates map-side, and an exact join with the rules removes the false positives.

Rules depend only on a URL's *stem*: its host suffix and path prefix. Verdicts are computed per stem, so a hot site
is classified once, and pages are not shuffled as long as the matched stems can be broadcast.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    expr,
    inline,
    length,
    lit,
    regexp_extract,
    size,
    split,
    struct,
    substring,
    substring_index,
    translate,
)

from wickline.llm.bloom import (
    BloomFilter,
    block_hash,
    key_bit_mask,
    required_block_count,
)
from wickline.operators.joins import attach
from wickline.sources.scratch import checkpoint

ALLOW, BLOCK = "allow", "block"

_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_URL_JOIN_KEYS = ["host_end", "path_start"]


def create_rule_table(
    spark: SparkSession, rules: Sequence[tuple[str, str, str]]
) -> DataFrame:
    """Create a rule table for ``classify_urls`` from one or more (verdict, host, path) tuples."""
    rule_array = array(*(struct(*map(lit, rule)) for rule in rules))
    return (
        spark.range(1, numPartitions=1)
        .select(inline(rule_array))
        .toDF("verdict", "host", "path")
    )


def classify_urls(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Return page_id, url, host, path, the best matching ``rule`` and its ``verdict`` for each row of ``pages``.

    ``rules`` has verdict, host and path columns and may be any size. A rule matches its host and all subdomains when
    its path is a prefix of the page's path. The longest match wins, and ties go to block rules. Rules containing a
    null are ignored. Unmatched pages get a null rule and the ``default`` verdict.

    The host is the text between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z lowercased. The path
    runs from there to ``?`` or ``#``. Both are empty if the URL is null or has no ``://``. Duplicate rows and null
    ids are classified like any other row, and other columns are ignored.
    """
    canonical_rules = checkpoint(_canonicalize_rules(rules))
    num_rules, depths, path_lengths = canonical_rules.agg(
        count("*"), collect_set("depth"), collect_set("path_length")
    ).first()
    entries = canonical_rules.select(
        block_hash(col("rule")).alias("address"),
        key_bit_mask(col("rule")).alias("bits"),
    )
    bloom = BloomFilter.build(entries, required_block_count(num_rules))

    url = coalesce(col("url"), lit(""))
    parsed = pages.select(
        "page_id",
        "url",
        _lower_case(regexp_extract(url, _HOST_AND_PATH, 1)).alias("host"),
        regexp_extract(url, _HOST_AND_PATH, 2).alias("path"),
    ).select(
        "*",
        substring_index("host", ".", -max(depths, default=0)).alias("host_end"),
        substring("path", 1, max(path_lengths, default=0)).alias("path_start"),
    )
    candidates = bloom.probe(
        _candidate_join_keys(parsed, depths, path_lengths), "rule"
    ).filter("possible_hit")
    matches = attach(
        candidates,
        canonical_rules.select("rule", "verdict"),
        ["rule"],
        spread_by="stem",
    )
    best_matches = matches.groupBy("stem").agg(
        F.max(struct(length("rule"), "verdict", "rule")).alias("best")
    )
    classified = attach(
        parsed,
        best_matches.select("stem.*", "best.rule", "best.verdict"),
        _URL_JOIN_KEYS,
        "left",
        spread_by="page_id",
    )
    return classified.select(
        "page_id", "url", "host", "path", "rule", "verdict"
    ).fillna({"verdict": default})


def _lower_case(host: Column) -> Column:
    return translate(host, _UPPER_CASE, _UPPER_CASE.lower())


def _canonicalize_rules(rules: DataFrame) -> DataFrame:
    """Return one verdict per canonical URL, along with its host label count and path length."""
    valid_rules = rules.select("verdict", "host", "path").dropna()
    return valid_rules.groupBy(
        concat(_lower_case(col("host")), "path").alias("rule"),
        size(split("host", r"\.")).alias("depth"),
        length("path").alias("path_length"),
    ).agg(F.max("verdict").alias("verdict"))


def _candidate_join_keys(
    parsed: DataFrame, depths: Sequence[int], path_lengths: Sequence[int]
) -> DataFrame:
    """Expand each page's stem into a candidate key for every host depth and path length used by the rules."""

    def explode_sizes(sizes: Sequence[int]) -> Column:
        return explode(lit(sorted(sizes)).cast("array<int>"))

    by_domain = (
        parsed.withColumn("labels", size(split("host_end", r"\.")))
        .withColumn("depth", explode_sizes(depths))
        .filter("depth <= labels")
        .selectExpr(*_URL_JOIN_KEYS, "substring_index(host_end, '.', -depth) AS domain")
    )
    by_prefix = by_domain.withColumn("path_length", explode_sizes(path_lengths)).filter(
        "path_length <= length(path_start)"
    )
    return by_prefix.select(
        struct(*_URL_JOIN_KEYS).alias("stem"),
        expr("domain || left(path_start, path_length) AS rule"),
    )
