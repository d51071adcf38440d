"""URL filtering against allowlists and blocklists of any size, using hashed lookup expressions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    left,
    lit,
    regexp_extract,
    sha2,
    size,
    split,
    struct,
    substring,
    unhex,
)

from parcelval.llm.columns import ascii_lower
from parcelval.llm.frames import stored
from parcelval.operators.joins import lookup_join

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow", prefix_bytes: int = 4
) -> DataFrame:
    """Add ``host``, ``path``, the best matching ``rule`` and its ``verdict`` to rows with a ``url``.

    ``rules`` has ``host``, ``path`` and ``verdict`` (allow or block). A rule matches its host and
    all subdomains when its path is a prefix of the URL's path. The longest match takes precedence;
    ties prefer block, then the lexicographically greater rule. Unmatched URLs get ``default``.

    Each URL is exploded into combinations of host suffix and path prefix, at the depths and
    lengths that occur in the rules. These are prefiltered against a small table of the first
    ``prefix_bytes`` of each rule's SHA-256 digest, and the few hits are verified on the full digest.

    The host runs from the first ``://`` to ``/``, ``?`` or ``#`` and is ASCII-lowercased. The path
    runs from there to ``?`` or ``#``. Both are empty if the URL is null or has no ``://``. All rows
    are preserved, including duplicates, as are their columns, except that the four output columns
    are overwritten. A rule with a null path matches every path. Rules without a host or a valid
    verdict are ignored.
    """
    rules = stored(_hash_rules(rules))
    prefixes = stored(rules.select(_digest_prefix(prefix_bytes)).distinct())
    depths, lengths = rules.agg(
        collect_set("depth"), collect_set("path_length")
    ).first()

    urls = pages.select("url").distinct().withColumns(_extract_host_and_path())
    hashed = _explode_url_expressions(urls, depths, lengths).select(
        "url", _digest(col("expression"))
    )
    candidates = lookup_join(
        hashed.select("*", _digest_prefix(prefix_bytes)), prefixes, "prefix", "semi"
    )
    matches = lookup_join(
        candidates, rules.select("digest", "rule", "verdict"), "digest", "inner"
    )
    best_match = F.max(struct(F.length("rule"), "verdict", "rule"))
    verdicts = matches.groupBy("url").agg(
        best_match["rule"].alias("rule"), best_match["verdict"].alias("verdict")
    )
    parsed = pages.drop("rule", "verdict").withColumns(_extract_host_and_path())
    joined = lookup_join(parsed, stored(verdicts), "url")
    return joined.withColumn("verdict", coalesce("verdict", lit(default)))


def _extract_host_and_path() -> dict[str, Column]:
    url = coalesce("url", lit(""))
    host, path = (regexp_extract(url, _HOST_AND_PATH, group) for group in (1, 2))
    return {"host": ascii_lower(host), "path": path}


def _digest(expression: Column) -> Column:
    return unhex(sha2(expression, 256)).alias("digest")


def _digest_prefix(length: int) -> Column:
    return substring("digest", 1, length).alias("prefix")


def _hash_rules(rules: DataFrame) -> DataFrame:
    """Deduplicate and hash the valid rules. Conflicting verdicts resolve to block."""
    host = ascii_lower(col("host"))
    path = coalesce("path", lit(""))
    is_valid = host.rlike(r"\A[^/]+\z") & ((path == "") | path.startswith("/"))
    return (
        rules.where(is_valid & col("verdict").isin("allow", "block"))
        .groupBy(
            concat(host, path).alias("rule"),
            size(split(host, r"\.")).alias("depth"),
            F.length(path).alias("path_length"),
        )
        .agg(F.max("verdict").alias("verdict"))
        .select("*", _digest(col("rule")))
    )


def _explode_url_expressions(
    urls: DataFrame, depths: list[int], lengths: list[int]
) -> DataFrame:
    def explode_up_to(values: list[int], max_value: Column) -> Column:
        return explode(
            F.filter(lit(values).cast("array<int>"), lambda value: value <= max_value)
        )

    labels = split("host", r"\.")
    suffix = array_join(F.slice(labels, -col("depth"), col("depth")), ".")
    prefix = left("path", "path_length")
    return (
        urls.withColumn("depth", explode_up_to(depths, size(labels)))
        .withColumn("path_length", explode_up_to(lengths, F.length("path")))
        .select("url", concat(suffix, prefix).alias("expression"))
    )
