"""Allowing and blocking URLs by rules on their host and path, in built-in expressions only.

A URL is expanded into every host suffix and path prefix that a rule could name. These expressions
meet the rules in an equi-join on four bytes of their SHA-256 digests, and the full digest confirms
each hit. No step compares a URL with all rules, so the list may hold millions of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldatlas.llm.documents import join_columns

ALLOW, BLOCK = "allow", "block"

# Longer rules are refused. This bounds the rule shapes that are sent to every task.
MAX_RULE_LENGTH = 2048

_HOST_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW, prefix_bytes: int = 4
) -> DataFrame:
    """Add the `host` and `path` of each page's `url`, the `rule` that fits, and the `verdict`.

    `rules` has a `host`, a `path` and a `verdict`. A rule fits its host and all subdomains, if the
    URL's path starts with its own. The longest rule wins, counting host and path; of two equally
    long ones the longer host, and of two equal ones `block`. Without one, `default` holds.

    The host is whatever stands between the first `://` and the next `/`, `?` or `#`, with A-Z in
    lower case. A null URL, or one without `://`, has an empty host and path and fits no rule. A
    rule without a host or verdict is ignored, and a null path counts as empty. Every row of
    `pages` comes back once, repeated ones too; columns with the four names are replaced.
    """
    rules = _normalize_rules(rules)
    label_counts, path_lengths = _collect_rule_lengths(rules)
    host = _ascii_lower(
        F.coalesce(F.regexp_extract("url", _HOST_PATH_PATTERN, 1), F.lit(""))
    )
    path = F.coalesce(F.regexp_extract("url", _HOST_PATH_PATTERN, 2), F.lit(""))
    parsed = pages.withColumns({"host": host, "path": path})

    # URLs that agree as far as any rule looks are judged once.
    site = {
        "site_host": F.substring_index("host", ".", -max(label_counts, default=1)),
        "site_path": F.substring("path", 1, max(path_lengths, default=0)),
    }
    sites = parsed.select(
        *(column.alias(name) for name, column in site.items())
    ).distinct()
    asked = _hash_url_expressions(
        _expand_url_expressions(sites, label_counts, path_lengths), prefix_bytes
    )
    listed = _hash_url_expressions(rules, prefix_bytes).withColumnRenamed(
        "digest", "rule_digest"
    )
    hits = asked.drop("host", "path").join(listed, "hash_prefix")

    rule = F.concat("host", "path")
    precedence = F.struct(
        F.length(rule),
        F.length("host"),
        F.col("verdict") == BLOCK,
        "verdict",
        rule.alias("rule"),
    )
    confirmed = F.when(F.col("digest") == F.col("rule_digest"), precedence)
    winners = hits.groupBy(*site).agg(F.max(confirmed).alias("winner"))
    judged = join_columns(
        parsed, winners.select(*site, "winner.rule", "winner.verdict"), site
    )
    return judged.withColumn("verdict", F.coalesce("verdict", F.lit(default)))


def _ascii_lower(text: Column | str) -> Column:
    return F.translate(text, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())


def _normalize_rules(rules: DataFrame) -> DataFrame:
    return rules.filter((F.col("host") != "") & F.col("verdict").isNotNull()).select(
        _ascii_lower("host").alias("host"),
        F.coalesce("path", F.lit("")).alias("path"),
        "verdict",
    )


def _split_host_labels(host: str) -> Column:
    return F.split(host, r"\.")


def _collect_rule_lengths(rules: DataFrame) -> tuple[list[int], list[int]]:
    """The numbers of host labels and the path lengths that occur in `rules`."""
    fits = F.length(F.concat("host", "path")) <= MAX_RULE_LENGTH
    label_counts, path_lengths, n_too_long = rules.agg(
        F.collect_set(F.when(fits, F.size(_split_host_labels("host")))),
        F.collect_set(F.when(fits, F.length("path"))),
        F.count_if(~fits),
    ).first()
    if n_too_long:
        raise ValueError(
            f"{n_too_long} rules are longer than {MAX_RULE_LENGTH} characters"
        )
    return label_counts, path_lengths


def _expand_url_expressions(
    sites: DataFrame, label_counts: list[int], path_lengths: list[int]
) -> DataFrame:
    """Each site with every `host` suffix and `path` prefix that has the shape of some rule."""
    labels = _split_host_labels("site_host")
    path = F.col("site_path")

    def up_to(numbers: list[int], most: Column) -> Column:
        return F.filter(F.lit(sorted(numbers)).cast("array<int>"), lambda n: n <= most)

    suffixes = F.transform(
        up_to(label_counts, F.size(labels)),
        lambda n: F.array_join(F.slice(labels, -n, n), "."),
    )
    prefixes = F.transform(
        up_to(path_lengths, F.length(path)), lambda n: F.left(path, n)
    )
    return sites.withColumn("host", F.explode(suffixes)).withColumn(
        "path", F.explode(prefixes)
    )


def _hash_url_expressions(expressions: DataFrame, prefix_bytes: int) -> DataFrame:
    """No URL has a `#` in its host or path, so one keeps the two apart."""
    digest = F.unhex(F.sha2(F.concat_ws("#", "host", "path"), 256))
    return expressions.withColumn("digest", digest).withColumn(
        "hash_prefix", F.substring("digest", 1, prefix_bytes)
    )
