"""URL filtering against an arbitrarily large table of allow and block rules.

A rule (host, path, verdict) matches its host and all subdomains when the URL's path starts with the rule's. Instead of
testing every rule, each URL is expanded into the few `host suffix + path prefix` expressions that could match one.
An equi-join on a four-byte SHA-256 prefix filters out nearly all of them, and the full digest verifies the rest.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.llm.batches import text_or_empty
from riskframe.operators.joins import join_group_summary
from riskframe.sources.storage import materialize

ALLOW, BLOCK = "allow", "block"
RULE_SCHEMA = "host string, path string, verdict string"

# Longer rules raise an error. This bounds the lists of rule lengths collected to the driver.
MAX_RULE_LENGTH = 8192

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"


def url_host(url: Column | str) -> Column:
    """Extract the host, between the first `://` and `/`, `?` or `#`, with A-Z lower-cased. Empty without `://`."""
    return _lower_ascii(F.regexp_extract(text_or_empty(url), _HOST_AND_PATH, 1))


def url_path(url: Column | str) -> Column:
    """Extract the path, between the host and `?` or `#`. Empty without `://`."""
    return F.regexp_extract(text_or_empty(url), _HOST_AND_PATH, 2)


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    key: str = "page_id",
    url_col: str = "url",
    default: str = ALLOW,
    prefix_bytes: int = 4,
) -> DataFrame:
    """Add `host`, `path`, `rule` and `verdict` to every row, overwriting any columns of those names.

    The longest matching rule wins; ties go to the longer host, then to block over allow. If no rule matches, `rule`
    is null and the verdict is `default`. This includes null URLs and those without `://`, whose host and path are
    empty. URLs may have any length. `key` only distributes a hot URL's rows across tasks, so null keys and duplicate
    rows are evaluated normally. A rule without a host is ignored, and one without a path matches the entire host.
    """
    rules = _hash_rules(rules)
    url_key = F.struct(
        pages[key].alias("id"),
        url_host(url_col).alias("host"),
        url_path(url_col).alias("path"),
    )
    parsed_df = pages.select(F.struct("*").alias("row"), url_key.alias("place"))
    expressions = parsed_df.select(
        "place",
        F.explode(_url_lookup_expressions(F.col("place"), rules)).alias("expression"),
    )
    hashed_df = expressions.select(
        "place", _digest(F.col("expression")).alias("digest")
    )

    prefix = (
        F.conv(F.hex(F.substring("digest", 1, prefix_bytes)), 16, 10)
        .cast("long")
        .alias("prefix")
    )
    rule_prefixes = rules.select(prefix).distinct()
    candidates = join_group_summary(
        hashed_df.select("*", prefix), rule_prefixes, ["prefix"], "place", "left_semi"
    )
    matches = join_group_summary(
        candidates, rules.select("digest", "claim"), ["digest"], "place", "inner"
    )
    best_matches = matches.groupBy("place").agg(F.max("claim").alias("claim"))

    new_columns = {
        "host": F.col("place.host"),
        "path": F.col("place.path"),
        "rule": F.col("claim.rule"),
        "verdict": F.coalesce("claim.verdict", F.lit(default)),
    }
    passthrough_columns = (
        F.col("row")[name].alias(name)
        for name in pages.columns
        if name.lower() not in new_columns
    )
    joined_df = parsed_df.join(best_matches, "place", "left")
    return joined_df.select(
        *passthrough_columns,
        *(value.alias(name) for name, value in new_columns.items()),
    )


def _hash_rules(rules: DataFrame) -> DataFrame:
    """Validate the rules and return each one's host, path, digest and a `claim` struct that sorts by precedence."""
    host = F.col("host")
    path = F.col("path")
    verdict = F.col("verdict")
    rule = F.concat(host, path)
    cleaned_df = rules.select(
        _lower_ascii(host).alias("host"), text_or_empty(path).alias("path"), verdict
    ).filter(host != "")
    well_formed = (
        ~host.contains("/")
        & path.rlike(r"^(/|\z)")
        & (F.length(rule) <= MAX_RULE_LENGTH)
    )
    if invalid_rule := cleaned_df.filter(
        ~(well_formed & text_or_empty(verdict).isin(ALLOW, BLOCK))
    ).first():
        raise ValueError(
            f"A rule needs a bare host, a path from '/' and the verdict allow or block: {invalid_rule}"
        )
    precedence = F.struct(
        F.length(rule).alias("length"),
        F.length(host).alias("host_length"),
        verdict,
        rule.alias("rule"),
    )
    return materialize(
        cleaned_df.select(
            host, path, _digest(rule).alias("digest"), precedence.alias("claim")
        )
    )


def _url_lookup_expressions(url_key: Column, rules: DataFrame) -> Column:
    """Return all host suffix and path prefix combinations, limited to the host depths and path lengths in `rules`."""
    length = F.length("path")
    rule_stats = rules.agg(
        F.collect_set(F.size(F.split("host", r"\."))),
        F.collect_set(length),
        F.collect_set(F.when(~F.col("path").endswith("/"), length)),
    ).first()
    depths, lengths, non_directory_lengths = (
        F.expr(f"array({', '.join(map(str, s))})").cast("array<int>")
        for s in rule_stats
    )

    host, path = url_key["host"], url_key["path"]
    suffixes = F.transform(
        depths,
        lambda depth: F.call_function("substring_index", host, F.lit("."), -depth),
    )
    prefix_lengths = F.filter(
        lengths,
        lambda n: (n <= F.length(path))
        & (
            (F.substring(path, n, 1) == "/")
            | F.array_contains(non_directory_lengths, n)
        ),
    )
    expressions = F.transform(
        suffixes,
        lambda suffix: F.transform(
            prefix_lengths, lambda n: F.concat(suffix, F.left(path, n))
        ),
    )
    return F.array_distinct(F.flatten(expressions))


def _digest(expression: Column) -> Column:
    return F.unhex(F.sha2(expression, 256))


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
