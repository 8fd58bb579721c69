"""URL filtering with native Spark expressions: explicit allow/block rules first, with boosted trees as the fallback."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_max,
    array_remove,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_if,
    explode,
    greatest,
    length,
    lit,
    log2,
    regexp_count,
    regexp_extract,
    replace,
    size,
    split,
    struct,
    substring_index,
    transform,
    when,
)

from evenkeel.frames import unique_column_name
from evenkeel.joins import lookup_join
from evenkeel.llm.boosting import BoostedTrees, BoostingConfig, train_boosted_trees
from evenkeel.llm.expressions import ascii_lower, bind, null_to_empty, index_range
from evenkeel.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"

_HOST_PATH_QUERY = r"://([^/?#]*)([^?#]*)\??([^#]*)"
# Pseudo-count used to smooth each suffix's block rate towards the overall rate.
_SUFFIX_SMOOTHING = 20


@dataclass(frozen=True)
class UrlModel:
    """URL classifier. `suffixes` holds the labelled and blocked URL counts per top-level domain."""

    trees: BoostedTrees
    suffixes: DataFrame
    block_rate: float


def extract_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host, from the first `://` up to `/`, `?` or `#`. Empty if there is no host."""
    return ascii_lower(regexp_extract(null_to_empty(url), _HOST_PATH_QUERY, 1))


def extract_path(url: Column | str) -> Column:
    """Extract the path, from the end of the host up to `?` or `#`."""
    return regexp_extract(null_to_empty(url), _HOST_PATH_QUERY, 2)


def train_url_model(
    labelled_urls: DataFrame, config: BoostingConfig = BoostingConfig()
) -> UrlModel:
    """Train a classifier on `url` and the boolean `blocked` label. Rows with a null label are ignored.

    Suffix statistics cover all labelled rows. The trees train on a sample of at most `config.max_rows` distinct URLs.
    """
    examples = labelled_urls.select("url", "blocked").filter("blocked IS NOT NULL")
    counts = [count("*").alias("urls"), count_if("blocked").alias("blocked")]
    suffix_stats = materialize(
        examples.groupBy(_host_suffix().alias("suffix")).agg(
            struct(*counts).alias("seen")
        )
    )
    block_rate = (
        suffix_stats.agg(F.sum("seen.blocked") / F.sum("seen.urls")).first()[0] or 0.0
    )
    features, feature_cols = _with_features(examples, suffix_stats, block_rate)
    return UrlModel(
        train_boosted_trees(features, feature_cols, "blocked", config),
        suffix_stats,
        block_rate,
    )


def filter_urls(
    pages: DataFrame, rules: DataFrame, model: UrlModel, max_score: float = 0.5
) -> DataFrame:
    """Classify each `url`, adding its `host`, `path`, matching `rule`, model `block_score` and `verdict`.

    A row of `rules(host, path, verdict)` matches its host and all subdomains when its path is a prefix of the URL's.
    The longest match takes precedence, with ties resolved to `block`; rules containing a null are ignored. If no rule
    matches, a score above `max_score` blocks the URL. A URL that is null or lacks `://` has an empty host and path.
    """
    parsed = pages.withColumns(
        {"host": extract_host("url"), "path": extract_path("url")}
    )
    rules_col = unique_column_name(pages, "host_rules")
    host_rules = materialize(
        _rules_by_host(parsed.select("host").distinct(), rules).toDF("host", rules_col)
    )
    features, feature_cols = _with_features(
        lookup_join(parsed, host_rules, ["host"], "left"),
        model.suffixes,
        model.block_rate,
    )
    best_match = array_max(
        F.filter(rules_col, lambda rule: col("path").startswith(rule.path))
    )
    model_verdict = when(col("block_score") > max_score, BLOCK).otherwise(ALLOW)
    scored = features.withColumn("block_score", model.trees.probability(feature_cols))
    classified = scored.withColumns(
        {
            "rule": best_match.rule,
            "verdict": coalesce(best_match.verdict, model_verdict),
        }
    )
    return classified.drop(rules_col, *feature_cols)


def _rules_by_host(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """Collect the rules for each distinct host and its parent domains, so a hot key is looked up only once."""
    valid_rules = rules.select(
        ascii_lower(col("host")).alias("domain"), "path", "verdict"
    ).dropna()
    max_depth = valid_rules.agg(F.max(size(split("domain", r"\.")))).first()[0] or 0
    domains = transform(
        index_range(lit(max_depth)), lambda index: _last_labels(col("host"), index + 1)
    )
    host_domains = hosts.withColumn("domain", explode(array_distinct(domains)))
    rule_name = concat("domain", "path")
    rule = struct(
        length(rule_name).alias("length"), "verdict", rule_name.alias("rule"), "path"
    )
    return (
        lookup_join(host_domains, valid_rules, ["domain"])
        .groupBy("host")
        .agg(collect_set(rule))
    )


def _last_labels(host: Column, num_labels: Column) -> Column:
    return call_function("substring_index", host, lit("."), -num_labels)


def _host_suffix() -> Column:
    return substring_index(extract_host("url"), ".", -1)


def _with_features(
    df: DataFrame, suffix_stats: DataFrame, block_rate: float
) -> tuple[DataFrame, list[str]]:
    """Add lexical and suffix features for `url`. Return the DataFrame and the feature column names."""
    key_col = unique_column_name(df, "suffix")
    stats_col = unique_column_name(df, "seen")
    joined = lookup_join(
        df.withColumn(key_col, _host_suffix()),
        suffix_stats.toDF(key_col, stats_col),
        [key_col],
        "left",
    )
    url_count, blocked_count = (
        coalesce(col(stats_col)[name], lit(0)) for name in ("urls", "blocked")
    )
    url = null_to_empty("url")
    host = extract_host("url")
    path = extract_path("url")

    def count_matches(text: Column, pattern: str) -> Column:
        return regexp_count(text, lit(pattern))

    features = {
        "url_length": length(url),
        "host_length": length(host),
        "host_depth": count_matches(host, "[^.]+"),
        "host_hyphens": count_matches(host, "-"),
        "path_depth": count_matches(path, "[^/]+"),
        "digit_ratio": count_matches(url, "[0-9]") / greatest(length(url), lit(1)),
        "url_entropy": _entropy(url),
        "host_entropy": _entropy(host),
        "parameters": count_matches(regexp_extract(url, _HOST_PATH_QUERY, 3), "[^&;]+"),
        "suffix_urls": url_count,
        "suffix_block_rate": (blocked_count + _SUFFIX_SMOOTHING * block_rate)
        / (url_count + _SUFFIX_SMOOTHING),
    }
    feature_cols = {
        unique_column_name(df, name): value.cast("double")
        for name, value in features.items()
    }
    return joined.withColumns(feature_cols).drop(key_col, stats_col), list(feature_cols)


def _entropy(text: Column) -> Column:
    """Compute the Shannon entropy of `text` in bits per character."""

    def compute_entropy(bound_text: Column) -> Column:
        def add_entropy_term(acc: Column, char: Column) -> Column:
            frequency = 1 - length(replace(bound_text, char)) / length(bound_text)
            return acc - frequency * log2(frequency)

        return aggregate(
            array_remove(array_distinct(split(bound_text, "")), ""),
            lit(0.0),
            add_entropy_term,
        )

    return bind(text, compute_entropy)
