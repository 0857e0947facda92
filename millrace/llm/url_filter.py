"""URL allowlist and blocklist rules, with blocks propagated to a page's aliases. Runs entirely in the JVM."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm.frames import (
    carry,
    column,
    lower_ascii,
    restore_columns,
    text_or_empty,
)
from millrace.llm.web import (
    normalize_url,
    extract_canonical_link,
    extract_host,
    extract_path,
    extract_refresh_link,
    resolve_url,
    strip_hidden_html,
)
from millrace.operators.components import connected_components
from millrace.plans.joins import lookup_join
from millrace.storage import materialize, materialize_with_metrics

ALLOW, BLOCK = "allow", "block"


def create_rules_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Build the rules DataFrame for `apply_url_rules` from a short list of `(verdict, host, path)` tuples."""
    rules_array = F.array(*(F.struct(*map(F.lit, rule)) for rule in rules))
    return spark.range(1).select(
        F.inline(
            rules_array.cast(
                "array<struct<verdict: string, host: string, path: string>>"
            )
        )
    )


def extract_declared_aliases(
    pages: DataFrame, *, url: str = "url", html: str = "html"
) -> DataFrame:
    """Return the `source` and `target` URLs of each page's canonical link and meta refresh redirect."""
    markup_df = pages.select(
        column(url).alias("source"), strip_hidden_html(column(html)).alias("markup")
    )
    declared_links = F.array(
        extract_canonical_link(F.col("markup")), extract_refresh_link(F.col("markup"))
    )
    links_df = markup_df.select(
        "source", F.explode(declared_links).alias("link")
    ).filter(F.col("link") != "")
    return links_df.select(
        "source", resolve_url(F.col("link"), F.col("source")).alias("target")
    )


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    aliases: DataFrame,
    *,
    url: str = "url",
    allow_covers_aliases: bool = False
) -> DataFrame:
    """Add `host`, `path`, `rule`, `verdict` and `blocked_through` for each page's URL.

    `rules` has columns `verdict` (`allow` or `block`), `host` and `path`, and may be any size. A rule matches
    URLs on its host or any subdomain whose path starts with the rule's path. The longest match wins, and ties go
    to allow. A null rule path is treated as empty; rules with no host or an unknown verdict are ignored.

    `aliases` has a `source` and a `target` URL for every redirect or canonical link. URLs connected transitively
    in either direction are treated as one page, whether or not they appear in `pages`. A URL with no matching
    rule is blocked if a rule blocks any of its aliases, and `blocked_through` holds the smallest such alias.
    Otherwise it is allowed, as are null and malformed URLs. An explicit allow overrides an inherited block for
    the URL it matches and, with `allow_covers_aliases`, for that URL's aliases too.

    All input rows are preserved, so empty input gives empty output. Added columns overwrite any of the same name.
    """
    edges = aliases.select(
        normalize_url(F.col("source")).alias("a"),
        normalize_url(F.col("target")).alias("b"),
    )
    node_url = F.concat(F.lit("://"), "node")
    nodes_df = connected_components(edges).withColumns(
        {"host": extract_host(node_url), "path": extract_path(node_url)}
    )
    nodes_df = materialize(nodes_df)

    parsed_df = carry(
        pages,
        node=normalize_url(column(url)),
        host=extract_host(column(url)),
        path=extract_path(column(url)),
    )
    rule_matches = materialize_with_metrics(
        _match_longest_rules(
            parsed_df.select("host", "path").union(nodes_df.select("host", "path")),
            rules,
        )
    )

    components = lookup_join(nodes_df, rule_matches, ["host", "path"], "inner").groupBy(
        "label"
    )
    min_blocked_url = F.min(F.when(~F.col("allows"), F.col("node")))
    components = components.agg(
        min_blocked_url.alias("cause"), F.max("allows").alias("allows")
    )
    blocked_components = components.filter(
        F.isnotnull("cause") & ~(F.col("allows") & F.lit(allow_covers_aliases))
    )
    inherited_blocks = lookup_join(
        nodes_df, blocked_components.select("label", "cause"), ["label"], "inner"
    ).select("node", "cause")

    blocking_alias = F.when(F.isnull("rule"), F.col("cause"))
    return restore_columns(
        lookup_join(
            lookup_join(parsed_df, rule_matches, ["host", "path"]),
            inherited_blocks,
            ["node"],
        ),
        pages,
        host=F.col("host"),
        path=F.col("path"),
        rule=F.col("rule"),
        verdict=F.when(F.coalesce("allows", F.isnull(blocking_alias)), ALLOW).otherwise(
            BLOCK
        ),
        blocked_through=blocking_alias,
    )


def _match_longest_rules(urls_df: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the longest matching `rule` and its `allows` flag for each distinct `host` and `path` with a match.

    Each URL is checked only against host suffixes that have rules, and only at those rules' path lengths, so the
    cost does not grow with the number of rules per host.
    """
    rules = rules.filter(F.col("verdict").isin(ALLOW, BLOCK) & (F.col("host") != ""))
    rules = rules.groupBy(
        lower_ascii(F.col("host")).alias("domain"),
        text_or_empty("path").alias("prefix"),
    )
    rules = materialize_with_metrics(
        rules.agg(F.max(F.col("verdict") == ALLOW).alias("allows")),
        labels=F.max(F.size(F.split("domain", r"\."))),
    )
    prefix_lengths_df = rules.rows.groupBy("domain").agg(
        F.collect_set(F.length("prefix")).alias("lengths")
    )

    suffixes = [
        F.substring_index("host", ".", -num_labels)
        for num_labels in range(1, (rules.totals["labels"] or 1) + 1)
    ]
    candidates_df = urls_df.withColumn(
        "domain", F.explode(F.array_distinct(F.array(*suffixes)))
    )
    prefixes = F.transform("lengths", lambda length: F.left("path", length))
    candidates_df = (
        lookup_join(candidates_df, prefix_lengths_df, ["domain"], "inner")
        .withColumn("prefix", F.explode(prefixes))
        .drop("lengths")
    )

    rule = F.concat("domain", "prefix")
    best_match = F.max(F.struct(F.length(rule), "allows", rule.alias("rule"))).alias(
        "best"
    )
    matched_df = lookup_join(candidates_df, rules, ["domain", "prefix"], "inner")
    return (
        matched_df.groupBy("host", "path")
        .agg(best_match)
        .select("host", "path", "best.rule", "best.allows")
    )
