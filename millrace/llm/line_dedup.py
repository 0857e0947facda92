"""Remove boilerplate lines that repeat across a site's pages, such as menus, banners and footers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.llm.frames import carry, column, restore_columns, text_or_empty
from millrace.plans.joins import lookup_join
from millrace.storage import materialize


def drop_site_boilerplate(
    pages: DataFrame,
    *,
    host: str = "host",
    text: str = "text",
    max_share: float = 0.01,
    min_pages: int = 3
) -> DataFrame:
    """Add `clean_text`, `n_lines` and `n_dropped`, dropping lines found on over `max_share` of their host's pages.

    Text is split on `\\n`, and lines are matched exactly using 64-bit hashes. A line counts once per page and must
    appear on at least `min_pages` pages; otherwise every line of a small site would be dropped. Blank lines are
    always kept. Each row is treated as a page, so duplicate rows and empty texts count toward the host's total.
    Pages with a null or empty host belong to no site and are left unchanged. Null or empty text has no lines.

    Large sites rotate through dozens of menus and banners, each on only a few percent of pages, so `max_share`
    must be lower than that. Article lines that repeat just as often are dropped too.

    Pages are never reassembled from exploded lines. Instead, each page is joined with its site's boilerplate array,
    whose size is bounded by the site's average lines per page divided by `max_share`, regardless of page count.

    All input rows are preserved, and empty input gives empty output. Added columns overwrite any of the same name.
    """
    if not 0 < max_share <= 1:
        raise ValueError("max_share must be above 0 and at most 1")
    lines = F.when(text_or_empty(text) != "", F.split(column(text), "\n")).otherwise(
        F.array()
    )
    page_lines_df = carry(
        pages, site=F.nullif(column(host).cast("string"), F.lit("")), lines=lines
    )
    joined_df = lookup_join(
        page_lines_df,
        _find_boilerplate_hashes(page_lines_df, max_share, min_pages),
        ["site"],
    )
    filtered_lines = F.filter(
        "lines", lambda line: ~_sorted_contains(F.col("boilerplate"), F.xxhash64(line))
    )
    clean_lines = F.when(F.isnull("boilerplate"), F.col("lines")).otherwise(
        filtered_lines
    )
    return restore_columns(
        joined_df.withColumn("kept", clean_lines),
        pages,
        clean_text=F.array_join("kept", "\n"),
        n_lines=F.size("lines").cast("bigint"),
        n_dropped=(F.size("lines") - F.size("kept")).cast("bigint"),
    )


def _find_boilerplate_hashes(
    page_lines_df: DataFrame, max_share: float, min_pages: int
) -> DataFrame:
    """Return a sorted `boilerplate` array of line hashes for each `site` that has boilerplate."""
    hashes = F.transform(
        F.filter("lines", lambda line: line.rlike(r"\S")), lambda line: F.xxhash64(line)
    )
    # Append a null sentinel to every page, so that its count gives the site's total number of pages.
    distinct_hashes = F.array_append(
        F.array_distinct(hashes), F.lit(None).cast("bigint")
    )
    exploded_df = page_lines_df.filter(F.isnotnull("site")).select(
        "site", F.explode_outer(distinct_hashes).alias("line")
    )
    counts_df = materialize(
        exploded_df.groupBy("site", "line").count().filter(F.col("count") >= min_pages)
    )
    site_totals_df = counts_df.filter(F.isnull("line")).select(
        "site", F.col("count").alias("pages")
    )
    line_stats_df = lookup_join(
        counts_df.filter(F.isnotnull("line")), site_totals_df, ["site"], "inner"
    )
    frequent_df = line_stats_df.filter(F.col("count") / F.col("pages") > max_share)
    return frequent_df.groupBy("site").agg(
        F.sort_array(F.collect_list("line")).alias("boilerplate")
    )


def _sorted_contains(values: Column, target: Column) -> Column:
    """Check whether a sorted array contains `target`, using binary search to avoid a linear scan per line."""

    def advance(acc: Column, step: Column) -> Column:
        index = F.when(
            F.get(values, acc.place + step) <= acc.wanted, acc.place + step
        ).otherwise(acc.place)
        return F.struct(index.alias("place"), acc.wanted.alias("wanted"))

    steps = F.lit([2**power for power in reversed(range(31))])
    n_steps = F.floor(F.log2(F.size(values))).cast("int") + 1
    initial_state = F.struct(F.lit(0).alias("place"), target.alias("wanted"))
    return F.aggregate(
        F.slice(steps, -n_steps, n_steps),
        initial_state,
        advance,
        lambda acc: F.get(values, acc.place) == acc.wanted,
    )
