"""Tests for per-site boilerplate line removal. All pages are synthetic."""

from pyspark.sql import functions as F

from millrace.llm import queries
from millrace.llm.frames import read_table
from millrace.llm.line_dedup import drop_site_boilerplate
from millrace.llm.web import extract_visible_text
from tests.support import assert_matches_sql, get_data_folder, collect_sorted_rows


def run_boilerplate_removal(spark, pages: list[tuple], **options) -> list[tuple]:
    pages_df = spark.createDataFrame(
        [(n, *page) for n, page in enumerate(pages)], "id int, host string, text string"
    )
    return [
        row[1:]
        for row in collect_sorted_rows(
            drop_site_boilerplate(pages_df, **options), "id", "clean_text", "n_dropped"
        )
    ]


def test_sample_data_matches_sql(spark):
    folder = get_data_folder("sf0.1")
    result_df = queries.pages_without_boilerplate(spark, folder)
    assert_matches_sql(result_df, queries.pages_without_boilerplate, folder)
    assert not result_df.filter("n_dropped > 0").isEmpty()


def test_removes_menus_ads_and_footers_but_keeps_articles_for_largest_host(spark):
    folder = get_data_folder("sf0.1")
    result_df = queries.pages_without_boilerplate(spark, folder)
    largest_host = (
        result_df.groupBy("host").count().orderBy(F.desc("count")).first().host
    )
    pages_df = result_df.filter(F.col("host") == largest_host).join(
        read_table(spark, folder, "pages"), "page_id"
    )

    def compute_retention_rate(element_pattern: str) -> float:
        visible_text = extract_visible_text(
            F.regexp_extract("html", f"(?s){element_pattern}", 0)
        )
        texts = collect_sorted_rows(pages_df.select(visible_text, "clean_text"))
        is_retained = [
            line in clean_text.split("\n")
            for text, clean_text in texts
            for line in text.split("\n")
            if line
        ]
        return sum(is_retained) / len(is_retained)

    assert compute_retention_rate("<nav>.*?</nav>") < 0.1
    assert compute_retention_rate('<div class="ad">.*?</div>') < 0.15
    assert compute_retention_rate("<footer>.*?</footer>") < 0.15
    assert compute_retention_rate("<article>.*?</article>") > 0.9


def test_removes_rotating_templates_from_large_host_and_leaves_small_host_unchanged(
    spark,
):
    large_host_pages = [
        ("large", f"menu {n % 60}\nown {n}\nquote {n // 6}") for n in range(600)
    ]
    small_host_pages = [("small", f"own {n}\nquote {n // 2}") for n in range(4)]
    expected = [(text.partition("\n")[2], 1) for _, text in large_host_pages] + [
        (text, 0) for _, text in small_host_pages
    ]
    assert (
        run_boilerplate_removal(spark, large_host_pages + small_host_pages) == expected
    )


def test_line_frequency_threshold_applies_per_host(spark):
    expected_by_page = {
        ("a", "menu\nhalf\n\none\nmenu"): ("half\n\none", 2),
        ("a", "menu\nhalf\n\nown\nown\nown"): ("half\n\nown\nown\nown", 1),
        ("a", "menu\n"): ("", 1),
        ("a", None): ("", 0),
        ("b", "menu"): ("menu", 0),
        (None, "menu"): ("menu", 0),
        (None, "menu\nmore"): ("menu\nmore", 0),
    }
    assert run_boilerplate_removal(
        spark, list(expected_by_page), max_share=0.5, min_pages=2
    ) == list(expected_by_page.values())


def test_handles_skewed_host_and_long_pages_without_broadcasts(spark, no_broadcasts):
    template = "\n".join(f"line {n}" for n in range(30_000))
    pages = [("hot", f"menu\nown {n}") for n in range(600)] + [
        ("long", f"{template}\nown {n}") for n in range(3)
    ]
    assert run_boilerplate_removal(spark, pages) == [
        (f"own {n}", 1) for n in range(600)
    ] + [(f"own {n}", 30_000) for n in range(3)]


def test_visible_text_has_one_line_per_block_element(spark):
    html = '<title>T</title><script>a="</p>"</script><!-- c --><p> one <b>two</b><br>1 < 2 &amp;lt; &copy;</p><p>'
    assert collect_sorted_rows(
        spark.range(1).select(extract_visible_text(F.lit(html)))
    ) == [("T\none two\n1 < 2 &lt; ©",)]
