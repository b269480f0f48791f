import random

import pytest

from stayflow.llm import queries
from stayflow.llm.url_templates import filter_urls, judge_templates
from tests.comparison import assert_same_rows, rows_of
from tests.llm.corpora import read_table_rows, with_conflicting_columns

# All URLs in this file are synthetic.


def make_labelled_urls_df(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "url string, is_bad boolean")
    )


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    deep_path = "/x" * 3000
    cases = [
        (
            "https://WWW.Example.com/en/a?q=/b#c",
            "www.example.com",
            "/en/a",
            "www.example.com/en/",
            "allow",
        ),
        (
            "http://m.example.com/en/",
            "m.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
        *[("ftp://net/es/1", "net", "/es/1", "net/es/", "block")] * 2,
        ("http://example.net/es", "example.net", "/es", None, "allow"),
        (
            "http://example.com?to=http://example.net/fr/",
            "example.com",
            "",
            None,
            "allow",
        ),
        ("http://É.example.net:80/fr/\n", "É.example.net:80", "/fr/\n", None, "allow"),
        (f"http://example.org{deep_path}", "example.org", deep_path, None, "allow"),
        *[(url, "", "", None, "allow") for url in (None, "", "example.com/en/")],
    ]
    verdicts_df = filter_urls(
        make_labelled_urls_df(spark, [(case[0], None) for case in cases]),
        queries.URL_RULES,
    )
    assert_same_rows(
        rows_of(verdicts_df.select("url", "host", "path", "rule", "verdict")), cases
    )
    assert verdicts_df.first().shape == "extra"
    assert filter_urls(make_labelled_urls_df(spark, [])).isEmpty()


def test_learns_templates_per_host_and_classifies_unlabelled_pages(
    spark, nothing_fits_broadcast
):
    rng = random.Random(0)

    def make_pages(pattern: str, count: int, bad_fraction: float) -> list[tuple]:
        slugs = ("".join(rng.choices("ghijklmnop", k=9)) for _ in range(count))
        numbers = (rng.getrandbits(128) for _ in range(count))
        urls = [
            pattern.format(slug=slug, n=number % 9999, id=f"{number:032x}")
            for slug, number in zip(slugs, numbers)
        ]
        return [
            (url, None if index % 2 else index < bad_fraction * count)
            for index, url in enumerate(urls)
        ]

    cases = {
        ("shop.example", "/tag/*/page-<n>", True): make_pages(
            "http://shop.example/tag/{slug}/page-{n}", 200, 0.95
        ),
        ("shop.example", "/blog/*", False): make_pages(
            "http://shop.example/blog/{slug}", 200, 0
        ),
        ("shop.example", "/cart/<id>", True): make_pages(
            "http://shop.example/cart/{id}", 40, 1
        ),
        ("wiki.example", "/tag/*/page-<n>", False): make_pages(
            "http://wiki.example/tag/{slug}/page-{n}", 40, 0
        ),
        # Five labels are too few to reject one path prefix, but the three similar prefixes pool their labels.
        ("farm.example", "/*/<n>", True): [
            page
            for prefix in ("en", "fr", "de")
            for page in make_pages(f"http://farm.example/{prefix}/{{n}}", 10, 1)
        ],
        ("tiny.example", "/en/<n>", False): make_pages(
            "http://tiny.example/en/{n}", 10, 1
        ),
    }
    results = judge_templates(
        make_labelled_urls_df(
            spark, [page for pages in cases.values() for page in pages]
        )
    ).collect()
    outcomes = {
        row.url: (row.host, row.template, row.template_rejected) for row in results
    }
    for expected, pages in cases.items():
        assert {outcomes[url] for url, is_bad in pages if is_bad is None} == {expected}
    assert next(
        row.bad_purity for row in results if row.host == "farm.example"
    ) == pytest.approx((15 + 1) / (15 + 4))


def test_url_verdicts_cover_all_pages_and_propagate_labels_to_templates(
    spark, medium_dir
):
    verdicts = queries.url_verdicts(spark, medium_dir).collect()
    assert sorted((row.page_id,) for row in verdicts) == sorted(
        read_table_rows(medium_dir, "pages", "page_id")
    )
    assert {row.verdict for row in verdicts} == {"allow", "block"}
    assert len({row.bad_purity for row in verdicts}) > 3
