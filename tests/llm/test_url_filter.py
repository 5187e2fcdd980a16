"""Tests for rule matching on edge-case URLs and template learning on synthetic hosts with known low-quality paths."""

from __future__ import annotations

import re
from collections import Counter

import pytest

from tallyhouse.llm.__main__ import main
from tallyhouse.llm.queries import URL_RULES
from tallyhouse.llm.url_filter import TemplateTreeConfig, classify_urls
from tests.building import row_multiset, get_executed_plan, make_df
from tests.llm.building import with_conflicting_columns

LABELLED_PAGES = {"page_id": "bigint", "url": "string", "good": "int"}


def test_longest_matching_rule_takes_precedence(spark):
    expected = {
        None: ("", "", None, "allow"),
        "example.org/es/": ("", "", None, "allow"),
        "HTTP://WWW.Example.ORG/es/x?a=/b#c": (
            "www.example.org",
            "/es/x",
            "example.org/es/",
            "block",
        ),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "http://example.org/en/10": (
            "example.org",
            "/en/10",
            "example.org/en/1",
            "block",
        ),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "http://example.org?next=http://a.com/de/": ("example.org", "", None, "allow"),
        "://É.com/de/\n": ("É.com", "/de/\n", "com/de/", "block"),
        "http://a.com:80/de/": ("a.com:80", "/de/", None, "allow"),
        "http://com/fr/"
        + "x/" * 50_000: ("com", "/fr/" + "x/" * 50_000, "com/fr/", "allow"),
    }
    pages_df = with_conflicting_columns(
        make_df(spark, LABELLED_PAGES, [(None, url) for url in expected] * 2),
        "host path shape verdict",
    )
    classified_df = classify_urls(pages_df, URL_RULES, TemplateTreeConfig(levels=3))
    assert row_multiset(classified_df, "host", "path", "rule", "verdict") == Counter(
        [*expected.values()] * 2
    )
    assert not re.search("Python|Arrow", get_executed_plan(classified_df))


def test_unlabelled_urls_inherit_template_verdict(spark):
    section_labels = {"news": 1, "sport": 1, "culture": 1, "tag": 0}
    rows = [
        (label, f"http://a.net/{language}/{section}/{i}", label if i % 2 else None)
        for language in ("en", "nl")
        for section, label in section_labels.items()
        for i in range(10)
    ]
    rows += [
        (0, f"http://spam.net/{word}-{n}", 0 if n else None)
        for word in ("win", "free", "tag")
        for n in range(6)
    ]
    rows += [(1, "http://b.net/en/tag/1", None), (1, "http://a.net/fi/weather/1", None)]
    classified_df = classify_urls(make_df(spark, LABELLED_PAGES, rows))
    assert set(row_multiset(classified_df, "page_id", "verdict")) == {
        (1, "allow"),
        (0, "block"),
    }
    assert set(row_multiset(classified_df.filter("host = 'a.net'"), "template")) == {
        ("/*/*/*",),
        ("/*/tag/*",),
    }


def test_blocks_low_quality_paths_at_any_depth(spark):
    rows = [
        (
            label,
            f"http://{prefix}/{section}/story-{slug}",
            None if slug == "z" else label,
        )
        for prefix in ("a.net/a/b/c/d/e", "b.net/a/b/c/d/e/f/g")
        for section, label in {"news": 1, "sport": 1, "spam": 0}.items()
        for slug in "stuvwxyz"
    ]
    rows += [(1, "http://c.net/", 1), *[(1, "http://c.net/" + "x/" * 5000, 1)] * 6]
    classified_df = classify_urls(make_df(spark, LABELLED_PAGES, rows))
    assert row_multiset(classified_df, "page_id", "verdict") == Counter(
        (label, "allow" if label else "block") for label, *_ in rows
    )


def test_purity_is_smoothed_towards_corpus_mean(spark):
    rows = [(1, "http://small/a/b", 0), *[(2, "http://large/", 1)] * 9]
    (small_host_row,) = (
        classify_urls(make_df(spark, LABELLED_PAGES, rows))
        .filter("page_id = 1")
        .collect()
    )
    assert (small_host_row.purity, small_host_row.verdict) == (
        pytest.approx((0 + 5 * 0.9) / (1 + 5)),
        "allow",
    )


def test_empty_input_returns_no_rows(spark):
    assert classify_urls(make_df(spark, LABELLED_PAGES, []), URL_RULES).isEmpty()


def test_cli_classifies_every_page_in_crawl(spark, small_extract, tmp_path):
    main(["url_verdicts", small_extract, str(tmp_path / "verdicts")])
    verdicts_df = spark.read.parquet(str(tmp_path / "verdicts"))
    assert row_multiset(verdicts_df, "page_id") == row_multiset(
        spark.read.parquet(f"{small_extract}/pages.parquet"), "page_id"
    )
    assert set(row_multiset(verdicts_df.dropna(), "rule", "verdict")) == {
        (rule.prefix, rule.verdict) for rule in URL_RULES
    }
