"""Tests for URL rule matching and model predictions on unseen URLs. All URLs are synthetic."""

import pytest

from heartwood.errors import MissingArtifactError
from heartwood.llm.jobs import URL_RULES, url_verdicts
from heartwood.llm.url_filter import ALLOW, BLOCK, UrlModel, UrlRule, classify_urls
from heartwood.operators.tables import literal_table
from tests.helpers import get_physical_plan
from tests.llm.corpus import with_conflicting_columns


def make_url_df(spark, urls):
    return literal_table(spark, zip(urls), "url string")


def labelled_urls(spark):
    keywords = [
        "news library garden travel school museum music weather recipes forum",
        "casino poker viagra pills",
    ]
    templates = (
        "https://{}.com/",
        "http://www.{}.org/en/7",
        "http://m.{}-daily.net/about",
        "https://example.org/{}/3",
    )
    rows = [
        (template.format(keyword), label)
        for label in (0, 1)
        for keyword in keywords[label].split()
        for template in templates
    ]
    return literal_table(spark, rows, "url string, blocked int")


def test_longest_matching_rule_takes_precedence(spark):
    expected = {
        "https://WWW.Example.com/en/A?x=/y#z": (
            "www.example.com",
            "/en/A",
            "www.example.com/en/",
            ALLOW,
        ),
        "http://awww.example.com/en/": (
            "awww.example.com",
            "/en/",
            "example.com/en/",
            BLOCK,
        ),
        "http://myexample.com/en/": ("myexample.com", "/en/", "com/", ALLOW),
        "http://example.com/EN/\n": ("example.com", "/EN/\n", "com/", ALLOW),
        "x://a.net/es/b://c": ("a.net", "/es/b://c", "net/es/", BLOCK),
        "://net/fr/": ("net", "/fr/", "net/fr/", BLOCK),
        "http://ÄB.com:80/": ("Äb.com:80", "/", None, ALLOW),
        "http://a.com?/": ("a.com", "", None, ALLOW),
        "example.com/en/": ("", "", None, ALLOW),
        "": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
    }
    untrained = UrlModel.fit(
        literal_table(spark, [(None, 1), ("http://a", 7)], "url string, blocked int")
    )
    verdicts_df = classify_urls(
        with_conflicting_columns(make_url_df(spark, [*expected] * 2), "host", "rule"),
        untrained,
        URL_RULES,
    )
    assert (
        verdicts_df.select("host", "path", "rule", "verdict").collect()
        == [*expected.values()] * 2
    )
    assert classify_urls(make_url_df(spark, []), untrained).collect() == []
    conflicting_rules = [UrlRule(ALLOW, "a.org"), UrlRule(BLOCK, "a.org")]
    assert (
        classify_urls(
            make_url_df(spark, ["http://a.org"]), untrained, conflicting_rules
        )
        .first()
        .verdict
        == BLOCK
    )


def test_model_detects_keywords_in_unseen_urls(spark):
    blocked_urls = [
        "http://bestcasinobonus.biz/",
        "https://m.top-poker.info/play",
        "http://x.de/buy/viagra-pills-24",
    ]
    allowed_urls = [
        "https://www.citylibrary.org/hours",
        "http://qwzkv.net/en/5",
        "https://a.org/" + "garden/" * 20_000,
    ]
    verdicts_df = classify_urls(
        make_url_df(spark, blocked_urls + allowed_urls),
        UrlModel.fit(labelled_urls(spark)),
    )
    assert [row.verdict for row in verdicts_df.collect()] == [BLOCK] * 3 + [ALLOW] * 3
    assert not any(
        node in get_physical_plan(verdicts_df)
        for node in ("Python", "Arrow", "Exchange")
    )


def test_job_trains_on_labelled_urls_in_input_directory(spark, tmp_path):
    pages = enumerate(
        [
            "http://casino.com/",
            "http://casino.org/",
            "http://garden.org/",
            "http://garden.net/es/",
        ]
    )
    literal_table(spark, pages, "page_id bigint, url string").write.parquet(
        str(tmp_path / "pages.parquet")
    )
    with pytest.raises(MissingArtifactError, match="labelled_urls"):
        url_verdicts(spark, str(tmp_path))
    labelled_urls(spark).write.parquet(str(tmp_path / "labelled_urls.parquet"))
    assert [
        row.verdict for row in sorted(url_verdicts(spark, str(tmp_path)).collect())
    ] == [ALLOW, BLOCK, ALLOW, BLOCK]
