"""Tests for URL rules and the weighted term blocklist. All URLs are synthetic."""

import pytest

from branchcast import SettingsError
from branchcast.llm.queries import SITE_RULES, read_table, url_verdicts
from branchcast.llm.urls import UrlRule, TermBlocklist, classify_urls
from tests.llm.support import table


def collect_url_verdicts(spark, urls, *settings):
    pages = table(
        spark,
        [(url, "clash", "clash") for url in urls],
        "url string, host string, rule string",
    )
    return classify_urls(pages, *settings).collect()


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    expected = {
        None: ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        "example.org/es/": ("", "", None, "allow"),
        "http://example.org": ("example.org", "", None, "allow"),
        "http://example.org?/es/": ("example.org", "", None, "allow"),
        "http://É.Example.ORG/es/a?b#c": (
            "É.example.org",
            "/es/a",
            "example.org/es/",
            "block",
        ),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "x://example.org/en/17#://y": (
            "example.org",
            "/en/17",
            "example.org/en/1",
            "block",
        ),
        "://com/de/\n": ("com", "/de/\n", "com/de/", "block"),
        "http://example.com:80/de/": ("example.com:80", "/de/", None, "allow"),
        "http://example.com/fr/warez": ("example.com", "/fr/warez", "com/fr/", "allow"),
    }
    rows = collect_url_verdicts(spark, list(expected) * 2, SITE_RULES)
    assert [(r.host, r.path, r.rule, r.verdict) for r in rows] == list(
        expected.values()
    ) * 2


def test_blocks_on_one_strict_term_or_multiple_soft_terms(spark):
    expected = {
        "http://WAREZ.example/": "block",
        "warez": "block",
        "http://a.example/%77arez": "block",
        "http://softwarez.example/": "allow",
        "http://a.example/warezé": "allow",
        "http://casino.example/casino/casino": "allow",
        "http://casino24.example/?q=bonus": "block",
        "http://a.example/cheap-free": "block",
        "http://essex.example/poker": "allow",
        "http://a.example/" + "x/" * 500_000 + "keygen": "block",
    }
    assert [row.verdict for row in collect_url_verdicts(spark, expected)] == list(
        expected.values()
    )


def test_soft_terms_are_allowed_alone_but_blocked_with_lowest_weight_term(spark):
    weights = dict(TermBlocklist().soft)
    lowest_weight_term, *other_terms = sorted(weights, key=weights.get)
    assert {row.verdict for row in collect_url_verdicts(spark, weights)} == {"allow"}
    urls = [f"http://{term}.example/{lowest_weight_term}" for term in other_terms]
    assert {row.verdict for row in collect_url_verdicts(spark, urls)} == {"block"}


def test_higher_threshold_allows_low_weight_terms(spark):
    urls = ["http://a.example/cheap-free", "http://a.example/casino-bonus"]
    rows = collect_url_verdicts(spark, urls, (), TermBlocklist(min_soft_weight=1.0))
    assert [row.verdict for row in rows] == ["allow", "block"]


def test_default_blocklist_covers_each_category_and_allows_benign_urls(spark):
    expected = {
        "http://sportsbook.example/betting": "block",
        "http://roulette.example/freispiele": "block",
        "http://meds.example/cialis": "block",
        "http://erotic.example/webcams": "block",
        "http://make-money.example/forex": "block",
        "http://college.example/adult-education": "allow",
        "http://hospital.example/pharmacy/specialist": "allow",
        "http://mail.example/help/spam-filter": "allow",
        "http://alphabet.example/odds-ratio": "allow",
    }
    assert [row.verdict for row in collect_url_verdicts(spark, expected)] == list(
        expected.values()
    )


def test_overlapping_terms_and_tied_rules(spark):
    blocklist = TermBlocklist(
        strict=(), soft=(("a-b", 0.5), ("b", 0.25), ("B-c", 0.25))
    )
    rules = [UrlRule("allow", "a.b", "/"), UrlRule("block", "b", "/a-")]
    (row,) = collect_url_verdicts(spark, ["http://a.b/a-b-c"], rules, blocklist)
    assert (row.soft_terms, row.soft_weight, row.verdict) == (
        ["a-b", "b", "b-c"],
        1.0,
        "allow",
    )


def test_empty_input_returns_no_rows(spark):
    assert collect_url_verdicts(spark, []) == []


def test_rejects_invalid_settings():
    with pytest.raises(SettingsError):
        UrlRule("maybe", "org")
    with pytest.raises(SettingsError):
        TermBlocklist(strict=("",))


def test_url_verdicts_cover_all_pages_and_rules(spark, sample_dir):
    rows = url_verdicts(spark, sample_dir).collect()
    assert len(rows) == read_table(spark, sample_dir, "pages").count()
    assert {(r.rule, r.verdict) for r in rows if r.rule} == {
        (r.name, r.verdict) for r in SITE_RULES
    }
