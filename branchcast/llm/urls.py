"""URL filtering with a weighted term blocklist and allow/block rules for hosts and paths.

A single Aho-Corasick pass finds all terms in a URL. Terms match only as whole words, delimited by
non-letters, and each counts once. A URL is blocked by one strict term, or by several soft terms
with enough total weight. A matching allow or block rule takes precedence over the blocklist.

Edge cases: a null URL, or one without ``://``, has an empty host and path and matches no rule; any
text it has is still checked against the blocklist. URLs are never truncated. Ties between rules of
equal length go to the earlier rule. Duplicate rows get identical results. Output columns overwrite
existing columns of the same name; all other columns pass through.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import lru_cache, partial
from string import ascii_lowercase, ascii_uppercase
from typing import Literal
from urllib.parse import unquote

import ahocorasick
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    regexp_extract,
    size,
    struct,
    translate,
    when,
)

from branchcast.errors import SettingsError
from branchcast.llm.batches import TextBatch, apply_text_kernel, sanitize_text
from branchcast.llm.url_terms import SOFT_TERMS, STRICT_TERMS


@dataclass(frozen=True)
class UrlRule:
    """An allow/block rule for a lowercase host and its subdomains, scoped to a ``path`` prefix."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in ("allow", "block") or not self.host:
            raise SettingsError("a rule needs a host, and the verdict allow or block")

    @property
    def name(self) -> str:
        """Host and path as one string."""
        return self.host + self.path


@dataclass(frozen=True)
class TermBlocklist:
    """Terms and thresholds for blocking URLs. By default, any two distinct soft terms block a URL.

    Attributes:
        strict: Terms that block a URL on a single match.
        soft: (term, weight) pairs for terms that are harmless on their own.
        min_soft_terms: Minimum number of distinct soft terms required to block.
        min_soft_weight: Minimum total weight of those terms. Raise it to allow weak matches.
    """

    strict: tuple[str, ...] = STRICT_TERMS
    soft: tuple[tuple[str, float], ...] = SOFT_TERMS
    min_soft_terms: int = 2
    min_soft_weight: float = 0.5

    def __post_init__(self) -> None:
        terms = [*self.strict, *dict(self.soft)]
        if not terms or not all(terms):
            raise SettingsError(
                "a vocabulary needs at least one term, and no empty one"
            )


@lru_cache(maxsize=2)
def _build_automaton(blocklist: TermBlocklist) -> ahocorasick.Automaton:
    """Build an automaton that yields (term, weight) matches; weight is None for strict terms."""
    automaton = ahocorasick.Automaton()
    for term, weight in [*blocklist.soft, *dict.fromkeys(blocklist.strict).items()]:
        automaton.add_word(term.lower(), (term.lower(), weight))
    automaton.make_automaton()
    return automaton


def _find_terms(blocklist: TermBlocklist, urls: TextBatch) -> list[list]:
    automaton = _build_automaton(blocklist)
    strict_terms = []
    soft_terms = []
    soft_weights = []
    for url in urls.array.to_pylist():
        padded = f" {unquote(url).lower()} "
        matches = {
            term: weight
            for end, (term, weight) in automaton.iter(padded)
            if not padded[end - len(term)].isalpha()
            and not padded[end + 1 : end + 2].isalpha()
        }
        strict_terms.append(
            sorted(term for term, weight in matches.items() if weight is None)
        )
        soft_terms.append(
            sorted(term for term, weight in matches.items() if weight is not None)
        )
        soft_weights.append(sum(matches[term] for term in soft_terms[-1]))
    return [strict_terms, soft_terms, soft_weights]


def _match_longest_rule(host: Column, path: Column, rules: Sequence[UrlRule]) -> Column:
    dotted_host = concat(lit("."), host)
    rule_matches = [
        when(
            dotted_host.endswith(f".{rule.host}") & path.startswith(rule.path),
            struct(lit(rule.name).alias("name"), lit(rule.verdict).alias("verdict")),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    ]
    return coalesce(
        *rule_matches, lit(None).cast("struct<name: string, verdict: string>")
    )


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule] = (),
    blocklist: TermBlocklist = TermBlocklist(),
) -> DataFrame:
    """Add an allow/block ``verdict`` for each ``url``, plus columns that explain it.

    These are ``host``, ``path``, the longest matching ``rule`` (or null), the matched
    ``strict_terms`` and ``soft_terms``, and ``soft_weight``. Rules are inlined into the query plan,
    which scales to a few thousand rules; the blocklist can be much larger.
    """
    url, url_pattern = sanitize_text("url"), "://([^/?#]*+)([^?#]*+)"
    schema = "strict_terms array<string>, soft_terms array<string>, soft_weight double"
    matches = apply_text_kernel(partial(_find_terms, blocklist), schema, "url")
    annotated = pages.withColumns(
        {
            "host": translate(
                regexp_extract(url, url_pattern, 1), ascii_uppercase, ascii_lowercase
            ),
            "path": regexp_extract(url, url_pattern, 2),
            **{
                name: matches[name]
                for name in ("strict_terms", "soft_terms", "soft_weight")
            },
        }
    )
    rule = _match_longest_rule(col("host"), col("path"), rules)
    is_blocked = (size("strict_terms") > 0) | (
        (size("soft_terms") >= blocklist.min_soft_terms)
        & (col("soft_weight") >= blocklist.min_soft_weight)
    )
    verdict = coalesce(rule["verdict"], when(is_blocked, "block").otherwise("allow"))
    return annotated.withColumns({"rule": rule["name"], "verdict": verdict})
