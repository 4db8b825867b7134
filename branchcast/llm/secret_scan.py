"""Incremental secret scanning across all file versions, backed by a ledger of previous scans.

Each file version is a blob identified by the SHA-256 of its content. The ledger records which rule
versions were run on each blob and where they matched, but never the secrets themselves. A scan
processes only the (blob, rule version) pairs missing from the ledger, then joins the findings back
to all paths. Uses only built-in functions.

Edge cases: null text is treated as the empty blob and has no findings. Texts are never truncated.
Duplicate rows and rows with null keys each produce an output row. Empty input gives an empty
result. Only the key columns and ``text`` are read, so other column names cannot collide.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_position,
    coalesce,
    col,
    collect_list,
    element_at,
    exists,
    flatten,
    lit,
    lower,
    sha2,
    size,
    struct,
    transform,
    unhex,
    when,
)
from pyspark.sql.types import StructType

from branchcast.errors import SettingsError
from branchcast.llm import spans
from branchcast.llm.batches import sanitize_text
from branchcast.operators.skew import join_skewed
from branchcast.sources.scratch import materialize
from branchcast.sources.tables import Table

LEDGER_SCHEMA = "blob binary, versions array<string>, hits array<struct<version: string, start: int, end: int>>"


@dataclass(frozen=True)
class SecretRule:
    """Detection rule for one kind of secret.

    Attributes:
        kind: Label assigned to detected spans.
        pattern: Java regex whose leftmost non-overlapping matches are the candidate spans.
        confirm: Regex that must match within a candidate. Candidates that fail are dropped
            without retrying their substrings.
        needs_any: Prefilter substrings. Every match contains one, so other texts can be skipped.
    """

    kind: str
    pattern: str
    confirm: str = ""
    needs_any: tuple[str, ...] = ("",)

    @property
    def version(self) -> str:
        """Hash of the rule definition, so that an edited rule cannot reuse stale findings."""
        return hashlib.sha256(repr(astuple(self)).encode()).hexdigest()[:16]


CORE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(?:password|passwd|secret|token|api_?key)["']? *+[:=] *+["']?[a-z0-9+/_.=-]++""",
        confirm=r"""^[^:=]++[:=] *+["']?+.{12}""",
        needs_any=("=", ":"),
    ),
    SecretRule("access", "AKIA[A-Z0-9]{14,}+", needs_any=("AKIA",)),
    SecretRule("hex", "[0-9a-f]{16,}+"),
)

RULES = (
    *CORE_RULES,
    SecretRule(
        "privatekey",
        "-----BEGIN [A-Z ]{0,24}PRIVATE KEY-----",
        needs_any=("-----BEGIN",),
    ),
    SecretRule(
        "jwt",
        r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}+",
        needs_any=(".eyJ",),
    ),
    SecretRule(
        "urlpassword", r"(?<=://)[^\s:/@]++:[^\s:/@]++(?=@)", needs_any=("://",)
    ),
)


def _find_rule_hits(text: Column, rule: SecretRule) -> Column:
    def to_hit(match: Column) -> Column:
        start = match["start"].alias("start")
        end = match["end"].alias("end")
        return struct(lit(rule.version).alias("version"), start, end)

    candidates = spans.find_regex_spans(text, rule.pattern)
    validated = F.filter(candidates, lambda match: match["value"].rlike(rule.confirm))
    may_match = exists(
        lit(list(rule.needs_any)), lambda substring: text.contains(substring)
    )
    is_pending = array_contains("versions", rule.version)
    return when(is_pending & may_match, transform(validated, to_hit))


class SecretLedger:
    """Results of all previous scans, persisted in the directory ``path``.

    Scans are committed atomically, so an interrupted scan is safe to rerun.
    """

    def __init__(
        self, spark: SparkSession, path: str, rules: Sequence[SecretRule] = RULES
    ) -> None:
        if not rules or len({rule.kind for rule in rules}) < len(rules):
            raise SettingsError(
                "a scan needs at least one rule, and each kind only once"
            )
        self.table = Table(spark, path, StructType.fromDDL(LEDGER_SCHEMA))
        self.rules = tuple(rules)
        self._versions = lit([rule.version for rule in rules])

    def scan(self, files: DataFrame, keys: Sequence[str] = ("doc_id",)) -> DataFrame:
        """Scan ``text`` incrementally, update the ledger and return findings for every input row.

        Args:
            keys: Columns that identify a file version, such as its path and revision.

        Returns:
            The key columns, hex-encoded ``blob``, and ``spans``: an array of (kind, start, end)
            sorted by start and then by rule order.
        """
        text = sanitize_text("text")
        blob = unhex(sha2(text, 256)).alias("blob")
        blob_refs = materialize(files.select(struct(*keys).alias("place"), blob))
        contents = files.select(blob, text.alias("text"))
        self.table.append(self._search(self._due(contents, blob_refs)))
        return join_skewed(
            blob_refs, materialize(self._findings()), ["blob"], "left"
        ).select(
            "place.*",
            lower(F.hex("blob")).alias("blob"),
            coalesce("spans", array()).alias("spans"),
        )

    def _due(self, contents: DataFrame, blob_refs: DataFrame) -> DataFrame:
        """Return the deduplicated blobs to scan, with their text and pending rule versions."""
        if self.table.exists():
            # Compare content hashes only, to avoid shuffling text that was already scanned.
            scanned_versions = flatten(collect_list("versions")).alias("seen")
            history = self.table.read().groupBy("blob").agg(scanned_versions)
            pending_versions = array_except(
                self._versions, coalesce("seen", array())
            ).alias("versions")
            blobs = blob_refs.select("blob").distinct().join(history, "blob", "left")
            pending_blobs = materialize(
                blobs.select("blob", pending_versions).filter(size("versions") > 0)
            )
            contents = join_skewed(contents, pending_blobs, ["blob"])
        else:
            contents = contents.withColumn("versions", self._versions)
        return contents.dropDuplicates(["blob"])

    def _search(self, pending_blobs: DataFrame) -> DataFrame:
        hits = spans.concat_spans(
            [_find_rule_hits(col("text"), rule) for rule in self.rules]
        )
        ledger_columns = [
            col(field.name).cast(field.dataType) for field in self.table.schema
        ]
        return pending_blobs.withColumn("hits", hits).select(*ledger_columns)

    def _findings(self) -> DataFrame:
        """Return the spans matched by the current rule versions, for each blob with hits."""
        kinds = lit([rule.kind for rule in self.rules])

        def rule_rank(hit: Column) -> Column:
            return array_position(self._versions, hit["version"]).cast("int")

        def to_span(hit: Column) -> Column:
            start = hit["start"].alias("start")
            end = hit["end"].alias("end")
            return struct(element_at(kinds, rule_rank(hit)).alias("kind"), start, end)

        current_hits = F.filter(
            flatten(collect_list("hits")), lambda hit: rule_rank(hit) > 0
        )
        sorted_hits = spans.sort_spans_by(
            current_hits, lambda hit: [hit["start"], rule_rank(hit)]
        )
        with_hits = self.table.read().filter(size("hits") > 0)
        return with_hits.groupBy("blob").agg(
            transform(sorted_hits, to_span).alias("spans")
        )
