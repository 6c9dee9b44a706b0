"""Incremental secret scanning across all versions of all files, using only built-in Spark functions.

Each text is identified by its SHA-256 digest, called its *blob*. A ledger records which rule versions have been applied
to each blob, along with their findings. A scan processes only the (blob, rule version) pairs missing from the ledger,
so duplicate and unchanged files are not rescanned with unchanged rules. Findings are then joined back to every row with
that blob. The ledger stores only match offsets, never the secrets themselves.
"""

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordersift.folders import Folder
from ordersift.llm.corpus import bind_once, text_or_empty
from ordersift.operators.joins import lookup_join, lookup_join_by_id
from ordersift.operators.scratch import SHUFFLE_CLEANUP_CONF, materialize
from ordersift.session import create_local_df, using_settings


@dataclass(frozen=True)
class SecretRule:
    """A detection rule based on the leftmost, non-overlapping matches of a Java regex.

    A match is reported if its capture ``group`` has at least ``min_length`` characters. The pattern must not match the
    empty string. The group is extracted from the matched text alone, without the surrounding context.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1

    @property
    def version(self) -> str:
        """An identifier derived from the rule definition, so any change to the rule triggers a rescan."""
        definition = f"{self.group}:{self.min_length}:{self.pattern}"
        return f"{self.kind}@{hashlib.sha256(definition.encode()).hexdigest()[:12]}"


# Assignments to credential-like names, cloud access key IDs and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    SecretRule("access", "AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", "[0-9a-f]{24,}"),
)

# Publicly documented key and token formats.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----(?:[A-Za-z0-9+/=\s]*+-----END [A-Z ]*+-----)?",
    ),
    SecretRule(
        "service_token",
        r"(?:gh[pousr]_|glpat-|xox[abprs]-|[sr]k_live_|AIza)[A-Za-z0-9_-]{20,}",
    ),
    SecretRule(
        "web_token",
        r"eyJ(?<![A-Za-z0-9_-]eyJ)[A-Za-z0-9_-]{8,}+\.[A-Za-z0-9_-]{8,}+\.[A-Za-z0-9_-]{8,}",
    ),
    SecretRule("url_password", r"://[^\s:/@]++:[^\s/@]{3,}+@"),
)

DEFAULT_RULES = BASE_RULES + FORMAT_RULES

_FINDING_TYPE = "struct<rule_version: string, start: bigint, end: bigint>"
_LEDGER_SCHEMA = (
    f"blob binary, rule_versions array<string>, findings array<{_FINDING_TYPE}>"
)


@dataclass(frozen=True)
class SecretLedger:
    """An append-only Parquet table of blobs, the rule versions applied to them, and the resulting findings.

    Each row is self-contained, so an interrupted or repeated scan needs no cleanup.
    """

    folder: Folder

    def entries(self) -> DataFrame:
        """Return all ledger rows, with columns ``blob``, ``rule_versions`` and ``findings``."""
        if not self.folder.names():
            return create_local_df(self.folder.spark, _LEDGER_SCHEMA, [])
        return self.folder.spark.read.schema(_LEDGER_SCHEMA).parquet(self.folder.path)

    def scan(
        self,
        versions: DataFrame,
        keys: Sequence[str] = ("doc_id",),
        rules: Sequence[SecretRule] = DEFAULT_RULES,
    ) -> DataFrame:
        """Scan the ``text`` column, update the ledger, and return ``keys``, ``blob`` and ``findings`` per input row.

        The key columns identify the source of a text, such as a path and a revision, and may be null or duplicated.
        Findings have ``kind``, ``start`` and ``end`` (code point offsets, end exclusive), and are sorted by start and
        then by rule order. Null text is treated as empty, texts are never truncated, other columns are ignored, and
        empty input produces empty output.
        """
        hashed_df = versions.select(
            F.struct(*keys).alias("place"),
            F.xxhash64(*keys).alias("holder"),
            F.unhex(F.sha2(text_or_empty(), 256)).alias("blob"),
            text_or_empty().alias("text"),
        )
        locations_df = materialize(hashed_df.drop("text")).rows
        unscanned = materialize(self._unseen(locations_df, rules))
        if unscanned.count:
            scanned_df = _apply_rules(
                lookup_join_by_id(
                    hashed_df.drop("place"), unscanned, ["blob", "holder"], "inner"
                ),
                rules,
            )
            with using_settings(versions.sparkSession, SHUFFLE_CLEANUP_CONF):
                scanned_df.write.mode("append").parquet(self.folder.path)
        return lookup_join(locations_df, self._findings(rules), "blob").select(
            "place.*",
            F.lower(F.hex("blob")).alias("blob"),
            F.coalesce("findings", F.array()).alias("findings"),
        )

    def _unseen(
        self, locations_df: DataFrame, rules: Sequence[SecretRule]
    ) -> DataFrame:
        """Return the blobs to scan, each with its missing ``rule_versions`` and one source key hash (``holder``)."""
        scanned_df = (
            self.entries()
            .groupBy("blob")
            .agg(F.flatten(F.collect_set("rule_versions")).alias("seen"))
        )
        missing_versions = F.array_except(
            F.lit([rule.version for rule in rules]), F.coalesce("seen", F.array())
        )
        return (
            locations_df.groupBy("blob")
            .agg(F.min("holder").alias("holder"))
            .join(scanned_df.hint("merge"), "blob", "left")
            .select("blob", "holder", missing_versions.alias("rule_versions"))
            .filter(F.array_size("rule_versions") > 0)
        )

    def _findings(self, rules: Sequence[SecretRule]) -> DataFrame:
        """Return each blob's sorted findings for the given rules, omitting blobs with none."""
        rank = F.array_position(
            F.lit([rule.version for rule in rules]), F.col("rule_version")
        ).cast("int")
        kinds = F.lit([rule.kind for rule in rules])

        def format_finding(finding: Column) -> Column:
            kind = F.element_at(kinds, finding["rank"])
            return F.struct(
                kind.alias("kind"),
                finding["start"].alias("start"),
                finding["end"].alias("end"),
            )

        return (
            self.entries()
            .select("blob", F.inline("findings"))
            .withColumn("rank", rank)
            .filter(F.col("rank") > 0)
            .groupBy("blob")
            .agg(
                F.transform(
                    F.sort_array(F.collect_set(F.struct("start", "rank", "end"))),
                    format_finding,
                ).alias("findings")
            )
        )


def _find_matches(rule: SecretRule) -> Column:
    """Return the length and preceding gap of each match in ``text``, if the rule is listed in ``rule_versions``."""

    def build_match_structs(matches: Column, gaps: Column) -> Column:
        def to_match_struct(match: Column, index: Column) -> Column:
            value = (
                F.regexp_extract(match, rule.pattern, rule.group)
                if rule.group
                else match
            )
            return F.struct(
                F.lit(rule.version).alias("rule_version"),
                index.alias("number"),
                F.length(gaps[index]).alias("gap"),
                F.length(match).alias("length"),
                (F.length(value) >= rule.min_length).alias("counts"),
            )

        return F.transform(matches, to_match_struct)

    def locate_matches(matches: Column) -> Column:
        match_structs = bind_once(
            F.split("text", rule.pattern),
            lambda gaps: build_match_structs(matches, gaps),
        )
        return F.when(F.array_size(matches) > 0, match_structs)

    rule_matches = bind_once(
        F.regexp_extract_all("text", F.lit(rule.pattern), F.lit(0)), locate_matches
    )
    return F.coalesce(
        F.when(F.array_contains("rule_versions", rule.version), rule_matches), F.array()
    )


def _apply_rules(blobs_df: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """Build ledger rows from ``blob``, ``text`` and ``rule_versions``.

    Each match's end offset is the running total of the gap and match lengths.
    """
    cumulative_window = (
        Window.partitionBy("blob", "rule_version")
        .orderBy("number")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    finding = F.struct(
        "rule_version", (F.col("end") - F.col("length")).alias("start"), "end"
    )
    return (
        blobs_df.select(
            "blob",
            "rule_versions",
            F.concat(*map(_find_matches, rules)).alias("matches"),
        )
        .dropDuplicates(["blob"])
        .select("blob", "rule_versions", F.inline_outer("matches"))
        .withColumn(
            "end", F.sum(F.col("gap") + F.col("length")).over(cumulative_window)
        )
        .groupBy("blob", "rule_versions")
        .agg(F.collect_list(F.when(F.col("counts"), finding)).alias("findings"))
    )
