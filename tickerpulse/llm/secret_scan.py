"""Incrementally scan all versions of a collection of texts for credentials, using a ledger of scanned blobs.

A blob is a text, content-addressed by its SHA-256. The ledger is an append-only Parquet directory that records
which rule versions have scanned a blob and where they matched; it never stores the secrets themselves. A run scans
only the (blob, rule version) pairs missing from the ledger, then joins the findings back to every path that
references the blob. An unchanged or copied file therefore costs one hash, and a changed rule triggers a rescan with
only that rule. Ledger rows are self-contained, so after an interrupted run the next one scans what is missing.

Most texts are never shuffled. A new blob with a single path is scanned in the task that reads it, and a blob already
scanned by all rules is filtered out there. Only the rest are shuffled and deduplicated, so each blob is scanned once.
"""

import hashlib
import re
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    flatten,
    inline,
    isnull,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    unhex,
)

from tickerpulse.llm.columns import valid_utf8_text, text_or_empty
from tickerpulse.llm.key_filter import split_by_keys
from tickerpulse.llm.skew import salted_join
from tickerpulse.operators.frames import with_columns_once
from tickerpulse.sources.files import Location
from tickerpulse.workspace import materialize

_FINDINGS_TYPE = "array<struct<rule_version: string, start: long, end: long>>"
_LEDGER_SCHEMA = f"blob binary, rule_versions array<string>, findings {_FINDINGS_TYPE}"


@dataclass(frozen=True)
class Rule:
    """A rule that finds leftmost non-overlapping matches of `pattern`, then drops those whose `group` is too short.

    The pattern must be compatible with both RE2, which prefilters the texts, and Python, which locates the matches.
    """

    kind: str
    pattern: str
    min_chars: int = 1
    group: int = 0

    @property
    def version(self) -> str:
        """An identifier that changes whenever the rule definition changes."""
        definition = f"{self.min_chars} {self.group} {self.pattern}"
        return f"{self.kind}@{hashlib.sha256(definition.encode()).hexdigest()[:12]}"

    def spans(self, text: str) -> list[tuple[int, int]]:
        matches = re.finditer(self.pattern, text, re.ASCII)
        return [
            match.span()
            for match in matches
            if len(match[self.group]) >= self.min_chars
        ]


_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
BASE_RULES = (
    Rule("assign", _ASSIGNMENT_PATTERN, min_chars=6, group=2),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)
# Published formats for private keys, JSON Web Tokens and common service tokens.
FORMAT_RULES = (
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----(?:[A-Za-z0-9+/=\r\n]*-----END [A-Z ]*PRIVATE KEY-----)?",
    ),
    Rule(
        "web_token", r"\beyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{16,}"
    ),
    Rule(
        "service_token",
        r"\b(?:gh[opsur]_|github_pat_|glpat-|xox[abprs]-|[sr]k_live_|AIza)[A-Za-z0-9_-]{20,}",
    ),
    Rule("url_password", r"://[^\s:/@]+:[^\s:/@]{3,}@"),
    Rule("bearer", r"\bBearer [A-Za-z0-9._~+/-]{32,}=*"),
)
RULES = BASE_RULES + FORMAT_RULES


def scan(
    versions: DataFrame,
    ledger_dir: str,
    path: Sequence[str] = ("doc_id",),
    rules: Sequence[Rule] = RULES,
) -> DataFrame:
    """Return one row per `text` version, with its `path` columns as a struct, its `blob` hash and its `findings`.

    Each finding has a `kind`, a `start` and an exclusive `end` in code points. Findings are sorted by start, with
    ties broken by the order of `rules`. Null text is treated as the empty blob, and long texts are not truncated.
    Null paths and duplicate rows are preserved, but each blob is scanned once. Empty input returns no rows.
    """
    spark = versions.sparkSession
    blob_hash = unhex(sha2(text_or_empty(), 256))
    paths = materialize(
        versions.select(struct(*path).alias("path"), blob_hash.alias("blob"))
    )
    scan_status = materialize(
        _get_blob_scan_status(paths, read_ledger(spark, ledger_dir), rules)
    )
    if not scan_status.filter("is_due").isEmpty():
        pending = _get_pending_texts(
            with_columns_once(versions.select("text"), blob=blob_hash),
            scan_status,
            rules,
        )
        pending.select(
            "blob", "rule_versions", _find_secrets(rules).alias("findings")
        ).write.mode("append").parquet(ledger_dir)
    path_findings = salted_join(
        paths,
        _get_current_findings(read_ledger(spark, ledger_dir), rules),
        "blob",
        ["path"],
    )
    return path_findings.select(
        "path", "blob", coalesce("findings", array()).alias("findings")
    )


def read_ledger(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Read the ledger: one row per scan of a `blob`, with the `rule_versions` applied and their `findings`."""
    return spark.read.schema(_LEDGER_SCHEMA).parquet(
        str(Location(spark, ledger_dir).ensure_folder())
    )


def _get_blob_scan_status(
    paths: DataFrame, ledger: DataFrame, rules: Sequence[Rule]
) -> DataFrame:
    """Return each blob with its pending `rule_versions`. `is_single` flags new blobs with exactly one path."""
    scanned = ledger.groupBy("blob").agg(
        flatten(collect_set("rule_versions")).alias("seen")
    )
    pending_versions = array_except(_rule_versions(rules), coalesce("seen", array()))
    blobs = paths.groupBy("blob").count().join(scanned, "blob", "left")
    return blobs.select(
        "blob",
        pending_versions.alias("rule_versions"),
        (size(pending_versions) > 0).alias("is_due"),
        (isnull("seen") & (col("count") == 1)).alias("is_single"),
    )


def _get_pending_texts(
    texts: DataFrame, scan_status: DataFrame, rules: Sequence[Rule]
) -> DataFrame:
    """Return one `text` per `blob` that needs scanning, with the `rule_versions` to apply."""
    pending_blobs = scan_status.filter("is_due").select("blob", "rule_versions")
    new_unique_texts, other_texts = split_by_keys(
        texts, scan_status.filter("NOT is_single"), "blob"
    )
    _, candidates = split_by_keys(other_texts, pending_blobs, "blob")
    deduplicated = candidates.dropDuplicates(["blob"]).join(
        pending_blobs.hint("merge"), "blob"
    )
    return new_unique_texts.withColumn(
        "rule_versions", _rule_versions(rules)
    ).unionByName(deduplicated)


def _rule_versions(rules: Sequence[Rule]) -> Column:
    return lit([rule.version for rule in rules])


def _find_secrets(rules: Sequence[Rule]) -> Column:
    @arrow_udf(_FINDINGS_TYPE)
    def scan_batch(texts: pa.Array, rule_versions: pa.Array) -> pa.Array:
        findings = [[] for _ in range(len(texts))]
        for rule in rules:
            pending_indices = pc.list_parent_indices(rule_versions).filter(
                pc.equal(rule_versions.flatten(), rule.version)
            )
            pending_texts = (
                texts
                if len(pending_indices) == len(texts)
                else texts.take(pending_indices)
            )
            for row in np.asarray(
                pending_indices.filter(
                    pc.match_substring_regex(pending_texts, rule.pattern)
                )
            ):
                findings[row] += [
                    (rule.version, *span) for span in rule.spans(texts[row].as_py())
                ]
        finding_type = pa.struct(
            {"rule_version": pa.string(), "start": pa.int64(), "end": pa.int64()}
        )
        return pa.array(findings, pa.list_(finding_type))

    return scan_batch(valid_utf8_text(), "rule_versions")


def _get_current_findings(ledger: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the sorted findings of `rules` for each blob that has any, deduplicated across repeated scans."""
    kinds = lit([rule.kind for rule in rules])
    rule_position = array_position(_rule_versions(rules), col("rule_version")).cast(
        "int"
    )
    exploded = (
        ledger.select("blob", inline("findings"))
        .withColumn("rule", rule_position)
        .filter("rule > 0")
    )
    sorted_findings = sort_array(collect_set(struct("start", "rule", "end")))
    findings = transform(
        sorted_findings, lambda f: struct(kinds[f["rule"] - 1], f["start"], f["end"])
    )
    return exploded.groupBy("blob").agg(
        findings.cast("array<struct<kind: string, start: long, end: long>>").alias(
            "findings"
        )
    )
