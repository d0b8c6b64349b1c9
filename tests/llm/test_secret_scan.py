"""Test secret scanning against reference regexes, and check the scan ledger. All credentials are fake."""

import hashlib
import re
from dataclasses import replace

import pytest

from tests.comparing import assert_rows_equal
from tests.llm.corpus import documents, random_text
from tests.made_up import make_df
from tickerpulse.llm import key_filter, queries, secret_scan

ACCESS = "AKIA" + "EXAMPLE0" * 2
HEX = "0123456789abcdef" * 2
EDGE_CASE_TEXTS = [
    None,
    "",
    f"🦄é Password = 'hunter22' and {ACCESS} or {ACCESS[:-1]} {HEX[:23]} {HEX[:24]}",
    f'"API_KEY": "{HEX}" apikey={ACCESS}',
    "token=token: hidden_by_the_failed_match, secret:short, paſſword=notascii, token\t=tabbed_out",
    f"{HEX}apikey=abcdef AKIA{'1' * 30}",
    f"{random_text(1, 200_000)} passwd=at.the.very.end",
]


def reference_scan(doc_id: int | None, text: str | None) -> tuple:
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    rules = {
        "assign": (assignment_pattern, 2, 6),
        "access": ("AKIA[A-Z0-9]+", 0, 20),
        "hex": ("[0-9a-f]+", 0, 24),
    }
    spans = {
        kind: [
            match.span()
            for match in re.finditer(pattern, text or "")
            if len(match[group]) >= min_chars
        ]
        for kind, (pattern, group, min_chars) in rules.items()
    }
    findings = sorted(
        [(kind, *span) for kind in rules for span in spans[kind]],
        key=lambda finding: finding[1],
    )
    serialized = ",".join(":".join(map(str, finding)) for finding in findings)
    return (
        doc_id,
        *map(len, spans.values()),
        hashlib.sha256(serialized.encode()).hexdigest(),
        serialized,
    )


@pytest.mark.parametrize(
    "rows",
    [[], [*enumerate(EDGE_CASE_TEXTS), (None, HEX), (9, HEX), (9, HEX)]],
    ids=["none", "odd"],
)
def test_findings_match_reference(spark, tmp_path, rows):
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    assert_rows_equal(
        queries.secret_findings(spark, str(tmp_path)),
        [reference_scan(*row) for row in rows],
    )


def test_sample_data_matches_reference(spark, samples):
    docs = queries.table(spark, str(samples / "sf0.01"), "documents").collect()
    assert_rows_equal(
        queries.secret_findings(spark, str(samples / "sf0.01")),
        [reference_scan(*doc[:2]) for doc in docs],
    )


def test_detects_well_known_credential_formats(spark, tmp_path):
    examples = {
        "private_key": "-----BEGIN EC PRIVATE KEY-----\nZXhhbXBsZQ==\n-----END EC PRIVATE KEY-----",
        "web_token": f"eyJ{'x' * 9}.eyJ{'y' * 9}.{'z' * 20}",
        "service_token": "ghp_" + "x" * 36,
        "url_password": "://someone:example@",
        "bearer": "Bearer " + "x" * 40,
    }
    versions = make_df(
        spark,
        "name string, text string",
        [(kind, f"a {text} b") for kind, text in examples.items()],
    )
    actual = secret_scan.scan(versions, str(tmp_path), ["name"]).select(
        "path.name", "findings"
    )
    assert_rows_equal(
        actual, [(kind, [(kind, 2, 2 + len(text))]) for kind, text in examples.items()]
    )


def test_scans_only_new_blob_and_rule_version_pairs(spark, tmp_path):
    def run_scan(rules) -> tuple[dict, int]:
        """Return the finding kinds per file version and the cumulative count of (blob, rule version) pairs scanned."""
        versions = make_df(spark, "file string, revision int, text string", history)
        results = secret_scan.scan(
            versions, str(tmp_path), ["file", "revision"], rules
        ).collect()
        ledger_rows = secret_scan.read_ledger(spark, str(tmp_path)).collect()
        kinds_by_path = {
            tuple(row.path): [finding.kind for finding in row.findings]
            for row in results
        }
        return {path: kinds for path, kinds in kinds_by_path.items() if kinds}, sum(
            len(row.rule_versions) for row in ledger_rows
        )

    _, access_rule, hex_rule = secret_scan.BASE_RULES
    history = [("a", 1, HEX), ("a", 2, "removed"), ("copy", 1, HEX)]
    leaks = {("a", 1): ["hex"], ("copy", 1): ["hex"]}
    assert run_scan([access_rule, hex_rule]) == (leaks, 4)
    history += [("a", 3, HEX)]
    assert run_scan([access_rule, hex_rule]) == (leaks | {("a", 3): ["hex"]}, 4)
    history += [("b", 1, ACCESS)]
    assert run_scan([access_rule, replace(hex_rule, min_chars=40)]) == (
        {("b", 1): ["access"]},
        4 + 2 + 2,
    )


@pytest.mark.parametrize(
    "filter_words", [8, key_filter.MAX_WORDS], ids=["overfull", "roomy"]
)
def test_each_blob_is_scanned_once_regardless_of_filter_saturation(
    spark, tmp_path, monkeypatch, filter_words
):
    monkeypatch.setattr(key_filter, "MAX_WORDS", filter_words)
    history = [(n, f"{n if n % 3 else 0} {HEX}") for n in range(600)]
    for snapshot in (history[:300], history):
        actual = secret_scan.scan(documents(spark, snapshot), str(tmp_path)).select(
            "path.doc_id", "findings"
        )
        assert_rows_equal(
            actual,
            [(n, [("hex", len(text) - len(HEX), len(text))]) for n, text in snapshot],
        )
        assert secret_scan.read_ledger(spark, str(tmp_path)).count() == len(
            {text for _, text in snapshot}
        )
