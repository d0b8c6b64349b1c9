"""Tests for the corpus jobs CLI. The credential and chat turn are synthetic."""

from tests.comparing import assert_rows_equal
from tests.llm.corpus import documents
from tests.made_up import make_df
from tickerpulse.llm import secret_scan
from tickerpulse.llm.__main__ import main


def test_job_writes_output_and_ledger(spark, tmp_path):
    documents(spark, [(1, "token=example"), (2, None)]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    ledger_dir = str(tmp_path / "ledger")
    output_dir = str(tmp_path / "findings")
    main(
        [
            "secret_findings",
            "--data",
            str(tmp_path),
            "--ledger",
            ledger_dir,
            "--output",
            output_dir,
        ]
    )
    assert_rows_equal(
        spark.read.parquet(output_dir).select("doc_id", "spans"),
        [(1, "assign:0:13"), (2, "")],
    )
    assert secret_scan.read_ledger(spark, ledger_dir).count() == 2


def test_prints_rows_when_output_dir_is_omitted(spark, tmp_path, capsys):
    turns = make_df(
        spark,
        "conv_id long, turn int, role string, text string",
        [(4711, 0, "assistant", "hello")],
    )
    turns.write.parquet(str(tmp_path / "conversations.parquet"))
    main(["formatted_chats", "--data", str(tmp_path)])
    assert "4711" in capsys.readouterr().out
