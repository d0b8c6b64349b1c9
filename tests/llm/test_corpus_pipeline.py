"""Pipeline tests on a synthetic corpus seeded with low-quality and duplicate documents."""

from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpus import assert_subset_of_input, documents, random_text
from tickerpulse.workspace import materialize

LONG_TEXT = random_text(1, 60_000)
CLEAN_ROWS = [
    (n, random_text(n + 1000, 100), "en", ["a", "b", None][n % 3]) for n in range(90)
]
EDGE_CASE_ROWS = [
    (None, random_text(2, 100), None, "a"),
    (100, LONG_TEXT, "en", "a"),
    (300, CLEAN_ROWS[0][1], "en", "a"),
    CLEAN_ROWS[1],
]
BAD_ROWS = [
    (101, f"{LONG_TEXT} more", "en", "b"),
    (200, None),
    (201, ""),
    (202, random_text(3, 100).replace(" ", "### ")),
]


def test_each_stage_processes_previous_stage_output(spark):
    docs, ids_by_stage = documents(spark, CLEAN_ROWS + EDGE_CASE_ROWS + BAD_ROWS), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        input_docs, docs = docs, materialize(stage(spark, docs, "unused"))
        ids_by_stage.append(
            Counter(row.doc_id for row in assert_subset_of_input(docs, input_docs))
        )
    filtered, exact_deduped, near_deduped, mixed = ids_by_stage
    assert filtered == Counter([row[0] for row in CLEAN_ROWS + EDGE_CASE_ROWS] + [101])
    assert filtered - exact_deduped == {0: 1, 1: 1}
    assert exact_deduped - near_deduped == {101: 1}
    assert all(
        mixed[doc_id] == 3 for doc_id, _, _, source in CLEAN_ROWS if source != "a"
    )
    encoded = corpus_pipeline.STAGES[-1][1](spark, docs, "unused").drop("ids").collect()
    assert Counter(row.doc_id for row in encoded) == mixed and all(
        row.round_trips for row in encoded
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_failed_run_resumes_after_last_completed_stage(spark, tmp_path, monkeypatch):
    def run_with_filters(*conditions: str) -> list[int]:
        stages = [
            lambda _spark, docs, _sf_dir, condition=condition: docs.filter(condition)
            for condition in conditions
        ]
        monkeypatch.setattr(
            corpus_pipeline, "STAGES", list(zip(("first", "second"), stages))
        )
        return [
            row.doc_id
            for row in corpus_pipeline.run(
                spark, str(tmp_path), str(tmp_path / "work")
            ).collect()
        ]

    documents(spark, [(1, "a"), (2, "b"), (3, "c")]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    error_expr = "CAST(raise_error('interrupted') AS boolean)"
    with pytest.raises(Exception, match="interrupted"):
        run_with_filters("doc_id > 1", error_expr)
    assert run_with_filters(error_expr, "doc_id < 3") == [2]
    assert run_with_filters(error_expr, error_expr) == [2]
