"""Test the subword classifier's gradients, held-out accuracy and edge cases. The insults are synthetic test data."""

import zlib

import numpy as np
import pyarrow as pa
import pytest
from pytest import approx

from tests.comparing import assert_rows_equal
from tests.llm.corpus import documents, random_text, with_conflicting_columns
from tests.made_up import make_df
from tickerpulse.llm import queries, toxicity
from tickerpulse.llm.subword_model import SubwordBags, SubwordModel

LABELS_SCHEMA = "doc_id long, toxic int"
INSULTS = ["blockheaded", "nincompoop", "dunderhead"]
TRAINING_ROWS = [
    (n, f"{random_text(n, 30)} {INSULTS[n % 3] if n % 5 == 0 else ''}", int(n % 5 == 0))
    for n in range(600)
]


def make_docs_and_labels(spark, rows: list[tuple]) -> tuple:
    labels_df = with_conflicting_columns(
        make_df(spark, LABELS_SCHEMA, [(doc_id, label) for doc_id, _, label in rows])
    )
    return documents(spark, [row[:2] for row in rows]), labels_df


@pytest.fixture(scope="module")
def model(spark) -> SubwordModel:
    edge_case_rows = [
        (None, "no id", 1),
        (700, None, 0),
        (701, "", 0),
        (702, "undecided", None),
        *TRAINING_ROWS[:9],
    ]
    return toxicity.fit(*make_docs_and_labels(spark, TRAINING_ROWS + edge_case_rows))


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    model = SubwordModel(
        rng.normal(size=(16, 3)), rng.normal(size=(3, 2)), rng.normal(size=2)
    )
    bags = SubwordBags(pa.array(["one two two", "", " Üç, one! ", "..."]), 16)
    labels = np.array([1, 0, 0, 1])
    sample_weights = np.array([0.1, 0.2, 0.3, 0.4])

    def compute_loss() -> float:
        return -sample_weights @ np.log(np.abs(1 - labels - model.probabilities(bags)))

    for params, gradient in zip(
        [model.embeddings, model.weights, model.bias],
        model.gradients(bags, labels, sample_weights),
    ):
        for index in np.ndindex(params.shape):
            base_loss = compute_loss()
            params[index] += 1e-7
            assert (compute_loss() - base_loss) / 1e-7 == approx(
                gradient[index], abs=1e-4
            )


def test_flags_unseen_misspellings_with_few_false_positives(model):
    misspelled = [
        f"{random_text(n, 20)} {word}"
        for n, word in enumerate(["bl0ckheaded", "NINCOMPOOPS!", "dunderhed"], 900)
    ]
    assert model.scores(pa.array(misspelled)).min() > 0.5
    assert (
        np.mean(
            model.scores(pa.array([random_text(n, 30) for n in range(1000, 1200)]))
            >= 0.5
        )
        < 0.02
    )


def test_benign_padding_does_not_lower_score_of_short_insult(model):
    padded = [
        f"dunderhead {word}"
        for word in " ".join(text for _, text, _ in TRAINING_ROWS[:50]).split()
    ]
    assert (
        model.scores(pa.array(padded)).min()
        >= model.scores(pa.array(["dunderhead"]))[0]
        > 0.5
    )
    assert model.evidence().min() >= 0


def test_edge_case_scores_depend_only_on_full_text(spark, model):
    long_text = f"{random_text(1, 150_000)} {'nincompoop ' * 20_000}"
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (None, "dunderhead"),
        (4, "dunderhead", None, None),
        (5, long_text),
        (5, long_text),
    ]
    scored_rows = toxicity.score(documents(spark, rows), model).collect()
    assert_rows_equal(
        [row[::2] for row in scored_rows],
        [(1, 0), (2, 0), (3, 0), (None, 1), (4, 1), (5, 1), (5, 1)],
    )
    scores = {row.doc_id: row.score for row in scored_rows}
    assert 0 <= scores[1] == scores[2] == scores[3] and scores[None] == scores[4] <= 1


def test_training_sample_respects_row_and_byte_limits(spark):
    tables = make_docs_and_labels(spark, TRAINING_ROWS)
    assert (
        sorted(
            row.label
            for row in toxicity.sample_training_data(*tables, 10, 10**6).collect()
        )
        == [0] * 5 + [1] * 5
    )
    examples = [
        row[:2] for row in toxicity.sample_training_data(*tables, 1000, 4000).collect()
    ]
    assert 3000 < sum(len(text.encode()) for text, _ in examples) <= 4000
    assert set(examples) <= {row[1:] for row in TRAINING_ROWS}


def test_untrained_model_predicts_non_toxic_and_handles_empty_input(spark):
    model = toxicity.fit(*make_docs_and_labels(spark, []))
    assert (
        toxicity.score(documents(spark, [(1, "dunderhead")]), model).first().predicted
        == 0
    )
    assert toxicity.score(documents(spark, []), model).collect() == []


def test_held_out_sample_has_high_recall_and_low_false_positive_rate(spark, samples):
    data_dir = str(samples / "sf0.1")
    rows = queries.toxicity_scores(spark, data_dir).collect()
    labels = dict(
        queries.table(spark, data_dir, "labels").select("doc_id", "toxic").collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    y_pred, y_true = np.array(
        [
            (row.predicted, labels[row[0]])
            for row in rows
            if row.held_out and row[0] in labels
        ]
    ).T
    assert y_pred[y_true == 1].mean() > 0.9 and y_pred[y_true == 0].mean() < 0.02
