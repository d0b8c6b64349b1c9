"""Test sentiment scorers against hand-computed scores and a pure Python reference implementation."""

import math

import pytest
import regex
from pytest import approx

from tests.comparing import assert_rows_equal
from tests.made_up import LEXICON, MODIFIERS, make_df
from tickerpulse.operators import sentiment, text
from tickerpulse.plans import language
from tickerpulse.plans.inputs import Inputs


def normalize_score(total: float) -> float:
    return round(total / math.sqrt(total * total + 15), 4)


def assert_sentiment_scores(scored_df, expected_totals: dict) -> None:
    assert_rows_equal(
        scored_df.select("body", "sentiment"),
        [(body, normalize_score(total)) for body, total in expected_totals.items()],
    )


@pytest.fixture
def tokenised(spark, words):
    return lambda bodies: text.with_tokens(
        make_df(spark, "body string", zip(bodies)), words.stop_words
    )


def test_sentiment_rules_on_cleaned_text(tokenised, words):
    expected_totals = {
        None: 0,
        "good good bad": 1.9 + 1.9 - 2.5,
        "really bad": -2.5 - 0.293,
        "barely one two good": 1.9 - 0.293 * 0.9,
        "barely one two three good": 1.9,
        "really k x good": 1.9 + 0.293,
        "really never good": 1.9 * -0.74 - 0.293 * 0.95,
        "not very good": 1.9,
        "super good": 1.9,
        "nothing good": -0.5 + 1.9,
        "least good": 1.9 * -0.74,
        "barely meh": -0.1 + 0.293,
    }
    assert_sentiment_scores(
        sentiment.with_sentiment(tokenised(expected_totals), words.rules),
        expected_totals,
    )


def test_idioms_use_leftmost_longest_match(tokenised, words):
    tokens_df = tokenised(
        ["rocket fuel leak", "rocket the fuel, fuel leak rocket", "fuel"]
    )
    scored_df = sentiment.with_idiom_sentiment(
        tokens_df, words.table("sentiment_lexicon")
    )
    expected = [
        (["rocket fuel leak"], 1, -2.0),
        (["rocket fuel", "fuel leak"], 3, 2.8 - 1.4 + 1.2),
        ([], 0, 0),
    ]
    assert_rows_equal(
        scored_df.select("idioms", "hits", "sentiment"),
        [(*row, normalize_score(total)) for *row, total in expected],
    )


def test_sentiment_rules_on_raw_text(spark, words):
    expected_totals = {
        "it is GOOD": 1.9 + 0.733,
        "IT IS GOOD": 1.9,
        "it is VERY bad": -2.5 - 0.293 - 0.733,
        "good!!!!!!": 1.9 + 4 * 0.292,
        "bad??": -2.5 - 2 * 0.18,
        "flat!!!": 0,
        "good but bad": 1.9 * 0.5 - 2.5 * 1.5,
        "isn’t good": 1.9 * -0.74,
        "never so good": 1.9 * 1.25,
        "without doubt good": 1.9,
        "kind of good": 1.9 - 0.293 * 0.95,
        "at least good": 1.9,
        "rocket fuel:)🚀🚀 http://bad.example": 2.8 + 2.0 + 2 * 2.2,
    }
    bodies_df = make_df(spark, "body string", zip(expected_totals))
    lookup_dfs = words.table("sentiment_lexicon"), words.table("sentiment_modifiers")
    assert_sentiment_scores(
        sentiment.with_raw_text_sentiment(bodies_df, *lookup_dfs), expected_totals
    )


def reference_raw_score(body: str | None) -> tuple[float, int]:
    """Return the sentiment score and lexicon hit count, using only the rules the edge-case data can trigger."""
    cleaned_body = regex.sub(r"(?a)http\S+", "", regex.sub(r"(?a)@\S+", "", body or ""))
    raw_tokens = regex.findall(r"\w+(?:['-]\w+)*|:[)/]|\p{So}", cleaned_body)
    tokens = [token.lower() for token in raw_tokens]
    caps_boosts = [
        0.733
        * (token.isupper() and len(token) > 1 and any(map(str.islower, cleaned_body)))
        for token in raw_tokens
    ]
    lexicon = {
        phrase: valence
        for phrase, valence in LEXICON.items()
        if valence and MODIFIERS.get(phrase) != "booster"
    }
    valences, pos = [], 0
    while pos < len(raw_tokens):
        ngrams = (tokens[pos : pos + length] for length in (3, 2, 1))
        phrase = next((words for words in ngrams if " ".join(words) in lexicon), [])
        if phrase:
            valence = lexicon[" ".join(phrase)]
            valence += math.copysign(caps_boosts[pos], valence)
            for prev_pos, weight in zip(range(pos - 1, -1, -1), (1, 0.95, 0.9)):
                modifier_type = MODIFIERS.get(tokens[prev_pos])
                boost = (
                    {"booster": 1, "dampener": -1}.get(modifier_type, 0)
                    * (0.293 + caps_boosts[prev_pos])
                    * weight
                )
                valence += -boost if valence < 0 else boost
                valence *= (
                    -0.74
                    if modifier_type == "negator" or tokens[prev_pos].endswith("n't")
                    else 1
                )
            second_prev_token, prev_token = ["", "", *tokens][pos : pos + 2]
            valence *= (
                -0.74
                if prev_token == "least" and second_prev_token not in ("at", "very")
                else 1
            )
            valence *= (
                (0.5 if pos < tokens.index("but") else 1.5) if "but" in tokens else 1
            )
            valences.append(valence)
        pos += len(phrase) or 1
    total = round(sum(valences), 9)
    exclamation_boost = (
        math.copysign(min(cleaned_body.count("!"), 4) * 0.292, total) if total else 0
    )
    return normalize_score(total + exclamation_boost), len(valences)


def test_raw_text_scores_match_reference_implementation(spark, data_dirs):
    bodies = (
        Inputs(spark, data_dirs["odd"])
        .table("forum_comments")
        .select("seq", "body")
        .collect()
    )
    scored_rows = language.sentiment_raw_text_full(
        spark, str(data_dirs["odd"])
    ).collect()
    expected = [(seq, *reference_raw_score(body)) for seq, body in bodies]
    assert_rows_equal(
        [(row.seq, row.sentiment, row.hits) for row in scored_rows], expected
    )
    for row in scored_rows:
        assert min(row.positive, row.negative, row.neutral) >= 0
        assert row.positive + row.negative + row.neutral == approx(1)


def test_custom_scorer_receives_cleaned_text_and_can_return_none(tokenised):
    def make_scorer():
        return lambda cleaned_text: len(cleaned_text) or None

    scored_df = sentiment.with_custom_sentiment(
        tokenised(["The ZORQ!", "zorq", None]), make_scorer
    )
    assert_rows_equal(
        scored_df.select("final", "sentiment"),
        [("zorq", 4.0), ("zorq", 4.0), ("", None)],
    )


def test_word_balance_scorer_supports_lexicon_over_one_million_words(spark):
    lexicon_df = spark.range(1_000_010).selectExpr(
        "'w' || id AS token", "id % 2 - 0.5 AS valence"
    )
    texts_df = make_df(spark, "final string", [("w1 w1000009 w0 other",)])
    scored_df = sentiment.with_custom_sentiment(
        texts_df, sentiment.make_word_balance_scorer(lexicon_df)
    )
    assert scored_df.first().sentiment == approx(1 / 3)
