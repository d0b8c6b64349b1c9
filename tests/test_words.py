"""Tests for tokenization and for word lookup tables above and below the inline limit."""

import pytest
from pyspark.sql.functions import col

from tests.comparing import assert_matches_sql, assert_rows_equal
from tests.made_up import make_df
from tickerpulse.operators import sentiment, symbols, text, vocabulary
from tickerpulse.operators.word_table import WordTable
from tickerpulse.plans.inputs import Inputs


def test_preprocess_with_default_stop_words(spark, tmp_path):
    bodies_df = make_df(
        spark,
        "body string",
        [("  @bob Buy GME http://x.y/z now!! don't sell, would BUY",), (None,)],
    )
    cleaned_df = text.preprocess(bodies_df, Inputs(spark, tmp_path).stop_words)
    expected = [("buy gme sell would buy", ["buy", "gme", "sell", "would"]), ("", [])]
    assert_rows_equal(cleaned_df.select("final", "processed_words"), expected)


@pytest.mark.parametrize("size, limit", [(0, 10), (10, 10), (11, 10), (2000, 5000)])
def test_word_table_lookups_match_python_dict(spark, size, limit):
    word_values = {f"w'\"é{i}": i / 3 for i in range(size)}
    table = WordTable(
        make_df(
            spark, "word string, value double", [*word_values.items(), (None, 1.0)]
        ),
        limit,
    )
    token_lists = [
        [],
        ["unknown", ""],
        [f"w'\"é{i}" for i in (3, 1999, 3, 10, 2000)],
    ] * 2
    df = make_df(spark, "words array<string>", zip(token_lists))
    for method, output_col in (
        (table.look_up, "values"),
        (table.keep_known, "known"),
        (table.drop_known, "unknown"),
    ):
        df = method(df, col("words"), output_col)
    assert table.is_small == (size <= limit)
    assert df.count() == len(token_lists)
    for row in df.collect():
        assert row["values"] == [word_values.get(word) for word in row.words]
        assert row.known == [word for word in row.words if word in word_values]
        assert row.unknown == [word for word in row.words if word not in word_values]


def test_mentions_are_identical_for_inlined_and_joined_lookups(spark, data_dirs):
    inputs = Inputs(spark, data_dirs["odd"])
    rules = sentiment.build_scoring_rules(
        inputs.table("sentiment_lexicon"),
        inputs.table("sentiment_modifiers"),
        inline_limit=2,
    )
    tokenized_df = text.with_tokens(
        inputs.records(),
        text.build_stop_word_lookup(inputs.table("stop_words"), inline_limit=2),
    )
    with_tickers_df = symbols.with_tickers(
        tokenized_df,
        symbols.build_ticker_lookup(inputs.table("ticker_symbols"), inline_limit=2),
    )
    assert_rows_equal(
        sentiment.with_sentiment(with_tickers_df, rules),
        inputs.deliveries(tickers=True, scored=True),
    )


def test_valence_propagation_is_independent_of_inline_limit(spark, data_dirs):
    inputs = Inputs(spark, data_dirs["odd"])
    valences_df = vocabulary.propagate_valences(
        inputs.current_comments(), inputs.table("sentiment_lexicon"), inline_limit=10
    )
    assert_matches_sql(valences_df, "lexicon_propagation", data_dirs["odd"])


def test_joined_lookup_on_stream_raises_error_suggesting_per_batch_use(
    spark, data_dirs
):
    inputs = Inputs(spark, data_dirs["odd"])
    bodies_df = inputs.comment_topic.stream().select(
        col("value").cast("string").alias("body")
    )
    with pytest.raises(ValueError, match="more than 2 entries.*each delivery"):
        text.with_tokens(
            bodies_df,
            text.build_stop_word_lookup(inputs.table("stop_words"), inline_limit=2),
        )
