"""Sentiment scoring for tokenised comments, using a lexicon DataFrame of `token` and `valence`."""

from collections.abc import Callable, Iterator

import pandas as pd
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_min,
    array_position,
    coalesce,
    col,
    collect_list,
    length,
    lit,
    lower,
    pandas_udf,
    signum,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from tickerpulse.functions import polarity, raw_polarity
from tickerpulse.functions.text import strip_handles_and_links, drop_single_char_words
from tickerpulse.operators.frames import with_columns_once
from tickerpulse.operators.word_table import INLINE_LIMIT, WordTable
from tickerpulse.workspace import materialize

Scorer = Callable[[str], float | None]
# Either the result of `build_scoring_rules` or a factory for a custom scorer.
Scoring = WordTable | Callable[[], Scorer]


def build_scoring_rules(
    lexicon: DataFrame, modifiers: DataFrame, inline_limit: int = INLINE_LIMIT
) -> WordTable:
    """Build the lookup table for `with_sentiment` from a lexicon and its boosters, dampeners and negators."""
    least_token = lexicon.sparkSession.range(1).select(
        lit(polarity.LEAST).alias("token")
    )
    effect = polarity.word_effect(col("token"), F.max("valence"), F.max("kind"))
    entries = (
        lexicon.unionByName(modifiers, allowMissingColumns=True)
        .unionByName(least_token, allowMissingColumns=True)
        .groupBy("token")
        .agg(effect.alias("value"))
    )
    return WordTable(entries.withColumnRenamed("token", "word"), inline_limit)


def with_sentiment(
    comments: DataFrame, rules: WordTable, only_where: Column | None = None
) -> DataFrame:
    """Add `sentiment`, from -1 to 1, using the valences of `tokens`, each adjusted by the three preceding words.

    If `only_where` is given, rows that do not match it skip scoring and get 0.
    """
    words = drop_single_char_words("tokens")
    if only_where is not None:
        words = when(only_where, words).otherwise(array())
    with_effects = rules.look_up(comments, words, "effects")
    return with_effects.withColumn(
        "sentiment", polarity.rule_score(col("effects"))
    ).drop("effects")


def with_plain_sentiment(comments: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Score comments by valence alone and include a breakdown of the score.

    Adds `hits`, `positive_sum`, `negative_sum`, the `strongest` word and `sentiment`.
    """
    lookup = WordTable(
        lexicon.select(
            col("token").alias("word"), struct("token", "valence").alias("value")
        )
    )
    with_hits = lookup.look_up(comments, drop_single_char_words("tokens"), "found")
    hits = col("found")
    strength_keys = transform(
        hits,
        lambda hit: struct(
            (-F.abs(hit["valence"])).alias("rank"), hit["token"].alias("word")
        ),
    )
    return (
        with_hits.withColumn("found", array_compact(hits))
        .withColumns(
            {
                "hits": size(hits).cast("bigint"),
                "positive_sum": polarity.array_sum(
                    F.filter(hits["valence"], lambda value: value > 0)
                ),
                "negative_sum": polarity.array_sum(
                    F.filter(hits["valence"], lambda value: value < 0)
                ),
                "strongest": array_min(strength_keys)["word"],
            }
        )
        .withColumn(
            "sentiment", polarity.normalise(col("positive_sum") + col("negative_sum"))
        )
        .drop("found")
    )


def with_phrase_matches(df: DataFrame, words_col: str, lexicon: DataFrame) -> DataFrame:
    """Add `matches`: the leftmost-longest, non-overlapping lexicon matches in the array `words_col`."""
    phrase_words = split("token", " ")
    entry = struct(
        size(phrase_words).alias("words"), col("token").alias("phrase"), "valence"
    )
    by_first_word = lexicon.groupBy(phrase_words[0].alias("word")).agg(
        sort_array(collect_list(entry), asc=False).alias("value")
    )
    with_candidates = WordTable(by_first_word).look_up(df, col(words_col), "matches")
    return with_candidates.withColumn(
        "matches", polarity.leftmost_matches(col(words_col), col("matches"))
    )


def with_idiom_sentiment(comments: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Add `idioms`, `hits` and `sentiment`, using each idiom's valence instead of those of its individual words."""
    matched = with_phrase_matches(
        comments, "tokens", lexicon.where(length("token") > 1)
    )
    return (
        matched.withColumns(
            {
                "idioms": F.filter("matches", lambda match: match["words"] > 1)[
                    "phrase"
                ],
                "hits": size("matches").cast("bigint"),
                "total": polarity.array_sum(col("matches.valence")),
            }
        )
        .withColumn("sentiment", polarity.normalise(col("total")))
        .drop("matches", "total")
    )


def with_raw_text_sentiment(
    comments: DataFrame, lexicon: DataFrame, modifiers: DataFrame
) -> DataFrame:
    """Score the raw `body` with all the rules in `functions.raw_polarity`.

    Adds `sentiment`, the text's `positive`, `negative` and `neutral` proportions, and the number of `hits`.
    """
    modifier_lookup = WordTable(
        modifiers.select(col("token").alias("word"), col("kind").alias("value"))
    )
    scoring_lexicon = lexicon.where(col("valence") != 0).join(
        modifiers.where(col("kind") != "negator"), "token", "left_anti"
    )
    tokenised = (
        comments.withColumn("prose", coalesce(strip_handles_and_links("body"), lit("")))
        .withColumn("typed", raw_polarity.tokenize_raw("prose"))
        .withColumn("lowered", transform("typed", lambda word: lower(word)))
    )
    matched = with_phrase_matches(
        modifier_lookup.look_up(tokenised, col("lowered"), "kinds"),
        "lowered",
        scoring_lexicon,
    )
    context = raw_polarity.TextContext(
        *map(col, ("typed", "lowered", "kinds", "calm", "first_but"))
    )
    with_valences = matched.withColumns(
        {
            "calm": col("prose").rlike(r"\p{Ll}"),
            "first_but": array_position("lowered", "but") - 1,
        }
    ).withColumns(
        {
            "valences": transform(
                "matches", lambda match: raw_polarity.valence_in_context(match, context)
            ),
            "emphasis": raw_polarity.punctuation_emphasis(col("prose")),
            "unmatched": size("typed") - polarity.array_sum(col("matches.words")),
        }
    )
    scores = raw_polarity.scores(col("valences"), col("emphasis"), col("unmatched"))
    return with_columns_once(with_valences, scores=scores).select(
        *comments.columns, "scores.*", size("matches").cast("bigint").alias("hits")
    )


def with_custom_sentiment(
    comments: DataFrame, make_scorer: Callable[[], Scorer]
) -> DataFrame:
    """Add `sentiment` by applying a custom scorer to the `final` text of a batch or streaming DataFrame.

    `make_scorer` runs once per task, so it may load a model. The scorer it returns is called once per
    distinct text in each Arrow batch, and never with a null.
    """

    @pandas_udf("float")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scorer = make_scorer()
        for texts in batches:
            scores = {text: scorer(text) for text in set(texts)}
            yield pd.Series([scores[text] for text in texts], dtype="float32")

    return comments.withColumn("sentiment", score(coalesce("final", lit(""))))


def score_sentiment(comments: DataFrame, scoring: Scoring) -> DataFrame:
    """Add `sentiment` to comments with `tokens` and `final`, using lexicon rules or a custom scorer."""
    return (
        with_sentiment if isinstance(scoring, WordTable) else with_custom_sentiment
    )(comments, scoring)


def make_word_balance_scorer(lexicon: DataFrame) -> Callable[[], Scorer]:
    """Return a scorer factory for `with_custom_sentiment` based on counts of positive and negative words.

    The score is (positive - negative) / (positive + negative). Each task loads the lexicon from shared
    storage, as it would a model.
    """
    signs = materialize(
        lexicon.where(col("valence") != 0).select(
            "token", signum("valence").alias("sign")
        )
    )
    paths = [path.replace("s3a:", "s3:", 1) for path in signs.inputFiles()]

    def make_scorer() -> Scorer:
        sign_by_token = {}
        for path in paths:
            sign_by_token.update(
                zip(
                    *pq.read_table(path, columns=["token", "sign"]).to_pydict().values()
                )
            )

        def score_text(text: str) -> float | None:
            matched_signs = [
                sign_by_token[word] for word in text.split() if word in sign_by_token
            ]
            return sum(matched_signs) / len(matched_signs) if matched_signs else None

        return score_text

    return make_scorer
