"""Lexicon-based sentiment scoring of cleaned text, based on VADER (Hutto and Gilbert, ICWSM 2014).

The functions take an array with one entry per word (null for out-of-lexicon words)
and aggregate it within the row.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    concat,
    element_at,
    get,
    lit,
    rint,
    sequence,
    sqrt,
    struct,
    transform,
    try_element_at,
    when,
)

# VADER constants: the booster increment, its weight at one, two and three words before the
# modified word, the negation factor, and the normalisation constant.
BOOST = 0.293
BOOST_BY_DISTANCE = (1.0, 0.95, 0.9)
NEGATION_FACTOR = -0.74
ALPHA = 15
# Negates the next word, although it is not listed as a modifier.
LEAST = "least"

# Scores with an absolute value below this threshold are neutral.
NEUTRAL_THRESHOLD = 0.05


def normalise(total: Column) -> Column:
    """Normalise a sum of valences to [-1, 1], rounded to four decimals."""
    # Avoid `F.round()`, which converts every double to a decimal string. Adding zero turns -0.0 into 0.0.
    return rint(total / sqrt(total * total + ALPHA) * 10_000) / 10_000 + 0.0


def classify_sentiment(sentiment: Column) -> Column:
    """Classify a score as positive (1), negative (-1) or neutral (0)."""
    return (
        when(sentiment >= NEUTRAL_THRESHOLD, 1)
        .when(sentiment <= -NEUTRAL_THRESHOLD, -1)
        .otherwise(0)
    )


def boost_valence(valence: Column, amount: Column) -> Column:
    """Move a valence away from zero by `amount`; a negative amount dampens it."""
    return valence + when(valence < 0, -amount).otherwise(amount)


def word_effect(word: Column, valence: Column, modifier_kind: Column) -> Column:
    """Return a struct of a word's effect on the score, given its nullable lexicon valence and modifier kind.

    `valence` is the word's own contribution. `boost` and `factor` apply to each of the next three words, and
    `next_factor` only to the next one. Words in the lexicon do not modify other words.
    """
    boost = when(modifier_kind == "booster", BOOST).when(
        modifier_kind == "dampener", -BOOST
    )
    can_modify = valence.isNull()
    return struct(
        when(boost.isNull(), valence).alias("valence"),
        coalesce(when(can_modify, boost), lit(0.0)).alias("boost"),
        when(can_modify & (modifier_kind == "negator"), NEGATION_FACTOR)
        .otherwise(1.0)
        .alias("factor"),
        when(can_modify & (word == LEAST), NEGATION_FACTOR)
        .otherwise(1.0)
        .alias("next_factor"),
    )


def rule_score(effects: Column) -> Column:
    """Score an array of `word_effect` structs, applying boosters, dampeners and negation."""

    def adjust_valence(effect: Column, position: Column) -> Column:
        def apply_modifier(valence: Column, distance: Column) -> Column:
            preceding = get(effects, position - distance)
            boost = preceding["boost"] * element_at(
                lit(list(BOOST_BY_DISTANCE)), distance
            )
            return when(preceding.isNull(), valence).otherwise(
                boost_valence(valence, boost) * preceding["factor"]
            )

        distances = sequence(lit(1), lit(len(BOOST_BY_DISTANCE)))
        adjusted = aggregate(distances, effect["valence"], apply_modifier)
        previous_factor = coalesce(get(effects, position - 1)["next_factor"], lit(1.0))
        return when(effect["valence"].isNull(), 0.0).otherwise(
            adjusted * previous_factor
        )

    return array_sum(transform(effects, adjust_valence), finish=normalise)


def array_sum(
    values: Column, finish: Callable[[Column], Column] | None = None
) -> Column:
    """Sum an array of doubles from left to right (0 if empty), then apply `finish` if given."""
    return aggregate(values, lit(0.0), lambda acc, value: acc + value, finish)


def leftmost_matches(words: Column, candidates: Column) -> Column:
    """Return the leftmost-longest, non-overlapping phrase matches in `words`, with their start index in `place`.

    `candidates` holds, for each word, the phrases that start with it, longest first, as structs of `phrase`,
    `words` (the word count) and `valence`.
    """

    def find_longest_match(phrases: Column, position: Column) -> Column:
        def is_match(entry: Column) -> Column:
            ngram = array_join(F.slice(words, position + 1, entry["words"]), " ")
            return (entry["words"] == 1) | (ngram == entry["phrase"])

        longest = get(F.filter(phrases, is_match), 0)
        return when(
            phrases.isNotNull(), struct(longest.alias("entry"), position.alias("place"))
        )

    def append_if_no_overlap(acc: Column, candidate: Column) -> Column:
        previous = try_element_at(acc, lit(-1))
        overlaps = candidate["place"] < previous["place"] + previous["words"]
        match = candidate["entry"].withField("place", candidate["place"])
        return when(overlaps, acc).otherwise(concat(acc, array(match)))

    matches = F.filter(
        transform(candidates, find_longest_match),
        lambda candidate: candidate["entry"].isNotNull(),
    )
    initial = array().cast(
        "array<struct<words int, phrase string, valence double, place int>>"
    )
    return aggregate(matches, initial, append_if_no_overlap)
