"""Sentiment scoring of raw text with VADER's social-media heuristics (Hutto and Gilbert, ICWSM 2014).

These rules rely on features that cleaning removes: capitalisation, punctuation, emoticons, "but" and "not".
"""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    element_at,
    get,
    greatest,
    least,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    replace,
    sequence,
    struct,
    upper,
    when,
)

from tickerpulse.functions import polarity
from tickerpulse.functions.polarity import (
    BOOST,
    BOOST_BY_DISTANCE,
    LEAST,
    NEGATION_FACTOR,
    boost_valence,
)

# VADER constants: the boosts for all caps, per exclamation mark (up to four) and per question mark
# (two or three, flat above that); the weights before and after "but"; and the "never so" factor.
ALL_CAPS_BOOST = 0.733
EXCLAMATION_BOOST = 0.292
MAX_EXCLAMATIONS = 4
QUESTION_BOOST = 0.18
MAX_QUESTION_BOOST = 0.96
BEFORE_BUT_FACTOR = 0.5
AFTER_BUT_FACTOR = 1.5
NEVER_SO_FACTOR = 1.25

# Matches a word (including inner apostrophes and hyphens), an emoticon, or a single emoji.
_TOKEN = r"[\p{L}\p{N}_]++(?:['-][\p{L}\p{N}_]++)*+|[:;=]['-]?(?:[()\[\]/|]|[DPp]\b)|</?3(?!\d)|\p{So}"


class TextContext(NamedTuple):
    """Columns that describe one text. The first three are arrays with one element per token."""

    typed: Column
    lowered: Column
    modifier_kinds: Column
    has_lower_case: Column
    # Index of the first "but", or -1 if there is none.
    first_but: Column

    def emphasis(self, position: Column) -> Column:
        """Return the all-caps boost if the word at `position` is uppercase in a mixed-case text, otherwise 0."""
        word = get(self.typed, position)
        is_all_caps = (
            (word != get(self.lowered, position))
            & (length(word) > 1)
            & (upper(word) == word)
        )
        return when(is_all_caps & self.has_lower_case, ALL_CAPS_BOOST).otherwise(0.0)


def tokenize_raw(text: Column | str) -> Column:
    """Tokenize text into words, emoticons and emoji, preserving case."""
    return regexp_extract_all(replace(text, lit("’"), lit("'")), lit(_TOKEN), 0)


def valence_in_context(match: Column, context: TextContext) -> Column:
    """Return the valence of a match from `polarity.leftmost_matches` after applying all context rules."""
    position = match["place"]

    def apply_modifier(valence: Column, distance: Column) -> Column:
        weight = element_at(lit(list(BOOST_BY_DISTANCE)), distance)
        return boost_valence(
            valence, _boost(context, position - distance) * weight
        ) * _negation_factor(context, position - distance)

    distances = sequence(lit(1), lit(len(BOOST_BY_DISTANCE)))
    adjusted = aggregate(
        distances,
        boost_valence(match["valence"], context.emphasis(position)),
        apply_modifier,
    )
    two_before = coalesce(get(context.lowered, position - 2), lit(""))
    negated_by_least = (get(context.lowered, position - 1) == LEAST) & ~two_before.isin(
        "at", "very"
    )
    but_factor = (
        when(context.first_but < 0, 1.0)
        .when(position < context.first_but, BEFORE_BUT_FACTOR)
        .otherwise(AFTER_BUT_FACTOR)
    )
    return (
        adjusted * when(negated_by_least, NEGATION_FACTOR).otherwise(1.0) * but_factor
    )


def punctuation_emphasis(text: Column) -> Column:
    """Return the sentiment boost from exclamation and question marks."""
    exclamations, questions = (
        octet_length(text) - octet_length(replace(text, lit(mark))) for mark in "!?"
    )
    question_boost = (
        when(questions < 2, 0.0)
        .when(questions > 3, MAX_QUESTION_BOOST)
        .otherwise(questions * QUESTION_BOOST)
    )
    return (
        least(exclamations, lit(MAX_EXCLAMATIONS)) * EXCLAMATION_BOOST + question_boost
    )


def scores(valences: Column, emphasis: Column, neutral_count: Column) -> Column:
    """Return a struct of `sentiment` in [-1, 1] and the text's `positive`, `negative` and `neutral` proportions."""

    def build_accumulator(total: Column, positive: Column, negative: Column) -> Column:
        return struct(
            total.alias("total"), positive.alias("positive"), negative.alias("negative")
        )

    def add_valence(acc: Column, valence: Column) -> Column:
        return build_accumulator(
            acc["total"] + valence,
            acc["positive"] + when(valence > 0, 1 + valence).otherwise(0.0),
            acc["negative"] + when(valence < 0, 1 - valence).otherwise(0.0),
        )

    def compute_scores(acc: Column) -> Column:
        # Opposite valences may leave a floating-point residual, which must not trigger the emphasis.
        positive_boost, negative_boost = (
            when(acc["total"] * sign > 1e-9, emphasis).otherwise(0.0)
            for sign in (1, -1)
        )
        positive = acc["positive"] + positive_boost
        negative = acc["negative"] + negative_boost
        denominator = greatest(positive + negative + neutral_count, lit(1.0))
        return struct(
            polarity.normalise(acc["total"] + positive_boost - negative_boost).alias(
                "sentiment"
            ),
            (positive / denominator).alias("positive"),
            (negative / denominator).alias("negative"),
            (1 - (positive + negative) / denominator).alias("neutral"),
        )

    return aggregate(
        valences,
        build_accumulator(lit(0.0), lit(0.0), lit(0.0)),
        add_valence,
        compute_scores,
    )


def _boost(context: TextContext, position: Column) -> Column:
    kind = get(context.modifier_kinds, position)
    boost = BOOST + context.emphasis(position)
    is_kind_of = get(context.lowered, position).isin("kind", "sort") & (
        get(context.lowered, position + 1) == "of"
    )
    return (
        when(kind == "booster", boost)
        .when((kind == "dampener") | is_kind_of, -boost)
        .otherwise(0.0)
    )


def _negation_factor(context: TextContext, position: Column) -> Column:
    word = get(context.lowered, position)
    next_word = get(context.lowered, position + 1)
    is_negator = (
        (get(context.modifier_kinds, position) == "negator")
        | word.endswith("n't")
        | word.isin("no", "nor", "cannot")
    )
    return (
        when((word == "never") & next_word.isin("so", "this"), NEVER_SO_FACTOR)
        .when((word == "without") & (next_word == "doubt"), 1.0)
        .when(is_negator, NEGATION_FACTOR)
        .otherwise(1.0)
    )
