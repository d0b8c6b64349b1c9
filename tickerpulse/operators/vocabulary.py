"""Vocabulary analysis: token frequencies, term associations and ambiguous ticker matches."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    get,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    size,
    sort_array,
    transform,
    try_divide,
    upper,
    when,
)

from tickerpulse.functions import text
from tickerpulse.functions.aggregates import count_rows
from tickerpulse.functions.polarity import array_sum, classify_sentiment
from tickerpulse.operators.frames import top_per_group
from tickerpulse.operators.text import explode_distinct_words
from tickerpulse.operators.word_table import INLINE_LIMIT, WordTable, with_word_sums
from tickerpulse.workspace import materialize

LABELS = (-1, 0, 1)


def count_tokens(
    comments: DataFrame, listings: DataFrame, lexicon: DataFrame
) -> DataFrame:
    """Count each token in the current comments, and add its valence and a listed-ticker flag."""
    # In a sorted array, a token's first occurrence is the one that differs from the previous element.
    occurrences = (
        comments.select("author", "created_est", sort_array("tokens").alias("sorted"))
        .select("*", posexplode("sorted").alias("place", "token"))
        .withColumn(
            "is_first", ~col("token").eqNullSafe(get("sorted", col("place") - 1))
        )
    )
    counts = occurrences.groupBy("token").agg(
        count_rows("occurrences"),
        count_if("is_first").alias("comments"),
        count_distinct("author").alias("authors"),
        F.min("created_est").alias("first_seen"),
    )
    flagged = _with_membership_flag(
        counts, "token", listings.select("ticker"), "listed"
    )
    return flagged.join(lexicon.select("token", "valence"), "token", "left")


def with_terms(comments: DataFrame, ticker_lookup: WordTable) -> DataFrame:
    """Add `terms`: the distinct tokens, excluding single characters, numbers and listed tickers."""
    candidates = F.filter(
        array_distinct("tokens"), lambda word: (length(word) > 1) & word.rlike(r"\D")
    )
    return ticker_lookup.drop_known(comments, candidates, "terms")


def find_top_terms(
    comments: DataFrame, ticker_lookup: WordTable, top_n: int = 10, min_support: int = 3
) -> DataFrame:
    """Return each ticker's top terms, favoring those that often co-occur with it and rarely appear without it."""
    comment_terms = materialize(
        with_terms(comments, ticker_lookup).select("tickers", "terms")
    )
    doc_freq = (
        comment_terms.select(explode("terms").alias("term"))
        .groupBy("term")
        .agg(count_rows("term_comments"))
    )
    weighted = (
        explode_distinct_words(comment_terms, "tickers", "ticker")
        .select("ticker", explode("terms").alias("term"))
        .groupBy("ticker", "term")
        .agg(count_rows("together"))
        .filter(col("together") >= min_support)
        .join(doc_freq, "term")
        .withColumn(
            "weight",
            col("together").cast("double") * col("together") / col("term_comments"),
        )
    )
    return top_per_group(weighted, ["ticker"], [desc("weight"), "term"], top_n).select(
        "ticker", "position", "term", "together", "term_comments", "weight"
    )


def count_symbol_usage(
    comments: DataFrame, listings: DataFrame, stop_words: DataFrame
) -> DataFrame:
    """Count the comments using each listed or cashtagged word in any form, as a cashtag and in uppercase."""
    cashtags = regexp_extract_all("prose", lit(r"\$([A-Za-z]{1,5})(?!\w)"))
    forms = {
        "comments": col("written"),
        "tagged_comments": when(col("prose").contains("$"), cashtags),
        "upper_comments": F.filter("written", lambda word: word == upper(word)),
    }
    word_sets = array(
        *[
            array_distinct(transform(words, lambda word: lower(word)))
            for words in forms.values()
        ]
    )
    counts = (
        comments.select(text.strip_handles_and_links("body").alias("prose"))
        .withColumn("written", text.split_words("prose", keep_case=True))
        .select(posexplode(word_sets).alias("form", "words"))
        .select("form", explode("words").alias("word"))
        .groupBy("word")
        .agg(
            *[
                count_if(col("form") == index).alias(name)
                for index, name in enumerate(forms)
            ]
        )
    )
    relevant = _with_membership_flag(
        counts, "word", listings.select("ticker"), "listed"
    ).filter(col("listed") | (col("tagged_comments") > 0))
    return _with_membership_flag(
        relevant, "word", stop_words.select(lower("word")), "stop_word"
    )


def propagate_valences(
    comments: DataFrame,
    lexicon: DataFrame,
    num_iter: int = 5,
    min_comments: int = 5,
    inline_limit: int = INLINE_LIMIT,
) -> DataFrame:
    """Estimate valences for out-of-lexicon words by propagating them from co-occurring lexicon words.

    Each iteration assigns every comment the mean value of its distinct words, then assigns every unknown word
    the mean value of the comments that contain it.
    """
    lookup = WordTable(
        lexicon.select(col("token").alias("word"), col("valence").alias("value")),
        inline_limit,
    )
    words_df = comments.select(
        text.drop_single_char_words(array_distinct("tokens")).alias("words")
    )
    annotated = lookup.drop_known(
        lookup.look_up(words_df, col("words"), "values"), col("words"), "unknown"
    )
    texts = materialize(
        annotated.select(
            monotonically_increasing_id().alias("text_id"),
            "unknown",
            size("words").alias("size"),
            array_sum(array_compact("values")).alias("known_sum"),
        )
    )

    def compute_word_means(sums: DataFrame) -> DataFrame:
        means = sums.select(
            "unknown",
            try_divide(col("known_sum") + col("unknown_sum"), "size").alias("mean"),
        )
        occurrences = means.select(explode("unknown").alias("word"), "mean")
        return materialize(
            occurrences.groupBy("word").agg(
                count_rows("comments"), avg("mean").alias("value")
            )
        )

    valences = compute_word_means(texts.withColumn("unknown_sum", lit(0.0)))
    for _ in range(num_iter - 1):
        valences = compute_word_means(
            with_word_sums(texts, "unknown", valences, "unknown_sum", inline_limit)
        )
    return valences.filter(col("comments") >= min_comments).toDF(
        "token", "comments", "valence"
    )


def with_labels(
    comments: DataFrame, labels: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join `label` and `fold` onto the comments that have a valid human-assigned label."""
    valid_labels = labels.filter(col("label").isin(*LABELS)).select(
        col("comment_id").alias("id"), "label", "fold"
    )
    return comments.join(valid_labels, "id", how)


def build_confusion_matrix(comments: DataFrame, labels: DataFrame) -> DataFrame:
    """Build the confusion matrix of human labels against predicted `sentiment` classes. It always has nine rows."""
    all_cells = (
        comments.sparkSession.range(1)
        .select(explode(lit(list(LABELS))).alias("label"))
        .select("label", explode(lit(list(LABELS))).alias("predicted"))
    )
    cell_counts = (
        with_labels(comments, labels)
        .select("label", classify_sentiment(col("sentiment")).alias("predicted"), "id")
        .unionByName(all_cells, allowMissingColumns=True)
        .groupBy("label", "predicted")
        .agg(count("id").alias("comments"))
    )
    return cell_counts.withColumns(
        {
            f"share_of_{axis}": try_divide(
                "comments", F.sum("comments").over(Window.partitionBy(axis))
            )
            for axis in ("label", "predicted")
        }
    )


def _with_membership_flag(
    df: DataFrame, join_key: str, members: DataFrame, flag_col: str
) -> DataFrame:
    flagged_members = members.toDF(join_key).distinct().withColumn(flag_col, lit(True))
    return df.join(flagged_members, join_key, "left").fillna(False, flag_col)
