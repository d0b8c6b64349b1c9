"""Predefined jobs that apply each corpus operator to a full table in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from tickerpulse.llm import (
    chat,
    exact_dedup,
    html_extraction,
    mixing,
    quality,
    secret_scan,
    sentence_pieces,
    simhash,
    substring_dedup,
    toxicity,
)
from tickerpulse.workspace import make_unique_path


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and whether deduplication retains the document."""
    return exact_dedup.find_duplicate_groups(table(spark, data_dir, "documents"))


def piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode to the original text."""
    return sentence_pieces.encode(
        table(spark, data_dir, "documents"), sentence_pieces.load_model()
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's spans that duplicate 50+ bytes of an earlier one, and a digest of the remaining bytes."""
    return substring_dedup.remove_duplicate_substrings(
        table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
        "spans",
    )


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing site boilerplate."""
    return html_extraction.extract_text(table(spark, data_dir, "pages"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a classifier trained without the labels of a 20% holdout set."""
    docs = table(spark, data_dir, "documents")
    is_held_out = (crc32(col("doc_id").cast("string")) % 5).eqNullSafe(0)
    model = toxicity.fit(docs, table(spark, data_dir, "labels").filter(~is_held_out))
    return toxicity.score(docs, model).select(
        "doc_id", is_held_out.alias("held_out"), "score", "predicted"
    )


def secret_findings(
    spark: SparkSession, data_dir: str, ledger_dir: str | None = None
) -> DataFrame:
    """Locate credentials in each document. Reruns with the same `ledger_dir` scan only new texts.

    The counts and the digest cover the three base rules; `spans` covers all rules.
    """
    scan_results = secret_scan.scan(
        table(spark, data_dir, "documents"),
        ledger_dir or make_unique_path(spark, "secret-ledger"),
    )
    base_kinds = [rule.kind for rule in secret_scan.BASE_RULES]

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def format_findings(findings: Column) -> Column:
        return array_join(
            transform(findings, lambda f: concat_ws(":", f.kind, f.start, f.end)), ","
        )

    return scan_results.select(
        "path.doc_id",
        *[
            size(filter_findings(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ],
        sha2(format_findings(filter_findings(*base_kinds)), 256).alias("base_sha256"),
        format_findings(col("findings")).alias("spans"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the fixed and language/source quality filters."""
    return quality.assess_quality(table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words used from each document in a mix whose source weights cycle through 1, 2 and 3."""
    docs = table(spark, data_dir, "documents")
    return mixing.plan_mix(docs, mixing.assign_cyclic_weights(docs)).usage()


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as training text, with a loss mask over the assistant's words."""
    return chat.format_conversations(table(spark, data_dir, "conversations"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations and parse them back into summaries. A single shuffle sorts the turns for both steps."""
    return chat.parse_and_summarise(
        chat.format_conversations(turns, section_turns=None), in_order=True
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))
