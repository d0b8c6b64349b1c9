"""Keep the stored mentions table in sync with rescored, edited and deleted comments."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, struct, when

from tickerpulse.operators import symbols
from tickerpulse.operators.comments import get_latest_versions
from tickerpulse.sources.tables import Table
from tickerpulse.workspace import materialize

MENTION_COLUMNS = (
    "id",
    "ticker",
    "author",
    "created_est",
    "score",
    "occurrences",
    "sentiment",
)


def merge_deliveries(table: Table, deliveries: DataFrame) -> None:
    """Replace all stored mentions of each delivered comment with those from its latest version.

    `deliveries` must include tickers and sentiment, and be newer than the table's source data. Only daily
    partitions that lose or gain a row are rewritten. The merge is idempotent.
    """
    updates = materialize(
        get_latest_versions(deliveries).select(
            "id", "author", "created_est", "score", "tickers", "sentiment"
        )
    )
    new_mentions = symbols.mentions(updates).select(*MENTION_COLUMNS)
    stale_mentions = table.read().join(updates, "id", "left_semi")
    table.rewrite(
        table.partitions_of(new_mentions.unionByName(stale_mentions)),
        lambda existing: existing.join(updates, "id", "left_anti").unionByName(
            new_mentions
        ),
    )


def diff_mentions(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare two snapshots, returning each mention's change type as `action` and its old and new score and sentiment."""
    join_keys = list(MENTION_COLUMNS[:2])
    values = struct(*MENTION_COLUMNS[2:])
    joined = before.select(*join_keys, values.alias("old")).join(
        after.select(*join_keys, values.alias("new")), join_keys, "full"
    )
    action = (
        when(isnull("old"), "inserted")
        .when(isnull("new"), "deleted")
        .when(col("old").eqNullSafe(col("new")), "kept")
        .otherwise("updated")
    )
    diff_cols = [
        col(side)[name].alias(f"{side}_{name}")
        for name in ("score", "sentiment")
        for side in ("old", "new")
    ]
    return joined.select(*join_keys, action.alias("action"), *diff_cols)
