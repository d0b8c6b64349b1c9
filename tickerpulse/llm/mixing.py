"""Mix sources to target weights using Sainte-Laguë apportionment of fixed-size token blocks.

Tokens are words in this module. Each source's documents are concatenated in a seeded order, repeated once per
allowed epoch, and split into fixed-size blocks. Block n of a source (zero-based) has the quotient target / (2n + 1),
and the output slots (seats) go to the highest quotients. Consecutive seats form a shard. Every source therefore has
a whole number of blocks in every shard, and any prefix of the shards preserves the proportions. Seeded sampling then
selects the blocks that fill each shard's quota.

All steps are range-partitioned sorts and joins on rows without text. No source has to fit in a single task, and
there is no limit on the number of sources.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tickerpulse.llm.columns import (
    unique_column_name,
    integer_divide,
    text_or_empty,
    words,
)
from tickerpulse.llm.skew import broadcast_or_salted_join, with_prefix_sums
from tickerpulse.workspace import materialize

BLOCK_TOKENS = 2048
_MIN_BLOCKS = 20_000


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan for a data mix. `origin` wraps the source in a struct to give a null-safe join key."""

    layout: DataFrame
    seats: DataFrame
    block_tokens: int
    max_epochs: int
    seed: int

    def quotas(self) -> DataFrame:
        """Return the number of `blocks` per `shard` and `source`."""
        return self.seats.groupBy("shard", "origin.source").agg(
            count("*").alias("blocks")
        )

    def pieces(self) -> DataFrame:
        """Return one span per `shard`, `block` and document, with its zero-based `first_word` and length in `words`."""
        return self._pieces().select(
            "shard", "origin.source", "block", "doc_id", "epoch", "first_word", "words"
        )

    def usage(self) -> DataFrame:
        """Return `doc_id`, `size`, `source_size`, `target`, `taken`, `source` and `shards` for each input row.

        `taken` is the number of the document's words in the selected blocks, including repeats.
        """
        join_keys = ["origin", "offset", "size"]
        shards = sort_array(collect_set("shard")).alias("shards")
        doc_usage = (
            self._pieces()
            .groupBy(*join_keys)
            .agg(F.sum("words").alias("taken"), shards)
        )
        return self.layout.join(doc_usage, join_keys, "left").select(
            "doc_id",
            "size",
            "source_size",
            "target",
            coalesce("taken", lit(0)).alias("taken"),
            "origin.source",
            coalesce("shards", array()).alias("shards"),
        )

    def documents(self, docs: DataFrame) -> DataFrame:
        """Return the sampled `docs` with all their columns, repeated once per occurrence in the mix.

        Texts are never split: the document in which a source's last block ends is included if more than half of it
        is sampled. Duplicate rows are selected together. Each row needs only two per-source values, so no text is
        shuffled as long as the source table is small enough to broadcast.
        """
        allocations = self.seats.groupBy("origin").agg(
            (count("*") * self.block_tokens).alias("tokens")
        )
        num_sources = allocations.count()
        is_in_last_epoch = 2 * col("offset") + col("size") < 2 * (
            col("tokens") % col("source_size")
        )
        cutoff = struct(
            F.max(integer_divide(col("tokens"), col("source_size"))).alias("epochs"),
            F.max(when(is_in_last_epoch, col("draw"))).alias("last_draw"),
        )
        origin_col = unique_column_name(docs, "origin")
        cutoff_col = unique_column_name(docs, "extent")
        allocated_docs = broadcast_or_salted_join(
            self.layout, allocations, "origin", ["draw"], num_sources
        ).filter("tokens > 0")
        cutoffs = materialize(
            allocated_docs.groupBy("origin").agg(cutoff.alias("reach"))
        ).toDF(origin_col, cutoff_col)
        extra_copy = when(
            _sampling_hash(self.seed) <= col(cutoff_col)["last_draw"], 1
        ).otherwise(0)
        copies = array_repeat(
            lit(0), (col(cutoff_col)["epochs"] + extra_copy).cast("int")
        )
        joined = broadcast_or_salted_join(
            docs.withColumn(origin_col, _source_join_key()),
            cutoffs,
            origin_col,
            ["doc_id"],
            num_sources,
        )
        return joined.withColumn(cutoff_col, explode(copies)).drop(
            origin_col, cutoff_col
        )

    def _pieces(self) -> DataFrame:
        sort_hash = xxhash64(lit(self.seed), "origin", "bid")
        selected = with_prefix_sums(
            self.seats, [sort_hash, "bid"], {"block": lit(1)}, within=["origin"]
        )
        start = col("start")
        end = col("end")
        block_start = col("block") * self.block_tokens
        overlapping_blocks = sequence(
            integer_divide(start, self.block_tokens),
            integer_divide(end - 1, self.block_tokens),
        )
        span_start = greatest(start, block_start)
        span_end = least(end, block_start + self.block_tokens)
        # Force a sort-merge join: `seats` grows with the corpus, but compresses so well that Spark would broadcast it.
        return (
            _explode_epochs(self.layout, self.max_epochs)
            .withColumn("block", explode(overlapping_blocks))
            .join(selected.hint("merge"), ["origin", "block"])
            .withColumns(
                {"first_word": span_start - start, "words": span_end - span_start}
            )
        )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    sample_ratio: float = 1.0,
    max_epochs: int = 3,
    block_tokens: int | None = None,
    shard_blocks: int = 4096,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of `sample_ratio` times the word count of `docs`, using a table of `source` and `weight`.

    Each source's target is capped at `max_epochs` times its size, and the excess is redistributed by weight. Blocks
    contain `block_tokens` words: 2048 by default, or fewer if the mix would have under 20,000 blocks.

    A null source is treated as a regular source. Sources without a positive weight are not sampled, and multiple
    weights for a source are summed. Null and empty texts have size 0; long texts span multiple blocks. Duplicate
    rows are counted separately. Quotient ties are broken by source sort order. Empty input produces an empty mix.
    The result is deterministic for a given seed.
    """
    size = F.size(words(text_or_empty())).cast("long").alias("size")
    doc_sizes = materialize(
        docs.select(
            "doc_id",
            _source_join_key().alias("origin"),
            _sampling_hash(seed).alias("draw"),
            size,
        )
    )
    targets = materialize(
        _compute_source_targets(doc_sizes, weights, sample_ratio, max_epochs)
    )
    num_sources, total_tokens = targets.agg(
        count("*"), coalesce(F.round(F.sum("target")), lit(0)).cast("long")
    ).first()
    block_tokens = block_tokens or max(
        1, min(BLOCK_TOKENS, total_tokens // _MIN_BLOCKS)
    )
    doc_offsets = with_prefix_sums(
        doc_sizes, ["draw", "doc_id"], {"offset": col("size")}, within=["origin"]
    )
    layout = materialize(
        broadcast_or_salted_join(doc_offsets, targets, "origin", ["draw"], num_sources)
    )

    # Each document emits the blocks that end in it, which spreads a large source's candidates across tasks.
    first_block, end_block = (
        integer_divide(col(name), block_tokens) for name in ("start", "end")
    )
    eligible_docs = _explode_epochs(layout, max_epochs).filter(
        (col("target") > 0) & (first_block < end_block)
    )
    candidates = eligible_docs.select(
        "origin", "target", explode(sequence(first_block, end_block - 1)).alias("bid")
    )
    quotients = candidates.select(
        "origin", "bid", (col("target") / (2 * col("bid") + 1)).alias("quotient")
    )
    ranked = with_prefix_sums(quotients, [desc("quotient"), "origin"], {"seat": lit(1)})
    seats = ranked.filter(col("seat") < round(total_tokens / block_tokens)).select(
        "origin", "bid", integer_divide(col("seat"), shard_blocks).alias("shard")
    )
    return MixPlan(layout, materialize(seats), block_tokens, max_epochs, seed)


def assign_cyclic_weights(
    docs: DataFrame, cycle: tuple[float, ...] = (1, 2, 3)
) -> DataFrame:
    """Assign each `source` a `weight` from `cycle` round-robin, ordering sources by code point with nulls last."""
    ranked = with_prefix_sums(
        docs.select("source").distinct(), [asc_nulls_last("source")], {"rank": lit(1)}
    )
    return ranked.select(
        "source",
        lit(list(cycle))[(col("rank") % len(cycle)).cast("int")].alias("weight"),
    )


def _source_join_key() -> Column:
    return struct("source")


def _sampling_hash(seed: int) -> Column:
    return xxhash64(lit(seed), "doc_id", text_or_empty())


def _explode_epochs(layout: DataFrame, max_epochs: int) -> DataFrame:
    """Repeat each non-empty document per `epoch`, with `start` and `end` offsets in its source's token stream."""
    start = col("epoch") * col("source_size") + col("offset")
    repeated = layout.filter("size > 0").withColumn(
        "epoch", explode(lit(list(range(max_epochs))))
    )
    return repeated.withColumns({"start": start, "end": start + col("size")})


def _compute_source_targets(
    doc_sizes: DataFrame, weights: DataFrame, sample_ratio: float, max_epochs: int
) -> DataFrame:
    """Compute `source_size` and `target` for each `origin`.

    Sources reach their cap in order of capacity per unit weight. For each source, assuming that all earlier ones
    are capped gives a lower bound on the words per unit weight. The largest of these bounds is the actual rate.
    """
    weights_by_source = weights.filter("weight > 0").groupBy(
        _source_join_key().alias("origin")
    )
    source_sizes = doc_sizes.groupBy("origin").agg(F.sum("size").alias("source_size"))
    sources = materialize(
        source_sizes.join(
            weights_by_source.agg(F.sum("weight").cast("double").alias("weight")),
            "origin",
            "left",
        )
    )
    weight = col("weight")
    capacity = max_epochs * col("source_size")
    total_words, total_capacity = sources.agg(
        F.sum("source_size"), F.sum(when(weight > 0, capacity))
    ).first()
    ordered = with_prefix_sums(
        sources.filter(weight > 0),
        [(capacity / weight).desc(), "origin"],
        {"room_after": capacity, "weight_after": weight},
    )
    remaining_words = lit(total_words) * sample_ratio - (
        lit(total_capacity) - col("room_after") - capacity
    )
    rate = ordered.agg(F.max(remaining_words / (col("weight_after") + weight))).first()[
        0
    ]
    target = least(capacity, coalesce(weight * lit(rate), lit(0.0)))
    return sources.select("origin", "source_size", target.alias("target"))
