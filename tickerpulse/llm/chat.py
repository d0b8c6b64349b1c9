"""Format conversations for training, with a loss mask over assistant text, and parse them back.

Turns are rendered and validated before the shuffle, since the grammar parses each independently. They are then sorted
with a single shuffle and streamed into parts of bounded size, so a conversation never has to fit in memory.
"""

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    asc_nulls_last,
    coalesce,
    col,
    floor,
    lit,
    substring,
)

from tickerpulse.llm.chat_template import ChatTemplate, Turn
from tickerpulse.llm.columns import valid_utf8_text
from tickerpulse.llm.row_streams import map_rows

DEFAULT_TEMPLATE = ChatTemplate()
ASSISTANT = "assistant"

_PART_SCHEMA = "conv_id long, section long, part long, formatted string, loss_mask array<struct<start: long, end: long>>"
_SUMMARY_SCHEMA = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


def format_conversations(
    turns_df: DataFrame,
    template: ChatTemplate = DEFAULT_TEMPLATE,
    section_turns: int | None = 4096,
    part_chars: int = 1 << 20,
) -> DataFrame:
    """Format turns (`conv_id`, `turn`, `role`, `text`) as (`conv_id`, `section`, `part`, `formatted`, `loss_mask`).

    Most conversations produce one row. Long ones are partitioned into sections of `section_turns` turn numbers,
    and a new part starts once `part_chars` is reached; concatenate rows by section and part to get the full text.
    With sections disabled, a conversation's rows are contiguous in one partition. `loss_mask` lists the `start`
    and exclusive `end` of each assistant text in `formatted`, in code points.

    Null roles and texts are treated as empty, and text is never truncated. Turns are ordered by number (nulls last),
    role and text, and duplicates are kept. Rows with a null `conv_id` form one conversation. Empty input gives no rows.
    """

    @arrow_udf("formatted string, start long, end long")
    def render_turns(roles: pa.Array, texts: pa.Array) -> pa.Array:
        results = [
            template.render(Turn(role.as_py(), text.as_py()))
            for role, text in zip(roles, texts)
        ]
        return pa.array(
            results,
            pa.struct(
                {"formatted": pa.string(), "start": pa.int64(), "end": pa.int64()}
            ),
        )

    role = coalesce("role", lit(""))
    section = floor(col("turn") / section_turns) if section_turns else lit(0)
    sorted_df = (
        turns_df.select(
            "conv_id",
            section.alias("section"),
            "turn",
            role.alias("role"),
            valid_utf8_text().alias("text"),
        )
        .withColumn("text", render_turns("role", "text"))
        .select("conv_id", "section", "turn", "role", "text.*")
        .repartition("conv_id", "section")
        .sortWithinPartitions(
            "conv_id",
            asc_nulls_last("turn"),
            "role",
            substring("formatted", 1, col("end")),
        )
    )
    return map_rows(sorted_df, lambda rows: _iter_parts(rows, part_chars), _PART_SCHEMA)


def parse_and_summarise(
    parts_df: DataFrame,
    template: ChatTemplate = DEFAULT_TEMPLATE,
    in_order: bool = False,
) -> DataFrame:
    """Parse formatted conversations and summarise each for reconciliation with its source.

    Returns `conv_id`, `n_turns`, `turns_sha256` (over each turn's role, newline, text, newline), `loss_chars` and
    `loss_sha256` (of the unescaped text in the loss mask) and `formatted_chars`. Digests are order-dependent, so each
    conversation streams through one task. Set `in_order` if the parts are already partitioned by `conv_id` and sorted.
    """
    if not in_order:
        parts_df = parts_df.repartition("conv_id").sortWithinPartitions(
            "conv_id", asc_nulls_last("section"), "part"
        )

    def summarise_partition(rows: Iterator[dict]) -> Iterator[dict]:
        for conv_id, parts in groupby(rows, itemgetter("conv_id")):
            yield {"conv_id": conv_id} | _summarise_conversation(parts, template)

    return map_rows(
        parts_df.select("conv_id", "formatted", "loss_mask"),
        summarise_partition,
        _SUMMARY_SCHEMA,
    )


def _iter_parts(rows: Iterable[dict], part_chars: int) -> Iterator[dict]:
    for (conv_id, section), turns in groupby(rows, itemgetter("conv_id", "section")):
        for part_index, part in enumerate(
            iter(lambda: _next_part(turns, part_chars), None)
        ):
            yield {"conv_id": conv_id, "section": section, "part": part_index} | part


def _next_part(turns: Iterator[dict], part_chars: int) -> dict | None:
    texts, loss_mask, offset = [], [], 0
    while offset < part_chars and (turn := next(turns, None)):
        if turn["role"] == ASSISTANT:
            loss_mask.append((offset + turn["start"], offset + turn["end"]))
        texts.append(turn["formatted"])
        offset += len(turn["formatted"])
    return {"formatted": "".join(texts), "loss_mask": loss_mask} if texts else None


def _summarise_conversation(parts: Iterable[dict], template: ChatTemplate) -> dict:
    counts = {"n_turns": 0, "loss_chars": 0, "formatted_chars": 0}
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    for part in parts:
        formatted = part["formatted"]
        counts["formatted_chars"] += len(formatted)
        for role, text in template.parse(formatted):
            counts["n_turns"] += 1
            turns_hash.update(f"{role}\n{text}\n".encode())
        for span in part["loss_mask"]:
            text = template.unescape(formatted[span["start"] : span["end"]])
            counts["loss_chars"] += len(text)
            loss_hash.update(text.encode())
    return counts | {
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }
