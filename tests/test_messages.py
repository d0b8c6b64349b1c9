"""Test encoding and decoding of topic messages. The malformed messages are synthetic test data."""

import json

import pytest
from pyspark.sql.functions import lit

from tests.comparing import assert_rows_equal
from tests.made_up import local_time, make_df, message, make_comment_row
from tests.odd_tables import INVALID_JSON_OBJECTS, EDGE_CASE_BODIES
from tickerpulse.operators import comments, wire
from tickerpulse.sources.topics import FolderTopic, KafkaTopic, open_topic


def decode(spark, *payloads):
    messages_df = make_df(
        spark,
        "quote_topic",
        [message(offset, payload) for offset, payload in enumerate(payloads)],
    )
    return [
        tuple(row)
        for row in wire.decode(messages_df, ["a", "b"])
        .select("a", "b", "malformed")
        .collect()
    ]


def test_payload_is_malformed_unless_single_valid_json_object(spark):
    payloads = [
        *INVALID_JSON_OBJECTS,
        '{"a": "1"} x',
        '{"a": "1",}',
        '{"a": NaN}',
        '{"a": 1.50, "b": "cu',
        '{"a": "1"}]',
    ]
    assert decode(spark, *payloads) == [(None, None, True)] * len(payloads)


def test_decode_preserves_raw_text_of_non_string_fields(spark):
    expected = {
        '{"a": 1.50, "b": -0}': ("1.50", "-0"),
        '{"a": 1E+2, "b": null}': ("1E+2", None),
        '{"other": {"a": 9.0}, "b": [1, "]"], "a": true}': ("true", '[1, "]"]'),
        '{"b": "\\"a\\": 2.50", "A": 1}': (None, '"a": 2.50'),
        '{"a": [[[[[[[[[[1.50 ]]]]]]]]]], "b": 12e3}': (
            "[[[[[[[[[[1.50 ]]]]]]]]]]",
            "12e3",
        ),
        '{"é": "🚀:,", "a": {"x": {"y": [{}, [[[0.10]]]]}} , "b": 1.0}': (
            '{"x": {"y": [{}, [[[0.10]]]]}}',
            "1.0",
        ),
        '{"a": 1.10, "a": "last", "b": ""}': ("last", ""),
        ' {"a"\n:\t12345678901234567890123}\r\n': ("12345678901234567890123", None),
    }
    assert decode(spark, *expected) == [
        (*fields, False) for fields in expected.values()
    ]


def test_comments_round_trip_through_topic(spark, tmp_path):
    rows = [
        make_comment_row(seq, f"ü{seq}", local_time("10:00"), body, author=None)
        for seq, body in enumerate(EDGE_CASE_BODIES)
    ]
    comments_df = make_df(spark, "forum_comments", rows)
    topic = FolderTopic(spark, tmp_path).create()
    topic.publish(comments.to_messages(comments_df), "first")
    expected_df = comments.with_market_time(comments_df).drop("seq")
    assert_rows_equal(
        comments.valid_comments(topic.read()).select(*expected_df.columns), expected_df
    )
    for record in topic.read().collect():
        payload = json.loads(record.value)
        assert (payload["id"], payload["author"], payload["score"]) == (
            record.key.decode(),
            None,
            1,
        )


def test_folder_topic_publish_is_idempotent_with_increasing_offsets(spark, tmp_path):
    topic = open_topic(spark, str(tmp_path / "topic")).create()
    for batch_id, count in [("a", 3), ("a", 3), ("empty", 0), ("b", 2), ("a", 3)]:
        topic.publish(
            wire.encode(
                spark.range(count).select(lit(batch_id).alias("id")), ["id"], key="id"
            ),
            batch_id,
        )
    rows = topic.read().orderBy("msg_offset").collect()
    assert [row.key for row in rows] == [b"a", b"a", b"a", b"b", b"b"]
    assert len({row.msg_offset for row in rows}) == 5


def test_messages_round_trip_through_kafka_records(spark):
    topic = open_topic(spark, "kafka://one.example:9092,two.example:9092/stocks")
    assert topic.write_options == {
        "kafka.bootstrap.servers": "one.example:9092,two.example:9092",
        "topic": "stocks",
    }
    assert (topic.read_options["subscribe"], topic.read_options["startingOffsets"]) == (
        "stocks",
        "earliest",
    )
    sent_df = make_df(
        spark,
        "key binary, value binary, origin string",
        [(b"k", b"{}", "1.csv"), (None, None, None)],
    )
    broker_columns = (
        "5L AS offset",
        "int(key IS NULL) AS partition",
        "now() AS timestamp",
    )
    received_df = KafkaTopic.from_records(
        KafkaTopic.to_records(sent_df).selectExpr("*", *broker_columns)
    )
    assert_rows_equal(received_df.select(*sent_df.columns), sent_df)
    assert received_df.select("msg_offset").distinct().count() == 2
    out_of_range_df = KafkaTopic.to_records(sent_df).selectExpr(
        "*", "5L AS offset", "2000000 AS partition", "now() AS timestamp"
    )
    with pytest.raises(Exception, match="no unique message offsets"):
        KafkaTopic.from_records(out_of_range_df).collect()
