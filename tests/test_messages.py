"""Tests for the topic's wire format. Payloads are synthetic, and many are intentionally malformed."""

import json

from clickloom.schemas import EVENT, Schema
from clickloom.sources.messages import (
    decode_messages,
    encode_messages,
    skipped_messages,
)
from clickloom.sources.topics import POSITIONS, FolderTopic, KafkaTopic, open_topic
from tests.support import timestamp_at, make_messages, collect_sorted_rows, table

SKIP_REASON_BY_PAYLOAD = {
    None: "no_payload",
    b"": "no_payload",
    b'{"user_session": "\xff"}': "bad_utf8",
    b'{"user_session": "\xed\xa0\x80"}': "bad_utf8",
    b" ": "not_object",
    b"null": "not_object",
    b"5": "not_object",
    b'"text"': "not_object",
    b'""': "not_object",
    b"[]": "not_object",
    b'[{"user_session": "s"}]': "not_object",
    b"{'user_session': 's'}": "not_object",
    b'{user_session: "s"}': "not_object",
    b'{"user_session": "s"': "not_object",
    b'{"user_session": "s",}': "not_object",
    b'{"user_session": "s"} trailing': "not_object",
    b'{"user_session": "s"}]}': "not_object",
    b'{"user_session": "s"},{"user_session": "t"}': "not_object",
    b'{"user_session": "s", "brand": "bad \\x escape"}': "not_object",
    b'{"user_session": "s", "brand": "raw\ttab"}': "not_object",
    b'{"user_session": "s", "extra": [1,]}': "not_object",
    b'{"user_session": "s", "price": NaN}': "not_object",
    b'{"user_session": "s", "price": 01}': "not_object",
    b'{"user_session": "s", "price": "5"}': "bad_price",
    b'{"user_session": "s", "price": ""}': "bad_price",
    b'{"user_session": "s", "price": [5]}': "bad_price",
    b'{"price": false}': "bad_price",
    b"{}": "no_session",
    b'{"user_session": ""}': "no_session",
    b'{"user_session": null}': "no_session",
    b'{"User_Session": "s"}': "no_session",
    b'{"nested": {"user_session": "s"}}': "no_session",
}


def test_skipped_messages_preserve_payload_and_report_first_failure_reason(spark):
    messages_df = make_messages(
        spark, [(0, payload) for payload in SKIP_REASON_BY_PAYLOAD]
    )
    assert (
        dict(collect_sorted_rows(skipped_messages(messages_df), "payload", "reason"))
        == SKIP_REASON_BY_PAYLOAD
    )
    assert decode_messages(messages_df).isEmpty()


def test_valid_edge_case_messages_are_decoded(spark):
    cases = [
        (
            ' \n{"user_session": " ", "price": null}\n',
            {"user_session": " ", "price": 0.0},
        ),
        (
            '{"user_session": 12, "brand": true}',
            {"user_session": "12", "brand": "true"},
        ),
        (
            '{"user_session": "s", "brand": {"a":[1]}, "price": 1e3}',
            {"brand": '{"a":[1]}', "price": 1000.0},
        ),
        (
            '{"user\\u005fsession": "caf\\u00e9", "corrupt": 1, "items": 2}',
            {"user_session": "café"},
        ),
        (
            '{"user_session": "s", "product_id": 9007199254740993}',
            {"product_id": 2**53 + 1},
        ),
        (
            f'{{"user_session": "s", "extra": {"9" * 1200}, "user_id": {"9" * 1200}}}',
            {"user_id": None},
        ),
        ('{"user_session": "s", "user_id": 1.0}', {"user_id": None}),
        (
            '{"user_session": "a", "user_session": "b", "price": -0.1}',
            {"user_session": "b", "price": -0.1},
        ),
        (
            '{"user_session": "s", "event_time": "2019-10-01T00:00:00"}',
            {"event_time": None},
        ),
    ]
    messages_df = make_messages(spark, [(0, text.encode()) for text, _ in cases])
    decoded_rows = decode_messages(messages_df).orderBy("msg_offset").collect()
    assert [
        {name: row[name] for name in expected}
        for row, (_, expected) in zip(decoded_rows, cases)
    ] == [expected for _, expected in cases]


def test_published_records_round_trip_with_unique_partition_offsets(spark, tmp_path):
    fields = (
        "2019-10-01 00:00:05 UTC",
        "view",
        "11",
        "",
        'a "b" \\ é',
        "oops",
        "7",
        "s1",
    )
    records_df = table(spark, Schema(dict.fromkeys(EVENT, "string")), [fields])
    topic = FolderTopic(spark, str(tmp_path / "topic"))
    for _ in range(2):
        topic.publish(encode_messages(records_df))
    messages = topic.read().collect()
    assert len({(row.topic_partition, row.msg_offset) for row in messages}) == 2
    assert json.loads(messages[0].payload) == dict(zip(EVENT, fields)) | {
        "event_time": fields[0][:19],
        "price": 0,
    }
    assert (
        collect_sorted_rows(decode_messages(topic.read()), *EVENT)
        == [(timestamp_at(5), "view", 11, None, fields[4], 0.0, 7, "s1")] * 2
    )


def test_kafka_topic_builds_connector_options_and_maps_to_message_schema(spark):
    topic = open_topic(
        spark,
        "kafka://a.invalid:9092,b.invalid:9092/clicks",
        500,
        {"kafka.client.id": "test"},
    )
    assert topic.consumer_options == {
        "kafka.bootstrap.servers": "a.invalid:9092,b.invalid:9092",
        "kafka.client.id": "test",
        "subscribe": "clicks",
        "startingOffsets": "latest",
        "maxOffsetsPerTrigger": "500",
    }
    offsets_df = table(spark, POSITIONS, [(0, None, 41), (2, None, 6)])
    assert json.loads(topic.options_after(offsets_df)["startingOffsets"]) == {
        "clicks": {"0": 42, "1": -2, "2": 7}
    }
    assert topic.producer_options["topic"] == "clicks"
    kafka_schema = Schema(
        key="binary",
        value="binary",
        partition="int",
        offset="bigint",
        timestamp="timestamp",
    )
    assert collect_sorted_rows(
        KafkaTopic.as_messages(
            table(spark, kafka_schema, [(None, b"{}", 2, 9, timestamp_at(1))])
        )
    ) == [(2, 9, timestamp_at(1), b"{}")]
