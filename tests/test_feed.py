"""Feed line rules, batch and streaming landing, and restart behaviour."""

from datetime import datetime
from hourcast.sources import feed
from hourcast.sources.tables import FEED_LINES
from tests.helpers import by_key

# Made-up feed lines: line 3 is blank, line 4 truncated, line 5 has a text count,
# line 7 an unusable time, and line 8 comes last without a newline in the source.
DIRTY = [
    '{"ID": "a1", "DateTime": "2024-01-01 01:00:00", "Junction": 1, "Vehicles": 12}',
    '{"ID": "a0", "DateTime": "2024-01-01 00:00:00", "Junction": 1, "Vehicles": 10}',
    "   \t",
    '{"ID": "a2", "DateTime":',
    '{"ID": "a3", "DateTime": "2024-01-01 03:00:00", "Junction": 1, "Vehicles": "many"}',
    '{"ID": "a4", "DateTime": "2024-01-01 04:00:00", "Junction": 1}',
    '{"ID": "a5", "DateTime": "not a time", "Junction": 1, "Vehicles": 21}',
    '{"ID": "a6", "DateTime": "2024-01-01 06:00:00", "Junction": 1, "Vehicles": 20}',
]

# Made-up lines for the JSON typing rules.
ODD = [
    '{"Vehicles": 3, "Junction": 2, "DateTime": " 2024-01-01 05:00:00 ", "ID": null}',
    '{"ID": "q", "DateTime": "2024-01-01 05:00:00", "Junction": "2", "Vehicles": 3}',
    '{"ID": "f", "DateTime": "2024-01-01 05:00:00", "Junction": 2, "Vehicles": 3.0}',
    '{"ID": "x", "DateTime": "2024-01-01 05:00:00", "Junction": 2, "Vehicles": 1e3}',
    "42",
    "[]",
    '"ok"',
    "null",
    '{"ID": 7, "DateTime": "2024-01-01 05:00:00", "Junction": 2, "Vehicles": 3}',
    '{"ID": "n", "DateTime": "2024-01-01 05:00:00", "Vehicles": 3}',
    '{"ID": "t", "DateTime": "2024-01-01T05:00:00", "Junction": 2, "Vehicles": null, "note": "x"}',
    "",
]


def lines_df(spark, values, session=1, start=1):
    rows = [(session, start + i, datetime(2024, 1, 2, 0, 0, i), v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "session_id bigint, line_no bigint, received_at timestamp, value string")


def test_dirty_feed(spark):
    classified = feed.classify_lines(lines_df(spark, DIRTY))
    accepted = by_key(feed.accepted_records(classified), "line_no")
    assert [r["ID"] for r in accepted] == ["a1", "a0", "a4", "a6"]
    assert accepted[2]["Vehicles"] is None
    rejected = {r["line_no"]: r["reason"] for r in feed.rejected_lines(classified).collect()}
    assert rejected == {4: "not_json", 5: "bad_type", 7: "no_time"}
    assert classified.filter("state = 'blank'").count() == 1


def test_json_typing_rules(spark):
    classified = by_key(feed.classify_lines(lines_df(spark, ODD)), "line_no")
    outcome = [(r["state"], r["reason"]) for r in classified]
    assert outcome == [
        ("accepted", None),
        ("rejected", "bad_type"),
        ("rejected", "bad_type"),
        ("rejected", "bad_type"),
        ("rejected", "not_object"),
        ("rejected", "not_object"),
        ("rejected", "not_object"),
        ("rejected", "not_object"),
        ("rejected", "bad_type"),
        ("rejected", "no_key"),
        ("accepted", None),
        ("blank", None),
    ]
    assert classified[0]["ts"] == datetime(2024, 1, 1, 5) and classified[0]["ID"] is None
    decoded = by_key(feed.json_decode(lines_df(spark, ODD)), "line_no")
    assert decoded[1]["Junction"] is None and decoded[2]["Vehicles"] is None
    assert decoded[0]["DateTime"] == " 2024-01-01 05:00:00 " and decoded[4]["parsed"] is False


def test_feed_schema_is_the_table_schema():
    assert [f.name for f in FEED_LINES.fields] == ["session_id", "line_no", "received_at", "value"]


def test_only_whole_values_are_json(spark):
    """Made up for the test: lines that a parser could take for JSON if it looked at their start only."""
    fine = '{"Junction": 1, "DateTime": "2024-01-01 00:00:00", "ID": "}"}'
    good = [fine, fine + " \t", '{"Junction": 1, "DateTime": "2024-01-01 00:00:00", "note": {"a": [1]}}']
    other = ["1", "[1, 2]", '"a"', "null"]
    bad = [fine + "}", fine + "]", fine + " x", fine + "," + fine, '1}', '1,"w":2', '{"a":1}}{', "1]", "1,2", '{"Junction": 1, "Junction": 1}', "{", "}"]
    rows = [(1, i, datetime(2024, 1, 1), line) for i, line in enumerate(good + other + bad)]
    table = spark.createDataFrame(rows, "session_id bigint, line_no bigint, received_at timestamp, value string")
    got = {r["line_no"]: r["reason"] for r in feed.classify_lines(table).collect()}
    assert [got[i] for i in range(len(rows))] == [None] * len(good) + ["not_object"] * len(other) + ["not_json"] * len(bad)
