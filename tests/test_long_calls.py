"""Calls analysed part by part.  All transcripts are made up for the test."""

from __future__ import annotations

import json

from callscope.plans import long_calls as lc

SCHEMA = ("audio_filename string, speaker string, text string, "
          "start double, end double")


def client():
    """Answers from the lines in a part; fails on a part that says 'fail'."""
    def reply(prompt, request_id=None):
        body = prompt.split("CONVERSATION:\n")[1]
        if "fail" in body:
            raise RuntimeError("endpoint unavailable")
        topic = "long" if "L: " + "x" * 10 in body else "short"
        return json.dumps({"call_topic": topic, "issue_resolved": "no",
                           "billing": "yes" if "bill" in body else "no"})
    return reply


def test_lines_are_packed_up_to_the_limit():
    lines = [("a", "12345"), ("a", "1234"), ("a", "1"), ("a", "x" * 23),
             ("a", "123456"), ("b", "1"), (None, "2")]
    assert list(lc.pack_lines(iter(lines), 10)) == [
        ("a", 0, "12345\n1234"), ("a", 1, "1"), ("a", 2, "x" * 10),
        ("a", 3, "x" * 10), ("a", 4, "xxx\n123456"), ("b", 0, "1"),
        (None, 0, "2")]


def test_answers_are_merged_and_failed_calls_left_out(spark):
    rows = [("exact", "L", "x" * 17, 0.0, 1.0),
            ("long", "L", "x" * 17, 1.0, 2.0),
            ("long", "R", "the bill", 3.0, 4.0),
            ("long", None, "no line", 0.0, 1.0),
            ("long", "L", "y" * 17, None, None),
            ("failed", "L", "x" * 17, 0.0, 1.0),
            ("failed", "R", "fail", 2.0, 3.0)]
    run = lc.long_call_insights(spark.createDataFrame(rows, SCHEMA), client,
                                limit=20)
    row, = run.rows.collect()
    assert (row.file_name, row.parts, row.call_topic, row.issue_resolved,
            row.billing_mentioned, row.overall_sentiment) == (
        "long", 3, "short", "no", "yes", None)
    reject, = run.rejects.collect()
    assert (reject.audio_filename, reject.part) == ("failed", 1)


def test_ties_go_to_the_latest_part(spark):
    fields = ", ".join(f"{f} string" for f in lc.INSIGHT_FIELDS)
    topics = ["a", "b", "b", "a", "c", None, None, None]
    rows = [("call", i, *[t] * len(lc.INSIGHT_FIELDS))
            for i, t in enumerate(topics)]
    row, = lc.merge_answers(spark.createDataFrame(
        rows, f"audio_filename string, part long, {fields}")).collect()
    assert (row.call_topic, row.parts, row.billing_mentioned) == ("a", 8, "no")
