"""Fields of model replies.  All replies are made up for the test."""

from __future__ import annotations

from callscope.functions.json import parse_reply


def test_numbers_keep_their_written_form(spark):
    replies = [
        'Sure: {"call_topic": 1.50, "billing": 1e3, "issue_resolved": -0.10,'
        '\n "overall_sentiment": "said \\" 1.50"} and 12 "more',
        '{"call_topic": [1], "billing": true, "issue_resolved": null,'
        ' "overall_sentiment": 12345678901234567890.10}',
        '{"call_topic": 01}', '{"call_topic": 1.5', None]
    found = spark.createDataFrame(
        [(r,) for r in replies], "raw_llm_response string").select(
        parse_reply().alias("p")).select(
        "p.call_topic", "p.billing", "p.issue_resolved",
        "p.overall_sentiment").collect()
    assert [tuple(r) for r in found] == [
        ("1.50", "1e3", "-0.10", 'said " 1.50'),
        ("[1]", "true", None, "12345678901234567890.10"),
        *[(None,) * 4] * 3]
