"""The call-insights job with a stub language model defined here.

The segments, registry rows and model replies are made up for the test.
"""

from __future__ import annotations

import json
import os
import threading
import time
from functools import partial

import pytest
from pyspark.sql import functions as F

from callscope import schemas
from callscope.operators.llm import complete
from callscope.plans import insight_retry
from callscope.plans import insights_job as job
from callscope.sources import sinks


class EchoModel:
    """Replies with a JSON object whose topic is the call's line count;
    calls whose name ends in 'x.wav' get the object wrapped in prose."""

    def __call__(self, prompt, request_id=None):
        body = prompt.split("CONVERSATION:\n", 1)[1]
        transcript = body[: -len("\n\nReturn JSON.")]
        lines = transcript.count("\n") + 1 if transcript else 0
        obj = json.dumps({"overall_sentiment": "neutral",
                          "provider_sentiment": "positive",
                          "patient_sentiment": "negative",
                          "call_topic": f"lines{lines}",
                          "issue_resolved": "yes", "billing": "no"})
        if request_id.endswith("x.wav"):
            return "Here it is:\n" + obj + "\nThanks."
        return obj


def echo_model():
    return EchoModel()


def _tables(spark):
    seg = spark.createDataFrame([
        ("a.wav", "LEFT", "Hello", 0.0, 1.0),
        ("a.wav", "RIGHT", "Hi", 1.0, 2.0),
        ("bx.wav", "LEFT", "Line one", 0.0, 1.0),
        ("bx.wav", None, "dropped line", 1.0, 2.0),
        ("c.wav", "LEFT", None, 0.0, 1.0),
    ], "audio_filename string, speaker string, text string, start double, "
       "end double").withColumn(
        "ingested_at", F.lit("2026-01-05 10:00:00").cast("timestamp_ntz"))
    meta = spark.createDataFrame([
        ("a.wav", "2026-01-04 23:30:00", "op1", 60.0),
        ("bx.wav", "2026-01-03 08:00:00", "op2", 30.0),
        ("bx.wav", "2026-01-03 09:00:00", "op3", 30.0),   # ambiguous name
    ], "name string, timestamp string, op_id string, duration_s double"
    ).withColumn("timestamp", F.col("timestamp").cast("timestamp_ntz"))
    return seg, meta


def test_update_appends_each_call_once(spark, tmp_path):
    seg, meta = _tables(spark)
    target = str(tmp_path / "insights")
    run = job.update_insights(spark, seg, meta, target, echo_model)
    rows = {r.file_name: r for r in run.rows.collect()}
    assert set(rows) == {"a.wav", "bx.wav", "c.wav"}
    assert rows["a.wav"].call_topic == "lines2"
    assert rows["bx.wav"].call_topic == "lines1"     # NULL speaker line gone
    assert rows["c.wav"].call_topic == "lines0"
    assert rows["bx.wav"].overall_sentiment == "neutral"
    assert rows["a.wav"].billing_mentioned == "no"
    assert str(rows["a.wav"].call_date) == "2026-01-04"
    assert rows["a.wav"].provider_id is not None
    assert rows["bx.wav"].call_date is None
    assert {r.stage for r in run.rejects.collect()} == {"registry"}
    # Every call now has a row, so a second run sends no request.
    again = job.update_insights(spark, seg, meta, target, echo_model)
    assert again.rows.count() == 0
    assert job.read_insights(spark, target).count() == 3


class StoppingModel(EchoModel):
    """Notes each request in a folder; the endpoint kills the job at bx.wav
    while the folder's file ``stop`` exists."""

    def __init__(self, folder):
        self.folder = folder

    def __call__(self, prompt, request_id=None):
        with open(os.path.join(self.folder, "log"), "a") as log:
            log.write(request_id + "\n")
        if request_id == "bx.wav" and os.path.exists(
                os.path.join(self.folder, "stop")):
            raise SystemExit("stopped")
        return super().__call__(prompt, request_id)


def test_stopped_run_repeats_one_group(spark, tmp_path):
    seg, meta = _tables(spark)
    target = str(tmp_path / "insights")
    (tmp_path / "stop").touch()
    model = partial(StoppingModel, str(tmp_path))
    run = partial(job.update_insights, spark, seg, meta, target, model,
                  calls_per_commit=1)
    with pytest.raises(Exception):
        run()
    assert [r.file_name for r in spark.read.parquet(target).collect()] == [
        "a.wav"]
    os.remove(tmp_path / "stop")
    assert run().rows.count() == 2
    asked = (tmp_path / "log").read_text().split()
    assert asked.count("a.wav") == asked.count("c.wav") == 1
    assert spark.read.parquet(target).count() == 3


class SlowModel:
    """Answers with the number of requests that were open at once."""

    def __init__(self, shared):
        self.shared = shared

    def __call__(self, prompt, request_id=None):
        with self.shared["lock"]:
            self.shared["open"] += 1
            self.shared["most"] = max(self.shared["most"], self.shared["open"])
        time.sleep(0.2)
        with self.shared["lock"]:
            self.shared["open"] -= 1
        return f"{request_id} {self.shared['most']}"


def slow_models():
    shared = {"lock": threading.Lock(), "open": 0, "most": 0}
    return lambda: SlowModel(shared)


def test_requests_in_flight(spark):
    rows = spark.createDataFrame([(str(i), "hi") for i in range(12)]
                                 + [("none", None)], "id string, prompt string")

    class Factory:
        def __call__(self):
            self.make = getattr(self, "make", None) or slow_models()
            return self.make()

    found = complete(rows, Factory(), "prompt", "id", concurrency=1,
                     in_flight=4).collect()
    assert {r.id: r.response and r.response.split()[0] for r in found} == {
        **{str(i): str(i) for i in range(12)}, "none": None}
    assert max(int(r.response.split()[1]) for r in found if r.response) == 4


def test_failed_calls_are_asked_again(spark, tmp_path):
    seg, meta = _tables(spark)
    target = str(tmp_path / "insights")
    good = '{"call_topic": "refill"}'
    old = [("a.wav", "no object"), ("a.wav", None), ("bx.wav", "prose"),
           ("bx.wav", good), ("c.wav", "{}"), ("gone.wav", None)]
    spark.createDataFrame(old, "file_name string, raw_llm_response string"
                          ).write.parquet(target)
    asked = []

    def ask(transcripts):
        names = [r.audio_filename for r in transcripts.collect()]
        asked.extend(names)
        return spark.createDataFrame(
            [(n, good if n == "a.wav" else "sorry") for n in names],
            "audio_filename string, response string")

    run = insight_retry.retry_failed(spark, seg, meta, target, ask, 1)
    assert {r.file_name: (r.outcome, r.call_topic) for r in
            run.rows.collect()} == {
        "a.wav": ("repaired", "refill"), "c.wav": ("unparsed", None),
        "gone.wav": ("no_reply", None)}
    assert sorted(asked) == ["a.wav", "c.wav"]
    assert sorted((r.file_name, r.raw_llm_response or "") for r in
                  spark.read.parquet(target).collect()) == sorted(
        [("a.wav", good)] + [(n, t or "") for n, t in old[2:]])


def test_many_failed_calls_are_asked_about_together(spark, tmp_path):
    _seg, meta = _tables(spark)
    target = str(tmp_path / "insights")
    names = [f"{i}.wav" for i in range(12)]
    spark.createDataFrame([(n, "prose") for n in names], "file_name string, "
                          "raw_llm_response string").write.parquet(target)
    # Made-up lines.
    seg = spark.createDataFrame([(n, "LEFT", n, 0.0, 1.0, None) for n in names],
                                schemas.SEGMENTS)
    asked = []

    def ask(transcripts):
        asked.append(transcripts.count())
        return transcripts.selectExpr(
            "audio_filename", """'{"call_topic": "refill"}' AS response""")

    rows = insight_retry.retry_failed(spark, seg, meta, target, ask).rows
    assert rows.where("outcome = 'repaired'").count() == 12
    assert asked == [12]


def test_long_runs_have_larger_commits(spark, tmp_path, monkeypatch):
    seg, meta = _tables(spark)
    monkeypatch.setattr(job, "CALLS_PER_COMMIT", 1)
    monkeypatch.setattr(job, "COMMITS", 2)
    commits, append = [], job.sinks.append
    monkeypatch.setattr(job.sinks, "append", lambda df, *more: (
        commits.append(df.count()), append(df, *more)))
    run = job.update_insights(spark, seg, meta, str(tmp_path / "insights"),
                              echo_model)
    assert commits == [2, 1]
    assert run.rows.count() == 3


def test_full_refresh_keeps_one_row_per_call(spark, tmp_path):
    seg, meta = _tables(spark)
    target = str(tmp_path / "insights_full")
    job.update_insights(spark, seg, meta, target, echo_model)
    job.update_insights(spark, seg, meta, target, echo_model,
                        full_refresh=True)
    out = job.read_insights(spark, target)
    assert out.count() == 3
    assert out.select("file_name").distinct().count() == 3


def test_registry_merge_is_idempotent(spark, tmp_path):
    seg, meta = _tables(spark)
    target = str(tmp_path / "insights_merge")
    job.update_insights(spark, seg, meta, target, echo_model)
    first = sorted(map(tuple, job.merge_registry_into(
        spark, target, meta).rows.collect()))
    second = sorted(map(tuple, job.merge_registry_into(
        spark, target, meta).rows.collect()))
    assert first == second


def test_catalog_table_gets_billing_column(spark):
    """An older catalog table without billing_mentioned is migrated in
    place; its rows read NULL there and new rows are appended by name."""
    seg, meta = _tables(spark)
    name = "insights_catalog_check"
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    old = spark.createDataFrame(
        [("a.wav", "neutral", "neutral", "neutral", "old topic", "no",
          "{}", None, None)],
        "file_name string, overall_sentiment string, provider_sentiment "
        "string, patient_sentiment string, call_topic string, "
        "issue_resolved string, raw_llm_response string, call_date date, "
        "provider_id string")
    old.write.saveAsTable(name)
    run = job.update_insights(spark, seg, meta, name, echo_model)
    assert {r.file_name for r in run.rows.collect()} == {"bx.wav", "c.wav"}
    table = {r.file_name: r for r in spark.table(name).collect()}
    assert "billing_mentioned" in spark.table(name).columns
    assert table["a.wav"].billing_mentioned is None
    assert table["a.wav"].call_topic == "old topic"
    assert table["c.wav"].billing_mentioned == "no"


class OutageModel(EchoModel):
    """Fails every request but those for a.wav while ``flag`` exists."""

    def __init__(self, flag):
        self.flag = flag

    def __call__(self, prompt, request_id=None):
        if os.path.exists(self.flag) and request_id != "a.wav":
            raise ConnectionError("the model is away")
        return super().__call__(prompt, request_id)


def test_overwrite_keeps_values_in_their_columns(spark, tmp_path):
    """A catalog table with another column order and one more column."""
    name = "insights_other_order"
    spark.sql(f"CREATE TABLE {name} (call_topic STRING, note STRING, "
              f"file_name STRING) USING parquet LOCATION '{tmp_path}/t'")
    try:
        new = spark.createDataFrame([("a.wav", "refill")],
                                    "file_name string, call_topic string")
        sinks.overwrite(new, name, new.schema)
        row = spark.table(name).first()
        assert (row.file_name, row.call_topic, row.note) == (
            "a.wav", "refill", None)
    finally:
        spark.sql(f"DROP TABLE {name}")
