"""Model adapters with their transport or runtime replaced by fakes made
up for the test (no model file and no network are used)."""

from __future__ import annotations

import io
import json
import urllib.error

import numpy as np
import pytest

from callscope.operators.clients import (ChatCompletionClient,
                                         OnnxEmotionClassifier)


class FakeInput:
    name = "input_values"


class FakeSession:
    """Stands in for an ONNX session: logits are the input's mean, standard
    deviation and length."""

    def __init__(self):
        self.seen = None

    def get_inputs(self):
        return [FakeInput()]

    def run(self, outputs, feeds):
        x = feeds["input_values"]
        self.seen = x
        return [np.array([[x.mean(), x.std(), x.shape[1]]], dtype=np.float32)]


def test_classifier_normalizes_and_returns_logits():
    session = FakeSession()
    clf = OnnxEmotionClassifier("unused.onnx", session=session)
    z = clf(np.array([0.5, 1.5, 0.5, 1.5], dtype=np.float32), 16000)
    assert session.seen.shape == (1, 4) and session.seen.dtype == np.float32
    assert z.shape == (3,)
    assert abs(z[0]) < 1e-6 and abs(z[1] - 1.0) < 1e-3 and z[2] == 4


def test_chat_client_sends_one_message_and_reads_the_reply():
    sent = []

    def send(body, headers):
        sent.append((json.loads(body), headers))
        return json.dumps({"choices": [{"message": {"content": "{}"}}]}
                          ).encode()

    client = ChatCompletionClient("http://endpoint", model="m", send=send)
    assert client("hello", "call-1.wav") == "{}"
    body, headers = sent[0]
    assert body == {"messages": [{"role": "user", "content": "hello"}],
                    "model": "m"}
    assert headers["X-Request-Id"] == "call-1.wav"


def test_chat_client_retries_rate_limits_only():
    calls = []

    def flaky(body, headers):
        calls.append(1)
        if len(calls) < 3:
            raise urllib.error.HTTPError("u", 429, "busy", {}, io.BytesIO())
        return b'{"choices": [{"message": {"content": "ok"}}]}'

    client = ChatCompletionClient("http://endpoint", send=flaky, backoff=0)
    assert client("p") == "ok" and len(calls) == 3

    def denied(body, headers):
        raise urllib.error.HTTPError("u", 403, "no", {}, io.BytesIO())

    with pytest.raises(urllib.error.HTTPError):
        ChatCompletionClient("http://endpoint", send=denied, backoff=0)("p")


class UpperModel:
    """Stub language model for the test: replies with the prompt in capitals."""

    def __call__(self, prompt, request_id=None):
        return prompt.upper()


def upper_model():
    return UpperModel()


def test_completion_is_callable_from_sql(spark):
    from callscope.operators.llm import register_sql_function
    register_sql_function(spark, "complete_test", upper_model)
    spark.createDataFrame([("a", "hi"), ("b", None)], "k string, p string"
                          ).createOrReplaceTempView("prompts_test")
    rows = {r.k: r.c for r in spark.sql(
        "SELECT k, complete_test(p, k) AS c FROM prompts_test").collect()}
    assert rows["a"]["response"] == "HI" and rows["a"]["error"] is None
    assert rows["b"]["response"] is None
