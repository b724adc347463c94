"""Adapters for user-supplied models: an exported speech-emotion classifier
and a language-model endpoint.

Both are plain callables with the shapes the jobs expect, built on the
workers from picklable factories (``functools.partial`` of the classes), so
each task loads its model or opens its connection once.
"""

from __future__ import annotations

import functools
import json
import os
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable

import numpy as np


def _local_model_path(path: str) -> str:
    """``path`` itself, or the copy shipped to the workers with
    ``SparkContext.addFile`` under its base name."""
    if os.path.exists(path):
        return path
    from pyspark import SparkFiles
    return SparkFiles.get(os.path.basename(path))


class OnnxEmotionClassifier:
    """Waveform classifier exported to ONNX (for example a fine-tuned
    wav2vec2 sequence classifier).

    Input is one chunk of 16 kHz mono samples; like the feature extractors
    of such models it is normalized to zero mean and unit variance, then fed
    as a (1, samples) float32 tensor.  The first output's first row is
    returned as the logits.
    """

    def __init__(self, model: str | bytes, normalize: bool = True,
                 threads: int = 1, session=None):
        if session is None:
            import onnxruntime as ort
            opts = ort.SessionOptions()
            opts.intra_op_num_threads = threads
            session = ort.InferenceSession(
                model if isinstance(model, bytes) else _local_model_path(model),
                opts, providers=["CPUExecutionProvider"])
        self.session = session
        self.input_name = session.get_inputs()[0].name
        self.normalize = normalize

    def __call__(self, chunk: np.ndarray, sample_rate: int) -> np.ndarray:
        x = np.asarray(chunk, dtype=np.float32)
        if self.normalize and x.size:
            x = (x - x.mean()) / np.sqrt(x.var() + 1e-7)
        out = self.session.run(None, {self.input_name: x[None, :]})[0]
        return np.asarray(out, dtype=np.float64).reshape(-1)


def onnx_classifier_factory(model: str | bytes, **options) -> Callable:
    """A picklable factory for :class:`OnnxEmotionClassifier`.

    ``model`` is the content of a small ONNX file, or its path.  On a
    cluster, ship a file first with ``spark.sparkContext.addFile`` or keep
    it on storage every worker mounts.
    """
    return functools.partial(OnnxEmotionClassifier, model, **options)


class ChatCompletionClient:
    """Client of an OpenAI-compatible chat-completions endpoint.

    Sends the prompt as one user message with no decoding options and
    returns the first choice's text.  Rate limits and server errors are
    retried with exponential backoff; the request id travels in the
    ``X-Request-Id`` header so the service can deduplicate a retried call.
    ``send`` (request body, headers) -> response body can replace the HTTP
    transport.
    """

    RETRY_STATUS = {408, 429, 500, 502, 503, 504}

    def __init__(self, url: str, model: str | None = None,
                 headers: dict[str, str] | None = None, timeout: float = 120,
                 retries: int = 4, backoff: float = 1.0,
                 send: Callable[[bytes, dict], bytes] | None = None):
        self.url = url
        self.model = model
        self.headers = {"Content-Type": "application/json", **(headers or {})}
        self.timeout = timeout
        self.retries = retries
        self.backoff = backoff
        self.send = send or self._post

    def _post(self, body: bytes, headers: dict) -> bytes:
        req = urllib.request.Request(self.url, data=body, headers=headers,
                                     method="POST")
        with urllib.request.urlopen(req, timeout=self.timeout) as resp:
            return resp.read()

    def __call__(self, prompt: str, request_id: str | None = None) -> str:
        payload = {"messages": [{"role": "user", "content": prompt}]}
        if self.model:
            payload["model"] = self.model
        body = json.dumps(payload).encode("utf-8")
        headers = dict(self.headers)
        if request_id is not None:
            # Headers hold printable ASCII only.
            headers["X-Request-Id"] = urllib.parse.quote(
                request_id, safe=" !#$&'()*+,/:;=?@[]~")
        for attempt in range(self.retries + 1):
            try:
                reply = json.loads(self.send(body, headers))
                return reply["choices"][0]["message"]["content"]
            except urllib.error.HTTPError as exc:
                if exc.code not in self.RETRY_STATUS or attempt == self.retries:
                    raise
            except (urllib.error.URLError, TimeoutError):
                if attempt == self.retries:
                    raise
            time.sleep(self.backoff * (2 ** attempt))
        raise RuntimeError("unreachable")


def chat_client_factory(url: str, **options) -> Callable:
    """A picklable factory for :class:`ChatCompletionClient`."""
    return functools.partial(ChatCompletionClient, url, **options)
