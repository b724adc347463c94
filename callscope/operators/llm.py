"""Language-model completion as a Spark stage.

The model is supplied by the user as a picklable factory; each Python worker
sends one request per non-NULL prompt and keeps a few of them open at once,
each through a client of its own.  The
UDF is marked nondeterministic so that Catalyst never duplicates or
re-orders the call, and callers stage its output before reading it twice.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from queue import Empty, SimpleQueue
from typing import Protocol

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


class CompletionClient(Protocol):
    """What a language-model client must offer.

    ``request_id`` identifies the unit of work (a call or a segment) so that
    a client can deduplicate retried requests; plain clients ignore it.
    """

    def __call__(self, prompt: str, request_id: str | None = None) -> str:
        ...


ClientFactory = Callable[[], CompletionClient]

COMPLETION = T.StructType([T.StructField("response", T.StringType()),
                           T.StructField("error", T.StringType())])


def _error_text(exc: BaseException) -> str:
    # Only the exception type and message: never the prompt, which holds
    # patient speech.
    msg = str(exc).splitlines()[0] if str(exc) else ""
    return f"{type(exc).__name__}: {msg}" if msg else type(exc).__name__


# Requests that a task keeps open at once.
IN_FLIGHT = 8


def completion_udf(factory: ClientFactory, in_flight: int = IN_FLIGHT):
    """Iterator pandas UDF (prompt, request_id) -> struct<response, error>."""

    def run(batches: Iterator[tuple[pd.Series, pd.Series]]
            ) -> Iterator[pd.DataFrame]:
        idle: SimpleQueue[CompletionClient] = SimpleQueue()
        idle.put(factory())  # a broken factory fails the task

        def ask(prompt, rid) -> tuple[str | None, str | None]:
            if prompt is None or (isinstance(prompt, float)
                                  and pd.isna(prompt)):
                return None, None
            client = None
            try:
                try:
                    client = idle.get_nowait()
                except Empty:
                    client = factory()
                out = client(prompt, None if rid is None else str(rid))
                return None if out is None else str(out), None
            except Exception as exc:  # one failed request, not the task
                return None, _error_text(exc)
            finally:
                if client is not None:
                    idle.put(client)

        with ThreadPoolExecutor(in_flight) as pool:
            for prompts, ids in batches:
                yield pd.DataFrame(list(pool.map(ask, prompts, ids)),
                                   columns=["response", "error"], dtype=object)

    return F.pandas_udf(run, COMPLETION).asNondeterministic()


def complete(df: DataFrame, factory: ClientFactory, prompt: str = "prompt",
             request_id: str | Column | None = None,
             concurrency: int | None = None,
             in_flight: int = IN_FLIGHT) -> DataFrame:
    """Add ``response`` and ``llm_error`` columns to ``df``.

    ``concurrency`` sets how many tasks send requests at once, by default as
    many as the cluster runs tasks.  The rows are always spread over them: a
    few rows make small partitions, but each costs a whole request.  Each task
    keeps up to ``in_flight`` requests open.
    """
    df = df.repartition(concurrency or
                        df.sparkSession.sparkContext.defaultParallelism)
    rid = (F.lit(None).cast("string") if request_id is None
           else (F.col(request_id) if isinstance(request_id, str)
                 else request_id))
    out = df.withColumn("_llm", completion_udf(factory, in_flight)(
        F.col(prompt), rid))
    return out.select("*", F.col("_llm.response").alias("response"),
                      F.col("_llm.error").alias("llm_error")).drop("_llm")


def register_sql_function(spark, name: str, factory: ClientFactory) -> None:
    """Make the completion callable from SQL as ``name(prompt, request_id)``."""
    spark.udf.register(name, completion_udf(factory))
