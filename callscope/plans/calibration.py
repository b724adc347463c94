"""How far the classifier's confidence agrees with human listeners."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callscope.functions.columns import EMOTION_LABELS
from callscope.functions.emotion import TEMPERATURE, emotion_label
from callscope.plans.stored_audio import labelled_scores
from callscope.sources import sinks

LOWEST, HIGHEST = 0.1, 10.0
# Temperatures tried at once, and how often the range around the best narrows.
TRIED, ROUNDS = 21, 4


@dataclass
class Calibration:
    rows: DataFrame       # one row each for the current and the fitted setting
    tenths: DataFrame     # setting, tenth of confidence, chunks, right, ...


def _confidence(temperature: Column | float) -> Column:
    """The largest probability of softmax(logits / temperature)."""
    top = F.array_max("logits")
    return 1 / F.aggregate("logits", F.lit(0.0), lambda total, z: total
                           + F.exp((z - top) / temperature))


def _log_loss(temperature: Column | float) -> Column:
    """Minus the log probability of the human label."""
    own = F.get("logits", F.array_position(F.array(*map(
        F.lit, EMOTION_LABELS)), F.col("human_label")).cast("int") - 1)
    return -F.log(_confidence(temperature)) + (
        F.array_max("logits") - own) / temperature


def best_temperature(scores: DataFrame, current: float) -> float:
    """The temperature with the least mean log loss, which has one minimum.
    Each step computes the loss at some temperatures in one pass."""
    low, high, best = LOWEST, HIGHEST, current
    for _ in range(ROUNDS):
        tried = np.geomspace(low, high, TRIED).tolist() + [best]
        losses = scores.agg(*[F.avg(_log_loss(t)) for t in tried]).first()
        at = int(np.argmin(losses))
        best = tried[at]
        step = (high / low) ** (1 / (TRIED - 1))
        low, high = max(LOWEST, best / step), min(HIGHEST, best * step)
    return best


def calibrate_confidence(labelled: DataFrame, stored: DataFrame,
                         model_factory: Callable,
                         current: float = TEMPERATURE) -> Calibration:
    """Compare the current temperature with the one that fits best.

    Every chunk with one human label and a valid result counts once; without
    any there are no rows.
    """
    scores = labelled_scores(labelled, stored, model_factory)
    settings = [] if scores.isEmpty() else [
        ("current", current), ("fitted", best_temperature(scores, current))]
    each = scores.crossJoin(F.broadcast(scores.sparkSession.createDataFrame(
        settings, "setting string, temperature double")))
    is_right = (emotion_label() == F.col("human_label")).cast("double")
    t = F.col("temperature")
    each = sinks.stage(each.select(
        "setting", "temperature", _log_loss(t).alias("loss"),
        _confidence(t).alias("confidence"), is_right.alias("right")),
        "calibration")
    measured = [F.count(F.lit(1)).alias("chunks"), F.avg("loss").alias("log_loss"),
                F.avg("confidence").alias("mean_confidence"),
                F.avg("right").alias("accuracy")]
    tenth = F.least(F.floor(F.col("confidence") * 10), F.lit(9)).cast("int")
    return Calibration(
        each.groupBy("setting", "temperature").agg(*measured),
        each.groupBy("setting", tenth.alias("tenth")).agg(*measured).drop(
            "log_loss"))
