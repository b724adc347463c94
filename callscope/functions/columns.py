"""Column expressions shared by the segment, emotion and insight operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TARGET_RATE = 16000

# Emotion classes in the classifier's output index order.
EMOTION_LABELS = ["angry", "calm", "upset", "fearful", "happy", "sad",
                  "neutral", "surprised"]

# Labels that count as patient distress.
DISTRESS_LABELS = ["angry", "upset", "fearful", "sad"]

# Characters treated as white space when texts are split into words.
WORD_SPACE = "[ \\t\\n\\r]"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_finite(c) -> Column:
    """True when the value is a number other than NaN and +-Infinity."""
    c = col(c)
    return (c.isNotNull() & ~F.isnan(c)
            & (c != float("inf")) & (c != float("-inf")))


def usable_times(start="start", end="end") -> Column:
    """Finite start and end with 0 <= start <= end."""
    return (is_finite(start) & is_finite(end) & (col(start) >= 0)
            & (col(start) <= col(end)))


def sample_index(c, rate: int = TARGET_RATE) -> Column:
    """Seconds to a sample index: multiply in doubles, truncate toward zero.

    NULL, NaN or infinite seconds give NULL.
    """
    c = col(c)
    return F.when(is_finite(c), (c * F.lit(float(rate))).try_cast("long"))


def trim_spaces(c) -> Column:
    """Remove leading and trailing space characters."""
    return F.trim(col(c))


def strip_ws(c) -> Column:
    """Remove leading and trailing white space of any kind."""
    return F.regexp_replace(col(c), r"^\s+|\s+$", "")


def norm_value(c) -> Column:
    """Lower case without outer white space, as LLM field values compare."""
    return F.lower(strip_ws(c))


def speaker_role(speaker="speaker") -> Column:
    """'LEFT' (provider) or 'RIGHT' (patient) after trimming, else 'OTHER'."""
    u = F.upper(trim_spaces(speaker))
    return F.when(u.isin("LEFT", "RIGHT"), u).otherwise(F.lit("OTHER"))


def speaker_channel(speaker="speaker") -> Column:
    """Stereo channel read for a speaker: 0 for LEFT in any letter case.

    There is no trimming, and every other value, NULL included, reads 1.
    """
    return F.when(F.upper(col(speaker)) == "LEFT", F.lit(0)).otherwise(
        F.lit(1)).cast("int")


def speaker_line(speaker="speaker", text="text") -> Column:
    """'speaker: text'; NULL when either part is NULL."""
    return F.concat(col(speaker), F.lit(": "), col(text))


def is_distress(label="emotion_label") -> Column:
    return col(label).isin(*DISTRESS_LABELS)


def label_rank(label="emotion_label") -> Column:
    """Position of a label in the class order; unknown labels sort last."""
    return F.coalesce(
        F.array_position(F.array(*[F.lit(x) for x in EMOTION_LABELS]),
                         col(label)),
        F.lit(len(EMOTION_LABELS) + 1)).cast("int")


def provider_code(op_id="op_id") -> Column:
    """Registry provider code: trimmed, upper case, 'P' before bare digits."""
    p = F.upper(trim_spaces(op_id))
    return F.when(p.rlike("^[0-9]+$"), F.concat(F.lit("P"), p)).otherwise(p)


def file_name_of(path="path") -> Column:
    """Last '/'-separated part of a storage path, exactly as written."""
    return F.substring_index(col(path), "/", -1)


def as_float(c) -> Column:
    """Round a double to the nearest 32-bit float, as the emotion table stores."""
    return col(c).cast("float")


def to_hours(later, earlier) -> Column:
    """Difference of two wall-clock timestamps in hours, as a double."""
    return ((F.unix_micros(col(later).cast("timestamp"))
             - F.unix_micros(col(earlier).cast("timestamp"))) / 3.6e9)
