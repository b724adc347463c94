"""Reading the structured fields out of free-text language-model replies."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from callscope.functions.columns import col

# The fields the insight prompt asks for, and the key 'billing' is stored as
# the column billing_mentioned.
REPLY_KEYS = ["overall_sentiment", "provider_sentiment", "patient_sentiment",
              "call_topic", "issue_resolved", "billing"]

# Shortest '{' ... '}' that holds no line break: the original one-line rule.
SINGLE_LINE_OBJECT = r"\{[^\n\r]*?\}"

# What stands before a number outside all strings, and the number.
_NUMBER = (r'\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+")*+)'
           r'(-?\d++(?:\.\d++)?+(?:[eE][+-]?\d++)?+)')

_REPLY_SCHEMA = T.StructType([T.StructField(k, T.StringType(), True)
                              for k in REPLY_KEYS])


def single_line_object(reply="raw_llm_response") -> Column:
    """First single-line '{...}' of the reply, '' when there is none."""
    return F.regexp_extract(col(reply), SINGLE_LINE_OBJECT, 0)


def is_json_object(text) -> Column:
    """True when the text parses as a JSON object by the strict rules: no
    single quotes and no raw control characters in strings."""
    strict = F.from_json(col(text), "map<string,string>",
                         {"allowSingleQuotes": "false"})
    return F.json_object_keys(col(text)).isNotNull() & strict.isNotNull()


def from_first_brace(reply="raw_llm_response") -> Column:
    """The reply from its first '{' on; NULL without one."""
    r = col(reply)
    pos = F.instr(r, "{")
    return F.when(pos > 0, F.substr(r, pos))


def parse_reply(reply="raw_llm_response") -> Column:
    """Struct of the six reply fields, read with a full JSON parser.

    Parsing starts at the first '{' and stops at the end of the first
    complete object, so pretty-printed, fenced, nested or trailing-prose
    replies are read.  Keys match exactly; a repeated key keeps its last
    value; booleans and numbers come back as they are written (1.50 stays
    1.50).  Anything that is not a complete object gives NULL fields.
    """
    body = from_first_brace(reply)
    parsed = F.from_json(body, _REPLY_SCHEMA, {"mode": "PERMISSIVE"})
    # The parser rounds and reformats numbers, but not strings.
    quoted = F.from_json(F.regexp_replace(body, _NUMBER, '$1"$2"'),
                         _REPLY_SCHEMA, {"mode": "PERMISSIVE"})
    fields = [F.when(parsed[k].rlike(r"^[{\[]"), parsed[k]).otherwise(
        quoted[k]).alias(k) for k in REPLY_KEYS]
    return F.when(is_json_object(body), F.struct(*fields))


def parse_reply_single_line(reply="raw_llm_response") -> Column:
    """The six fields by the original rule: JSON path lookups on the first
    single-line object.  Nested objects and multi-line replies give NULLs."""
    obj = single_line_object(reply)
    return F.struct(*[F.get_json_object(obj, f"$.{k}").alias(k)
                      for k in REPLY_KEYS])


def reply_fields(parsed: Column) -> list[Column]:
    """The six parsed fields as output columns, billing as billing_mentioned."""
    out = []
    for k in REPLY_KEYS:
        name = "billing_mentioned" if k == "billing" else k
        out.append(parsed.getField(k).alias(name))
    return out
