"""Strict JSON parsing for API responses."""

from __future__ import annotations

from secrets import token_hex

from pyspark.sql import Column
from pyspark.sql import functions as F

from fillbook.functions.columns import let

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_END_SENTINEL = "end_of_reply"


def parse_json_object(text: Column, data_type: str) -> Column:
    """Parse exactly one JSON object as a struct or map, returning null for any other input.

    ``from_json`` ignores trailing content after the first value. To detect it, the text is wrapped
    in a two-element array whose second element is a random sentinel that the input cannot forge.
    """
    nonce = token_hex(16)
    wrapped = F.concat(F.lit("["), text, F.lit(f',{{"{_END_SENTINEL}":"{nonce}"}}]'))
    is_struct = data_type.startswith("struct<")
    element_type = (
        f"{data_type[:-1]}, {_END_SENTINEL}: string>" if is_struct else data_type
    )
    elements = F.from_json(wrapped, f"array<{element_type}>", STRICT_JSON_OPTIONS)

    def extract_payload(parsed: Column) -> Column:
        value = (
            F.get(parsed, 0).dropFields(_END_SENTINEL)
            if is_struct
            else F.get(parsed, 0)
        )
        return F.when(
            (F.size(parsed) == 2) & (F.get(parsed, 1)[_END_SENTINEL] == nonce), value
        )

    return let(elements, extract_payload)


def prevent_filter_pushdown(parsed: Column) -> Column:
    """Block predicate pushdown on a column so downstream filters do not re-parse the text.

    Spark inlines expressions into pushed-down filters, but does not inline generator output.
    """
    return F.explode(F.array(parsed))
