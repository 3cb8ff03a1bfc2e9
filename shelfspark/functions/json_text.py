"""Strict validation of JSON strings.

Spark's parsers stop after the first value and return partial results for malformed input, so a
successful parse does not imply valid JSON. These checks wrap the text in an array, followed by a
sentinel. The text is one complete value only if the sentinel is parsed as the second element.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, concat, from_json, lit, struct

from shelfspark.functions import ColumnOrName

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_END_SENTINEL = "__end_of_text__"


def is_json(text: ColumnOrName) -> Column:
    """Check whether the text is exactly one valid JSON value. Never returns null."""
    values = _parse_with_sentinel(text, f'"{_END_SENTINEL}"', "string")
    return F.slice(values, 2, 2).eqNullSafe(array(lit(_END_SENTINEL)))


def is_json_object(text: ColumnOrName) -> Column:
    """Check whether the text is exactly one valid JSON object. Never returns null.

    The schema selects no payload fields, so the parser validates without materializing them.
    """
    objects = _parse_with_sentinel(
        text, f'{{"{_END_SENTINEL}":true}}', f"struct<{_END_SENTINEL}:boolean>"
    )
    non_sentinel = struct(lit(None).cast("boolean").alias(_END_SENTINEL))
    return objects.eqNullSafe(
        array(non_sentinel, struct(lit(True).alias(_END_SENTINEL)))
    )


def _parse_with_sentinel(
    text: ColumnOrName, sentinel: str, element_type: str
) -> Column:
    json_array = concat(lit("["), text, lit(f",{sentinel}]"))
    return from_json(json_array, f"array<{element_type}>", _STRICT_JSON_OPTIONS)
