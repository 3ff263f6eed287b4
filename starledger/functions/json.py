"""Strict parsing of one JSON object per line."""

from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# Randomly generated to avoid collisions with the input data.
_END_SENTINEL = f"end_{uuid4().hex}"


def parse_json_struct(line: Column, fields_ddl: str) -> Column:
    """Parse a line into a struct of the given DDL fields. Return null unless it is exactly one complete JSON object.

    A type mismatch nulls only the affected field.
    """
    return _parse_strict(
        line,
        f"struct<{fields_ddl}, {_END_SENTINEL} string>",
        lambda record: record.dropFields(_END_SENTINEL),
    )


def parse_json_map(line: Column) -> Column:
    """Parse a line into a map of strings. Return null unless it is exactly one complete JSON object."""
    return _parse_strict(line, "map<string,string>", lambda record: record)


def _parse_strict(
    line: Column, sql_type: str, postprocess: Callable[[Column], Column]
) -> Column:
    """Parse a JSON line, guarding against ``from_json`` ignoring trailing content or returning partial results.

    The line is wrapped in an array with a trailing sentinel. It is valid only if the parsed array
    has exactly two elements and the second is the sentinel.
    """
    wrapped = F.concat(F.lit("["), line, F.lit(f',{{"{_END_SENTINEL}":"."}}]'))
    parsed = F.from_json(wrapped, f"array<{sql_type}>", _STRICT_JSON_OPTIONS)
    valid = F.filter(
        F.array(parsed),
        lambda arr: (F.size(arr) == 2) & F.get(arr, 1)[_END_SENTINEL].isNotNull(),
    )
    return F.get(F.transform(valid, lambda arr: postprocess(F.get(arr, 0))), 0)
