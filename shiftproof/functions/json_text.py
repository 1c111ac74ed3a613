"""Strict validation of JSON strings."""

import operator

from pyspark.sql import Column
from pyspark.sql import functions as F

from shiftproof.functions.arrays import let, prefix_scan
from shiftproof.functions.logic import build_struct
from shiftproof.functions.text import is_full_match

_SPACE = r"[ \t\r\n]"
_STRING = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
_OTHER_SCALAR = (
    r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+|true|false|null"
)
_TOKEN = rf"{_SPACE}|[\[\]{{}}:,]|{_STRING}|{_OTHER_SCALAR}"
# Matches a non-nested array or object, where `s` is a string and `v` is any other value.
_FLAT_CONTAINER = r"\[(?:[sv](?:,[sv])*+)?\]|\{(?:s:[sv](?:,s:[sv])*+)?\}"


def is_json_document(text: Column) -> Column:
    """Check whether `text` is exactly one well-formed JSON object or array (null for null input).

    Spark's parser accepts single quotes and trailing text, and rejects deep nesting and long
    numbers. Instead, one regex validates the tokens and another validates the flattened structure.
    """
    has_valid_tokens = is_full_match(text, rf"{_SPACE}*+[\[{{](?:{_TOKEN})*+")
    structure = F.regexp_replace(
        F.regexp_replace(text, _STRING, "s"), _OTHER_SCALAR, "v"
    )
    flattened = let(F.regexp_extract_all(structure, F.lit(r"\S"), 0), _order_by_depth)
    has_valid_structure = is_full_match(flattened, f"v(?:{_FLAT_CONTAINER})++")
    return F.when(text.isNotNull(), has_valid_tokens & has_valid_structure)


def _order_by_depth(symbols: Column) -> Column:
    """Concatenate symbols by nesting depth, leaving a `v` placeholder for each container."""

    def open_bracket_flag(symbol: Column) -> Column:
        return symbol.isin("[", "{").cast("int")

    def close_bracket_flag(symbol: Column) -> Column:
        return symbol.isin("]", "}").cast("int")

    def build_sort_entries(depth_after: Column, index: Column) -> Column:
        symbol = symbols[index]
        entry = build_struct(
            level=depth_after + close_bracket_flag(symbol), at=index, symbol=symbol
        )
        placeholder = build_struct(level=depth_after - 1, at=index, symbol="v")
        return F.when(
            open_bracket_flag(symbol) == 1, F.array(entry, placeholder)
        ).otherwise(F.array(entry))

    depths = prefix_scan(
        F.transform(symbols, lambda x: open_bracket_flag(x) - close_bracket_flag(x)),
        operator.add,
    )
    return F.array_join(
        F.sort_array(F.flatten(F.transform(depths, build_sort_entries)))["symbol"], ""
    )
