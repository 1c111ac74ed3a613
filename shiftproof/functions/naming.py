"""Naming conventions for target tables and columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_WORD_BOUNDARY = r"[_ ]|(?<=[a-z0-9])(?=[A-Z])"


def snake_case(name: Column) -> Column:
    """Convert a name to snake_case, e.g. 'fooXMLData' to 'foo_xmldata'."""
    return F.array_join(F.transform(_words(name), lambda word: F.lower(word)), "_")


def pascal_case(name: Column) -> Column:
    """Convert a name to PascalCase, e.g. 'ORDER_LINE no' to 'OrderLineNo'."""
    return F.array_join(F.transform(_words(name), _capitalise), "")


CONVENTIONS = {
    "preserve": lambda name: name,
    "lowercase": F.lower,
    "snake_case": snake_case,
    "pascal_case": pascal_case,
}


def looks_like_key(name: Column) -> Column:
    """Check whether a column name is ID or ends in _ID. A bare ID suffix would match 'PAID'."""
    upper_name = F.upper(name)
    return (upper_name == "ID") | upper_name.endswith("_ID")


def bracketed(name: Column) -> Column:
    """Quote an identifier with square brackets for the target SQL dialect."""
    return F.concat(F.lit("["), F.replace(name, F.lit("]"), F.lit("]]")), F.lit("]"))


def _words(name: Column) -> Column:
    return F.array_remove(F.split(name, _WORD_BOUNDARY), "")


def _capitalise(word: Column) -> Column:
    return F.concat(F.upper(F.substring(word, 1, 1)), F.lower(F.substr(word, F.lit(2))))
