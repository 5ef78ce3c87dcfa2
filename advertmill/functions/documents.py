"""Strict parsing of JSON documents whose field types may be inconsistent.

On its own, `from_json` accepts invalid JSON and discards an entire array when one item does not
match the schema. Documents are therefore validated first, and arrays are read as lists of JSON
strings that are parsed individually. Strings are never read through a variant: Spark decodes those
with the JVM's default charset, which corrupts accented characters on hosts without a UTF-8 locale.
"""

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from advertmill.functions import ColumnOrName

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_END_SENTINEL = "end of the parsed document"
_STRING_CONTENT = r'(?:[^"\\]++|\\.)*+'


def is_valid_json(text: ColumnOrName, opening_chars: str = "{[") -> Column:
    """Check that a string is exactly one valid JSON value starting with one of `opening_chars`."""
    # Spark ignores content after the first value, so wrap the input in an array with a sentinel as
    # the second item. Any trailing content then makes the array invalid or adds items to it.
    wrapped = F.concat(F.lit("["), text, F.lit(f',"{_END_SENTINEL}"]'))
    trailing_items = F.slice(
        F.from_json(wrapped, "array<string>", _STRICT_JSON_OPTIONS), 2, 2
    )
    return first_json_char(text).isin(*opening_chars) & trailing_items.eqNullSafe(
        F.lit([_END_SENTINEL])
    )


def first_json_char(text: ColumnOrName) -> Column:
    """Return the first character after JSON whitespace: '{' for an object, '[' for an array."""
    return F.substring(F.ltrim(text, F.lit(" \t\r\n")), 1, 1)


def parse_json_at_path(document: ColumnOrName, schema: str, path: str = "") -> Column:
    """Parse the value at a dotted `path` in a valid document. The path may start with an index.

    Fields that do not match the schema are null. Any value can be read as a string, but only a
    JSON integer can be read as an integer.
    """
    keys = path.split(".") if path else []
    while keys and keys[0].isdigit():
        document = F.get(F.from_json(document, "array<string>"), int(keys.pop(0)))
    for key in reversed(keys):
        schema = f"struct<`{key}`: {schema}>"
    return reduce(lambda value, key: value[key], keys, F.from_json(document, schema))


def extract_json_array_items(document: ColumnOrName, path: str) -> Column:
    """Return the items of the array at `path` as JSON strings, replacing string items that could
    be mistaken for objects with '""'.

    The string "{}" and the object {} are indistinguishable when read as strings. The rare documents
    that may contain such an item are parsed again with their string values blanked to disambiguate.
    """
    string_pattern = rf'(")(?:({_STRING_CONTENT}"\s*+:)|{_STRING_CONTENT}("))'
    blanked_items = parse_json_at_path(
        F.regexp_replace(document, string_pattern, "$1$2$3"), "array<string>", path
    )
    is_ambiguous = F.regexp_like(document, F.lit(r'[\[,]\s*+"[ \\{]'))
    return F.zip_with(
        parse_json_at_path(document, "array<string>", path),
        F.when(is_ambiguous, blanked_items).otherwise(F.array()),
        lambda item, blanked_item: F.when(blanked_item == "", '""').otherwise(item),
    )


def quote_json_decimals(document: ColumnOrName) -> Column:
    """Quote the decimal numbers in a valid document to preserve their original formatting.

    Otherwise 120000.50 would be parsed as a number and returned as the string '120000.5'.
    """
    skip_pattern = rf'[^"0-9-]++|"{_STRING_CONTENT}"|(?!-0)-?[0-9]++(?![.eE])'
    return F.regexp_replace(
        document, rf"\G((?:{skip_pattern})*+)([-+.0-9eE]++)", '$1"$2"'
    )


def extract_json_scalar(document: ColumnOrName, path: str) -> Column:
    """Return the value at `path` as a string, or null if it is an object or array."""
    value_type = F.schema_of_variant(parse_json_at_path(document, "variant", path))
    return F.when(
        ~value_type.rlike("^(OBJECT|ARRAY)"),
        parse_json_at_path(document, "string", path),
    )


def extract_url_parameter(url: ColumnOrName, name: str) -> Column:
    """Return the first query parameter called `name`, percent-decoded once as UTF-8.

    A '+' is preserved. Returns '' if the parameter is missing and null if it cannot be decoded.
    """
    pattern = rf"\A[^?#]*+\?(?:[^#]*?&)??\Q{name}\E(?:=([^&#]*+))?(?:[&#]|\z)"
    escaped = F.replace(F.regexp_extract(url, pattern, 1), F.lit("+"), F.lit("%2B"))
    # Invalid bytes decode to U+FFFD, so mask any genuine U+FFFD before checking for them.
    masked = F.try_url_decode(F.regexp_replace(escaped, r"(?i)%EF%BF%BD|\uFFFD", "_"))
    return F.when(~masked.contains("\ufffd"), F.try_url_decode(escaped))
