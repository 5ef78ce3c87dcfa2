"""Flatten JSON documents with an unknown schema into their leaf values.

Spark has no expression that recurses to arbitrary depth, so both public functions are Arrow UDFs.
They return null unless the input is a single valid JSON object or array.
"""

import json
import re
import sys
from collections import Counter
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from advertmill.functions import ColumnOrName

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_STRING_OR_BRACKET = re.compile(r'("(?:[^"\\]++|\\.)*+"?|[\[\]{}])')


def leaf_values(text: ColumnOrName) -> Column:
    """Return (path, value) per leaf. Paths include array indices; numbers are kept verbatim."""
    return _apply_json_udf(
        text, _list_leaf_values, "array<struct<path: string, value: string>>"
    )


def leaf_counts(text: ColumnOrName) -> Column:
    """Return (path, leaves, null_leaves) per field. Paths omit array indices."""
    schema = "array<struct<path: string, leaves: bigint, null_leaves: bigint>>"
    return _apply_json_udf(text, _count_fields, schema)


def _apply_json_udf(text: ColumnOrName, summarize: Callable, schema: str) -> Column:
    result_type = DataType.fromDDL(schema)
    arrow_type = to_arrow_type(result_type)

    def json_leaves(texts: pa.Array) -> pa.Array:
        documents = map(_try_parse_json, texts.cast(pa.large_binary()).to_pylist())
        return pa.array(
            [None if doc is None else summarize(doc) for doc in documents], arrow_type
        )

    return F.arrow_udf(json_leaves, result_type)(text)


def _try_parse_json(raw: bytes | None) -> dict | list | None:
    text = (raw or b"").decode(errors="replace")
    try:
        try:
            value = _load_with_placeholders(text, [])
        except RecursionError:
            value = _load_json_iteratively(text)
    except (ValueError, IndexError):
        return None
    return value if isinstance(value, dict | list) else None


def _load_with_placeholders(text: str, children: list) -> object:
    """Parse JSON, replacing each NaN placeholder with the next child. Extra NaNs raise an error."""
    remaining = children[::-1]
    return json.loads(
        text, parse_int=str, parse_float=str, parse_constant=lambda _: remaining.pop()
    )


def _load_json_iteratively(text: str) -> object:
    """Parse JSON of any depth without recursion, loading each array or object as it closes."""
    stack = [([], [])]
    for token in _STRING_OR_BRACKET.split(text):
        if token in ("[", "{"):
            stack.append(([], []))
        stack[-1][0].append(token)
        if token in ("]", "}"):
            tokens, children = stack.pop()
            stack[-1][0].append("NaN")
            stack[-1][1].append(_load_with_placeholders("".join(tokens), children))
    ((tokens, children),) = stack
    return _load_with_placeholders("".join(tokens), children)


def _iter_leaves(
    document: dict | list, count_places: bool
) -> Iterator[tuple[str, str | bool | None]]:
    """Yield (dotted path, value) per leaf. Paths include array indices if `count_places` is set."""
    stack = [("", document)]
    while stack:
        path, value = stack.pop()
        if isinstance(value, dict):
            stack += [(f"{path}.{key}", child) for key, child in value.items()]
        elif not isinstance(value, list):
            yield path[1:], value
        elif count_places:
            stack += [(f"{path}.{index}", child) for index, child in enumerate(value)]
        else:
            stack += [(path, child) for child in value]


def _encode_utf8(value: str | bool | None) -> bytes | None:
    """Encode a leaf as UTF-8, replacing lone surrogates, which JSON allows but UTF-8 does not."""
    if value is None:
        return None
    return (value if isinstance(value, str) else json.dumps(value)).encode(
        errors="replace"
    )


def _list_leaf_values(document: dict | list) -> list[tuple]:
    leaves = _iter_leaves(document, count_places=True)
    return [(_encode_utf8(path), _encode_utf8(value)) for path, value in leaves]


def _count_fields(document: dict | list) -> list[tuple]:
    leaves = list(_iter_leaves(document, count_places=False))
    total_counts = Counter(path for path, _ in leaves)
    null_counts = Counter(path for path, value in leaves if value is None)
    return [
        (_encode_utf8(path), total, null_counts[path])
        for path, total in total_counts.items()
    ]
