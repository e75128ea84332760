"""Read PHP-serialized arrays stored in text columns.

Product attributes and stored field lists are PHP `serialize()` output, where string
lengths count UTF-8 bytes and values nest. A regular expression would also pick up the
keys of nested arrays, so this is a small length-aware scanner over the bytes. It never
builds PHP objects: it only walks the value and reports the top-level keys or values.
Anything that does not parse completely (truncated, wrong lengths, trailing bytes)
yields None.

The scanners run inside Arrow-batched pandas UDFs, one column batch at a time.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


class _Bad(Exception):
    pass


def _read_until(data: bytes, pos: int, stop: int) -> tuple[bytes, int]:
    end = data.find(bytes([stop]), pos)
    if end < 0:
        raise _Bad()
    return data[pos:end], end + 1


def _read_int(data: bytes, pos: int, stop: int) -> tuple[int, int]:
    raw, pos = _read_until(data, pos, stop)
    try:
        return int(raw), pos
    except ValueError as exc:
        raise _Bad() from exc


def _value(data: bytes, pos: int) -> tuple[object, int]:
    """Parse one value at `pos`; return (python scalar or container marker, next pos)."""
    if pos >= len(data):
        raise _Bad()
    tag = data[pos:pos + 1]
    if tag == b"N":
        if data[pos:pos + 2] != b"N;":
            raise _Bad()
        return None, pos + 2
    if data[pos + 1:pos + 2] != b":":
        raise _Bad()
    pos += 2
    if tag in (b"i", b"b"):
        number, pos = _read_int(data, pos, ord(";"))
        return number, pos
    if tag == b"d":
        raw, pos = _read_until(data, pos, ord(";"))
        try:
            return float(raw), pos
        except ValueError as exc:
            raise _Bad() from exc
    if tag == b"s":
        length, pos = _read_int(data, pos, ord(":"))
        if length < 0 or data[pos:pos + 1] != b'"':
            raise _Bad()
        start = pos + 1
        end = start + length
        if data[end:end + 2] != b'";':
            raise _Bad()
        try:
            return data[start:end].decode("utf-8"), end + 2
        except UnicodeDecodeError as exc:
            raise _Bad() from exc
    if tag == b"a":
        _, pos = _array(data, pos)
        return _ARRAY, pos
    if tag == b"O":
        length, pos = _read_int(data, pos, ord(":"))
        if data[pos:pos + 1] != b'"' or data[pos + 1 + length:pos + 3 + length] != b'":':
            raise _Bad()
        _, pos = _array(data, pos + 3 + length)
        return _ARRAY, pos
    raise _Bad()


_ARRAY = object()


def _array(data: bytes, pos: int) -> tuple[list[tuple[object, object]], int]:
    """Parse `<n>:{key value ...}` starting after `a:`; return its (key, value) pairs."""
    count, pos = _read_int(data, pos, ord(":"))
    if count < 0 or data[pos:pos + 1] != b"{":
        raise _Bad()
    pos += 1
    pairs = []
    for _ in range(count):
        key, pos = _value(data, pos)
        if key is None or key is _ARRAY or isinstance(key, float):
            raise _Bad()
        value, pos = _value(data, pos)
        pairs.append((key, value))
    if data[pos:pos + 1] != b"}":
        raise _Bad()
    return pairs, pos + 1


def _top_level(text: str | None) -> list[tuple[object, object]] | None:
    if text is None:
        return None
    data = text.encode("utf-8")
    if not data.startswith(b"a:"):
        return None
    try:
        pairs, pos = _array(data, 2)
    except (_Bad, RecursionError):
        return None
    return pairs if pos == len(data) else None


def array_keys(text: str | None) -> list[str] | None:
    """Top-level keys of a serialized array, in stored order; None if it does not parse."""
    pairs = _top_level(text)
    return None if pairs is None else [str(k) for k, _ in pairs]


def array_values(text: str | None) -> list[str] | None:
    """Top-level scalar values of a serialized array as text (nested arrays skipped)."""
    pairs = _top_level(text)
    if pairs is None:
        return None
    out = []
    for _, v in pairs:
        if v is None or v is _ARRAY:
            continue
        out.append(v if isinstance(v, str) else str(v))
    return out


@F.pandas_udf(T.ArrayType(T.StringType()))
def _keys_udf(values: pd.Series) -> pd.Series:
    return values.map(array_keys)


@F.pandas_udf(T.ArrayType(T.StringType()))
def _values_udf(values: pd.Series) -> pd.Series:
    return values.map(array_values)


def php_array_keys(value: Column) -> Column:
    """Top-level keys of a serialized array column; null when unparsable."""
    return _keys_udf(value)


def php_array_values(value: Column) -> Column:
    """Top-level values of a serialized array column; null when unparsable."""
    return _values_udf(value)


# Separator of the second stored encoding of field lists: `a:Text%s%b:Text`.
TEXT_JOINED_SEPARATOR = ":Text%s%"
TEXT_JOINED_SUFFIX = ":Text"


def registry_fields(value: Column) -> Column:
    """Decode a stored field list: a serialized array gives its values; a
    `:Text%s%`-joined text is split on the separator after its final `:Text` is
    dropped; '', null or anything else gives []."""
    empty = F.array().cast("array<string>")
    body = F.regexp_replace(value, TEXT_JOINED_SUFFIX + "$", "")
    return (
        F.when(value.isNull() | (value == ""), empty)
        .when(value.rlike(r"^a:\d+:\{"), F.coalesce(php_array_values(value), empty))
        .when(value.endswith(TEXT_JOINED_SUFFIX), F.split(body, TEXT_JOINED_SEPARATOR))
        .otherwise(empty)
    )
