"""Encode and decode Arrow attribute columns as fixed-width ``.dbf`` records."""

from __future__ import annotations

import codecs
import datetime as dt
import re
import struct
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# DBF format limits.
MAX_NAME_LENGTH = 10
MAX_TEXT_BYTES = 254

MAX_NUMBER_BYTES = 25
_DATE_BYTES = 8

_HEADER, _HEADER_BYTES = "<4BI2H20x", 32
_DESCRIPTOR = "<11sc4x2B14x"
_DESCRIPTOR_BYTES = 32
_VERSION = 3
_END_OF_HEADER = b"\r"
_END_OF_FILE = b"\x1a"
_DELETED = ord("*")
_DEFAULT_ENCODING = "iso8859-1"


@dataclass(frozen=True)
class DbfField:
    """A field descriptor: the name, type and byte range of one attribute in a record."""

    name: str
    kind: str
    offset: int
    width: int
    decimals: int

    @property
    def spark_type(self) -> str:
        """The Spark SQL type for this field."""
        if self.kind in "NF":
            return "double" if self.decimals or self.kind == "F" else "bigint"
        return {"L": "boolean", "D": "date"}.get(self.kind, "string")


@dataclass(frozen=True)
class DbfLayout:
    """The record count and layout parsed from a ``.dbf`` header."""

    records: int
    header_bytes: int
    record_bytes: int
    fields: tuple[DbfField, ...]

    @classmethod
    def read(cls, stream: BinaryIO) -> DbfLayout:
        """Read the header at the start of ``stream``."""
        *_, num_records, header_bytes, record_bytes = struct.unpack(
            _HEADER, stream.read(_HEADER_BYTES)
        )
        descriptors = stream.read(header_bytes - _HEADER_BYTES)
        fields, offset = [], 1
        for start in range(
            0, len(descriptors) - _DESCRIPTOR_BYTES + 1, _DESCRIPTOR_BYTES
        ):
            if descriptors.startswith(_END_OF_HEADER, start):
                break
            name, kind, width, decimals = struct.unpack_from(
                _DESCRIPTOR, descriptors, start
            )
            fields.append(
                DbfField(
                    name.split(b"\0")[0].decode(_DEFAULT_ENCODING),
                    kind.decode(),
                    offset,
                    width,
                    decimals,
                )
            )
            offset += width
        return cls(num_records, header_bytes, record_bytes, tuple(fields))

    def field(self, name: str) -> DbfField:
        """Look up a field by name, case-insensitively."""
        for field in self.fields:
            if field.name.upper() == name.upper():
                return field
        raise ValueError(
            f"no field {name}; the fields are {[field.name for field in self.fields]}"
        )


def resolve_encoding(code_page: str) -> str:
    """Return the Python codec name for a ``.cpg`` code page such as ``UTF-8``, ``ANSI 1252`` or ``88591``."""
    name = re.sub(r"(?i)^(?:ansi|oem) *", "", code_page.strip())
    name = re.sub(r"^8859-?", "iso8859-", name)
    return codecs.lookup(
        f"cp{name}" if name.isdigit() else name or _DEFAULT_ENCODING
    ).name


def is_not_deleted(records: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the records in a byte matrix that aren't flagged as deleted."""
    return records[:, 0] != _DELETED


def decode(
    records: np.ndarray, field: DbfField, encoding: str, dtype: pa.DataType
) -> pa.Array:
    """Decode one field from a byte matrix of records, trimming padding. Blank and malformed values become null."""
    values = _decode_cells(
        records[:, field.offset : field.offset + field.width], encoding
    )
    if field.kind == "C" and pa.types.is_string(dtype):
        return values
    values = pc.utf8_ltrim(values, " ")
    if pa.types.is_boolean(dtype):
        return pc.match_substring_regex(
            _null_unless_matches(values, "[TtYyFfNn]"), "[TtYy]"
        )
    if pa.types.is_date(dtype):
        return pc.strptime(values, "%Y%m%d", "s", error_is_null=True).cast(dtype)
    if pa.types.is_integer(dtype):
        return pc.replace_substring_regex(
            _null_unless_matches(values, r"[+-]?\d+(\.\d*)?"), r"\+|\..*", ""
        ).cast(dtype)
    if pa.types.is_floating(dtype):
        return _null_unless_matches(
            values, r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
        ).cast(dtype)
    return values.cast(dtype)


def truncate_field_names(columns: Sequence[str]) -> list[str]:
    """Truncate column names to the DBF limit of ten characters; raise ``ValueError`` if any then collide."""
    names = [column[:MAX_NAME_LENGTH] for column in columns]
    if not all(name.isascii() for name in names):
        raise ValueError(f"shapefile field names must be ASCII: {list(columns)}")
    if len({name.upper() for name in names}) < len(names):
        raise ValueError(
            f"column names collide when cut to {MAX_NAME_LENGTH} characters: {list(columns)}"
        )
    return names


def write(get_batches: Callable[[], Iterable[pa.RecordBatch]], file: BinaryIO) -> None:
    """Write one or more batches as a UTF-8 ``.dbf`` file, sizing each field to fit its longest value.

    ``get_batches`` is called twice: once to compute the record count and field widths, and once to write.
    """
    num_records, fields = 0, {}
    for batch in get_batches():
        num_records += batch.num_rows
        for name, (kind, decimals, texts) in zip(
            truncate_field_names(batch.column_names), map(_format_column, batch.columns)
        ):
            max_length = pc.max(pc.binary_length(_truncate_texts(texts))).as_py() or 1
            width = (
                MAX_NUMBER_BYTES
                if decimals
                else max(max_length, _DATE_BYTES if kind == "D" else 1)
            )
            fields[name] = max(fields.get(name, ()), (kind.encode(), width, decimals))
    widths = [width for _, width, _ in fields.values()]
    today = dt.date.today()
    header_bytes = _HEADER_BYTES + _DESCRIPTOR_BYTES * len(fields) + len(_END_OF_HEADER)
    date = (today.year - 1900, today.month, today.day)
    file.write(
        struct.pack(
            _HEADER, _VERSION, *date, num_records, header_bytes, 1 + sum(widths)
        )
    )
    file.write(
        b"".join(
            struct.pack(_DESCRIPTOR, name.encode(), *field)
            for name, field in fields.items()
        )
    )
    file.write(_END_OF_HEADER)
    for batch in get_batches():
        columns = [np.full((batch.num_rows, 1), ord(" "), np.uint8)]
        for width, (kind, _, texts) in zip(widths, map(_format_column, batch.columns)):
            columns.append(
                _encode_cells(_truncate_texts(texts), width, align_right=kind == "N")
            )
        file.write(np.hstack(columns).tobytes())
    file.write(_END_OF_FILE)


def _null_unless_matches(values: pa.Array, pattern: str) -> pa.Array:
    return pc.if_else(
        pc.match_substring_regex(values, f"^(?:{pattern})$"), values, None
    )


def _format_column(values: pa.Array) -> tuple[str, int, pa.StringArray]:
    """Return a column's DBF field type, decimal count and values formatted as strings."""
    if pa.types.is_boolean(values.type):
        return "L", 0, pc.if_else(values, "T", "F")
    if pa.types.is_date(values.type):
        return "D", 0, pc.replace_substring(values.cast(pa.string()), "-", "")
    if pa.types.is_floating(values.type):
        return "N", 15, pc.if_else(pc.is_finite(values), values, None).cast(pa.string())
    return "N" if pa.types.is_integer(values.type) else "C", 0, values.cast(pa.string())


def _truncate_texts(texts: pa.StringArray) -> pa.StringArray:
    """Truncate strings to ``MAX_TEXT_BYTES`` without splitting a code point. Nulls become empty strings."""
    texts = texts.fill_null("")
    too_long = pc.greater(pc.binary_length(texts), MAX_TEXT_BYTES)
    truncated = [
        text.encode()[:MAX_TEXT_BYTES].decode(errors="ignore")
        for text in texts.filter(too_long).to_pylist()
    ]
    return pc.replace_with_mask(texts, too_long, pa.array(truncated, pa.string()))


def _encode_cells(texts: pa.StringArray, width: int, align_right: bool) -> np.ndarray:
    """Pad strings with spaces to ``width`` and return a byte matrix with one row per value."""
    padded = (pc.ascii_lpad if align_right else pc.ascii_rpad)(texts, width)
    _, _, data_buffer = padded.buffers()
    return np.frombuffer(data_buffer, np.uint8, len(texts) * width).reshape(-1, width)


def _decode_cells(cells: np.ndarray, encoding: str) -> pa.StringArray:
    """Decode byte matrix rows to right-trimmed strings, null if blank. Only non-ASCII rows are decoded one by one."""
    raw = np.ascontiguousarray(cells).view(f"S{cells.shape[1]}").ravel()
    is_non_ascii = cells.max(axis=1) > 127
    decoded = pa.array(
        [cell.decode(encoding, "replace") for cell in raw[is_non_ascii].tolist()],
        pa.string(),
    )
    ascii_values = pa.array(raw, pa.binary(raw.itemsize), mask=is_non_ascii).cast(
        pa.string()
    )
    # Some writers pad with null bytes instead of spaces.
    trimmed = pc.ascii_rtrim(
        pc.ascii_rtrim(pc.replace_with_mask(ascii_values, is_non_ascii, decoded), "\0"),
        " ",
    )
    return pc.if_else(pc.equal(trimmed, ""), None, trimmed)
