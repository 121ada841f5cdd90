"""Record-by-record reference shapefile encoder and decoder, independent of the library's implementation."""

import io
import struct
import zipfile
from itertools import accumulate, pairwise
from pathlib import Path
from types import SimpleNamespace

from tests.support.plain_geometry import box


def members(shapes, records, fields, shape_type=5, encoding="latin-1", deleted=()):
    """Encode a shapefile as a dict of file suffix to bytes. ``fields`` are (name, type, width) tuples."""
    shp = shx = b""
    for number, rings in enumerate(shapes, start=1):
        content = struct.pack("<i", 0)
        if rings:
            starts = list(accumulate(map(len, rings), initial=0))
            content = struct.pack(
                f"<i4d2i{len(rings)}i",
                shape_type,
                *box(rings),
                len(rings),
                starts[-1],
                *starts[:-1],
            )
            content += b"".join(
                struct.pack("<2d", *vertex) for ring in rings for vertex in ring
            )
        shx += struct.pack(">2i", (100 + len(shp)) // 2, len(content) // 2)
        shp += struct.pack(">2i", number, len(content) // 2) + content

    def prepend_header(body):
        return (
            struct.pack(">7i", 9994, 0, 0, 0, 0, 0, (100 + len(body)) // 2)
            + struct.pack("<2i64x", 1000, shape_type)
            + body
        )

    dbf = struct.pack(
        "<4BIHH20x",
        3,
        121,
        1,
        1,
        len(records),
        33 + 32 * len(fields),
        1 + sum(field[2] for field in fields),
    )
    dbf += (
        b"".join(
            struct.pack("<11sc4xB15x", name.encode(), dtype.encode(), width)
            for name, dtype, width in fields
        )
        + b"\r"
    )
    for number, record in enumerate(records, start=1):
        dbf += b"*" if number in deleted else b" "
        for text, (_, dtype, width) in zip(record, fields):
            dbf += (
                text.encode(encoding).rjust(width)
                if dtype == "N"
                else text.encode(encoding).ljust(width)
            )
    return {
        "shp": prepend_header(shp),
        "shx": prepend_header(shx),
        "dbf": dbf + b"\x1a",
    }


def zipped(files, stem="zones", compression=zipfile.ZIP_DEFLATED):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for suffix, content in files.items():
            archive.writestr(f"{stem}.{suffix}", content)
    return buffer.getvalue()


def unzip_by_suffix(content):
    archive = zipfile.ZipFile(io.BytesIO(content))
    return {name.rsplit(".")[-1]: archive.read(name) for name in archive.namelist()}


def read_file_sets(directory):
    """Read each shapefile in a directory as a dict of file suffix to bytes."""
    return [
        {
            file.suffix[1:]: file.read_bytes()
            for file in shp_path.parent.glob(f"{shp_path.stem}.*")
        }
        for shp_path in Path(directory.removeprefix("file:")).glob("*.shp")
    ]


def records(files):
    """Return a shapefile's non-deleted records, validating its headers and index against its content."""
    shp = files["shp"]
    shx = files["shx"]
    dbf = files["dbf"]
    assert all(
        2 * struct.unpack_from(">i", data, 24)[0] == len(data) for data in (shp, shx)
    )
    count, header_bytes, record_bytes = struct.unpack_from("<IHH", dbf, 4)
    fields = [
        (dbf[pos : pos + 11].rstrip(b"\0").decode(), dbf[pos + 16])
        for pos in range(32, header_bytes - 1, 32)
    ]
    decoded, pos = [], 100
    for number in range(1, count + 1):
        stored_number, num_words = struct.unpack_from(">2i", shp, pos)
        assert (stored_number, pos // 2, num_words) == (
            number,
            *struct.unpack_from(">2i", shx, 92 + 8 * number),
        )
        row = io.BytesIO(
            dbf[header_bytes + (number - 1) * record_bytes :][:record_bytes]
        )
        if row.read(1) != b"*":
            values = {
                name: row.read(width)
                .decode(files.get("cpg", b"latin-1").decode())
                .rstrip(" ")
                or None
                for name, width in fields
            }
            decoded.append(
                SimpleNamespace(
                    number=number,
                    shape=_decode_shape(shp[pos + 8 : pos + 8 + 2 * num_words]),
                    **values,
                )
            )
        pos += 8 + 2 * num_words
    assert pos == len(shp)
    return decoded


def _decode_shape(content):
    (shape_type,) = struct.unpack_from("<i", content)
    if shape_type != 5:
        return struct.unpack_from("<2d", content, 4) if shape_type else None
    num_rings, num_points = struct.unpack_from("<2i", content, 36)
    points = list(struct.iter_unpack("<2d", content[44 + 4 * num_rings :]))
    return [
        points[start:end]
        for start, end in pairwise(
            [*struct.unpack_from(f"<{num_rings}i", content, 44), num_points]
        )
    ]
