"""EXIF tags of JPEG and TIFF photos.

A small reader of the TIFF directory layout that EXIF uses, applied to each
distinct photo content inside ``mapInPandas``: Spark partitions and shuffles
the photos, the reader only walks one content's bytes. A JPEG carries the TIFF
data in its APP1 ``Exif`` segment; a TIFF file is the TIFF data itself. Other
files give no rows; a file that breaks the layout gives one error row beside the tags
that can still be read.
"""

from __future__ import annotations

import struct
import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Byte size of each TIFF field type: 1 BYTE, 2 ASCII, 3 SHORT, 4 LONG, 5 RATIONAL,
# 6 SBYTE, 7 UNDEFINED, 8 SSHORT, 9 SLONG, 10 SRATIONAL, 11 FLOAT, 12 DOUBLE.
TYPE_SIZES = {1: 1, 2: 1, 3: 2, 4: 4, 5: 8, 6: 1, 7: 1, 8: 2, 9: 4, 10: 8, 11: 4, 12: 8}

# Tags that point to further directories, and the directory each opens.
EXIF_POINTER, GPS_POINTER, INTEROP_POINTER = 0x8769, 0x8825, 0xA005
SUB_DIRECTORIES = {EXIF_POINTER: "exif", GPS_POINTER: "gps", INTEROP_POINTER: "interop"}

# Thumbnail position tags of the second image directory.
THUMB_OFFSET, THUMB_LENGTH = 0x0201, 0x0202

# Ship this module's functions to the Python workers by value, so executors
# run them without having the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

TAG_SCHEMA = ("hash_file string, directory string, tag int, type int, count long, "
              "text string, numbers array<double>, tiff_offset int, error string")


class LayoutError(ValueError):
    """A break of the layout, with the tags that could be read."""

    start: int | None = None
    rows: tuple | list = ()


def tiff_span(data: bytes) -> tuple[int, int] | None:
    """(start, end) of the TIFF data in a JPEG or TIFF file; None for other files."""
    if data[:4] in (b"II*\x00", b"MM\x00*"):
        return 0, len(data)
    if data[:2] != b"\xff\xd8":
        return None
    pos = 2
    while pos + 4 <= len(data):
        if data[pos] != 0xFF:
            raise LayoutError("bad JPEG marker")
        marker = data[pos + 1]
        if marker in (0xD9, 0xDA):
            return None
        length = struct.unpack(">H", data[pos + 2:pos + 4])[0]
        if length < 2 or pos + 2 + length > len(data):
            raise LayoutError("truncated JPEG segment")
        if marker == 0xE1 and data[pos + 4:pos + 10] == b"Exif\x00\x00":
            return pos + 10, pos + 2 + length
        pos += 2 + length
    raise LayoutError("truncated JPEG")


def _values(order: str, ftype: int, count: int, raw: bytes):
    if ftype == 2:
        return raw.split(b"\x00", 1)[0].decode("latin-1"), None
    if ftype in (1, 7):
        return (raw.hex() if ftype == 7 else None), [float(b) for b in raw]
    if ftype == 6:
        return None, [float(v) for v in struct.unpack(f"{count}b", raw)]
    codes = {3: "H", 4: "I", 8: "h", 9: "i", 11: "f", 12: "d"}
    if ftype in codes:
        return None, [float(v) for v in struct.unpack(f"{order}{count}{codes[ftype]}", raw)]
    pairs = struct.unpack(f"{order}{2 * count}{'I' if ftype == 5 else 'i'}", raw)
    return None, [a / b if b else float("nan") for a, b in zip(pairs[::2], pairs[1::2])]


def read_tags(data: bytes) -> tuple[int | None, list[tuple]]:
    """(tiff offset, [(directory, tag, type, count, text, numbers)]) of one file.
    A broken tag or directory is stepped over; the error raised at the end names the
    first fault and holds all that could be read."""
    span = tiff_span(data)
    if span is None:
        return None, []
    start, end = span
    rows: list[tuple] = []
    faults = list(_walk_directories(data[start:end], rows))
    if faults:
        more = f" ({len(faults) - 1} more faults)" if len(faults) > 1 else ""
        fault = LayoutError(faults[0] + more)
        fault.start, fault.rows = start, rows
        raise fault
    return start, rows


def _walk_directories(tiff: bytes, rows: list[tuple]) -> Iterator[str]:
    """Append the tags of every directory and yield the faults met. No directory is read
    twice, and only entries inside the data are read, so the data's length bounds the
    work."""
    if len(tiff) < 8 or tiff[:2] not in (b"II", b"MM"):
        yield "bad TIFF header"
        return
    order = "<" if tiff[:2] == b"II" else ">"
    pending, seen = [("image", struct.unpack(f"{order}I", tiff[4:8])[0])], set()
    while pending:
        name, offset = pending.pop(0)
        if offset in seen:
            yield f"{name} directory repeats an earlier one"
            continue
        seen.add(offset)
        if offset + 2 > len(tiff):
            yield f"{name} directory outside the data"
            continue
        claimed = struct.unpack(f"{order}H", tiff[offset:offset + 2])[0]
        end = offset + 2 + 12 * claimed
        if end > len(tiff):
            yield f"{name} directory truncated"
        for at in range(offset + 2, min(end, len(tiff) - 11), 12):
            try:
                row = _read_entry(tiff, order, at)
            except (LayoutError, struct.error) as exc:
                yield str(exc)
                continue
            if row is not None:
                rows.append((name, *row))
                tag, numbers = row[0], row[-1]
                if tag in SUB_DIRECTORIES and numbers:
                    pending.append((SUB_DIRECTORIES[tag], int(numbers[0])))
        if name == "image" and end + 4 <= len(tiff):
            following = struct.unpack(f"{order}I", tiff[end:end + 4])[0]
            if following:
                pending.append(("thumbnail", following))


def _read_entry(tiff: bytes, order: str, at: int) -> tuple | None:
    """(tag, type, count, text, numbers) of the 12 bytes at ``at``; None for unknown types."""
    tag, ftype, count = struct.unpack(f"{order}HHI", tiff[at:at + 8])
    size = TYPE_SIZES.get(ftype)
    if size is None:
        return None
    length = size * count
    value = at + 8 if length <= 4 else struct.unpack(f"{order}I", tiff[at + 8:at + 12])[0]
    if value + length > len(tiff):
        raise LayoutError(f"tag {tag:#06x} value outside the data")
    return tag, ftype, count, *_values(order, ftype, count, tiff[value:value + length])


def _tags_of_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    columns = ["hash_file", "directory", "tag", "type", "count", "text", "numbers", "tiff_offset",
               "error"]
    for batch in batches:
        out = []
        for hash_file, content in zip(batch["hash_file"], batch["content"]):
            fault = None
            try:
                start, rows = read_tags(bytes(content) if content is not None else b"")
            except LayoutError as exc:
                fault, start, rows = str(exc), exc.start, exc.rows
            out.extend((hash_file, *row, start, None) for row in rows)
            if fault:
                out.append((hash_file, None, None, None, None, None, None, None, fault))
        yield pd.DataFrame(out, columns=columns)


def exif_tags(blobs: DataFrame) -> DataFrame:
    """One row per tag of each distinct content (``hash_file``, ``content``)."""
    return blobs.select("hash_file", "content").mapInPandas(_tags_of_batches, TAG_SCHEMA)


def thumbnails(blobs: DataFrame, tags: DataFrame) -> DataFrame:
    """The embedded JPEG thumbnail of each content, cut out of its bytes at the
    offset and length given by the thumbnail directory."""
    pos = (tags.where((F.col("directory") == "thumbnail") & F.col("tag").isin(THUMB_OFFSET, THUMB_LENGTH))
           .groupBy("hash_file", "tiff_offset")
           .agg(F.max(F.when(F.col("tag") == THUMB_OFFSET,
                             F.try_element_at("numbers", F.lit(1)))).alias("_at"),
                F.max(F.when(F.col("tag") == THUMB_LENGTH,
                             F.try_element_at("numbers", F.lit(1)))).alias("_len"))
           .where(F.col("_at").isNotNull() & (F.col("_len") > 0)))
    cut = F.substring(F.col("content"), (F.col("tiff_offset") + F.col("_at") + 1).cast("int"),
                      F.col("_len").cast("int"))
    return (blobs.select("hash_file", "content").join(pos, "hash_file")
            .select("hash_file", F.col("_len").cast("long").alias("length"), cut.alias("thumbnail"))
            .where(F.length("thumbnail") == F.col("length")))
