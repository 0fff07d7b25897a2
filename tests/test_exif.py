"""EXIF tags and thumbnails from image bytes packed here from known values."""

import struct

import pytest

from schoolstats.operators import exif


def _ifd(order, entries, next_offset, base, data_area):
    """Pack one directory at offset ``base``; values over 4 bytes go to
    ``data_area`` (appended after the directory)."""
    out = struct.pack(f"{order}H", len(entries))
    extra_at = base + 2 + 12 * len(entries) + 4 + len(data_area)
    extra = b""
    for tag, ftype, count, payload in entries:
        if len(payload) <= 4:
            field = payload.ljust(4, b"\x00")
        else:
            field = struct.pack(f"{order}I", extra_at + len(extra))
            extra += payload
        out += struct.pack(f"{order}HHI", tag, ftype, count) + field
    return out + struct.pack(f"{order}I", next_offset), data_area + extra


def build_tiff(order="<", thumb=b""):
    """TIFF data: image directory (Make, XResolution, pointers to EXIF and GPS),
    an EXIF directory (ExposureTime), a GPS directory (version) and a thumbnail
    directory pointing at ``thumb``."""
    head = (b"II*\x00" if order == "<" else b"MM\x00*") + struct.pack(f"{order}I", 8)
    make = b"Camera\x00"
    xres = struct.pack(f"{order}II", 72, 1)
    # Offsets are fixed by laying the directories out one after another.
    ifd0_at, size0 = 8, 2 + 12 * 4 + 4
    ifd0_extra = len(make) + len(xres)
    exif_at = ifd0_at + size0 + ifd0_extra
    exif_size = 2 + 12 + 4 + 8
    gps_at = exif_at + exif_size
    gps_size = 2 + 12 + 4
    ifd1_at = gps_at + gps_size
    ifd1_size = 2 + 24 + 4
    thumb_at = ifd1_at + ifd1_size
    ifd0, extra0 = _ifd(order, [(0x010F, 2, len(make), make), (0x011A, 5, 1, xres),
                                (0x8769, 4, 1, struct.pack(f"{order}I", exif_at)),
                                (0x8825, 4, 1, struct.pack(f"{order}I", gps_at))],
                        ifd1_at, ifd0_at, b"")
    ifd_exif, extra_e = _ifd(order, [(0x829A, 5, 1, struct.pack(f"{order}II", 1, 250))], 0,
                             exif_at, b"")
    ifd_gps, extra_g = _ifd(order, [(0x0000, 1, 4, bytes([2, 2, 0, 0]))], 0, gps_at, b"")
    ifd1, extra_1 = _ifd(order, [(0x0201, 4, 1, struct.pack(f"{order}I", thumb_at)),
                                 (0x0202, 4, 1, struct.pack(f"{order}I", len(thumb)))], 0,
                         ifd1_at, b"")
    return head + ifd0 + extra0 + ifd_exif + extra_e + ifd_gps + extra_g + ifd1 + extra_1 + thumb


def as_jpeg(tiff):
    payload = b"Exif\x00\x00" + tiff
    return b"\xff\xd8" + b"\xff\xe1" + struct.pack(">H", len(payload) + 2) + payload + b"\xff\xd9"


THUMB = b"\xff\xd8thumbnail bytes\xff\xd9"


@pytest.mark.parametrize("order", ["<", ">"])
def test_tags_of_both_byte_orders(order):
    start, rows = exif.read_tags(as_jpeg(build_tiff(order, THUMB)))
    assert start == 12
    by_tag = {(d, t): (text, nums) for d, t, _, _, text, nums in rows}
    assert by_tag[("image", 0x010F)][0] == "Camera"
    assert by_tag[("image", 0x011A)][1] == [72.0]
    assert by_tag[("exif", 0x829A)][1] == [1 / 250]
    assert by_tag[("gps", 0x0000)][1] == [2.0, 2.0, 0.0, 0.0]
    assert by_tag[("thumbnail", 0x0202)][1] == [float(len(THUMB))]


def test_tiff_file_and_other_files():
    start, rows = exif.read_tags(build_tiff(">", THUMB))
    assert start == 0 and rows
    assert exif.read_tags(b"plain text, not an image") == (None, [])


def test_truncated_and_cyclic_files_are_errors():
    good = as_jpeg(build_tiff("<", THUMB))
    with pytest.raises(exif.LayoutError):
        exif.read_tags(good[:30])
    tiff = bytearray(build_tiff("<"))
    # Point the image directory's next-directory link back at itself.
    n = struct.unpack("<H", tiff[8:10])[0]
    tiff[10 + 12 * n: 14 + 12 * n] = struct.pack("<I", 8)
    with pytest.raises(exif.LayoutError):
        exif.read_tags(bytes(tiff))


def test_thumbnail_cut_out_by_spark(spark):
    rows = [("a.jpg", bytearray(as_jpeg(build_tiff("<", THUMB)))),
            ("b.jpg", bytearray(b"\xff\xd8\xff\xe1\x00")),
            ("c.jpg", bytearray(b"not an image"))]
    blobs = spark.createDataFrame(rows, "hash_file string, content binary")
    tags = exif.exif_tags(blobs)
    errors = {r["hash_file"] for r in tags.where("error IS NOT NULL").collect()}
    assert errors == {"b.jpg"}
    assert tags.where("hash_file = 'c.jpg'").count() == 0
    thumbs = exif.thumbnails(blobs, tags).collect()
    assert [(t["hash_file"], bytes(t["thumbnail"])) for t in thumbs] == [("a.jpg", THUMB)]


@pytest.mark.parametrize("order", ["<", ">"])
def test_a_broken_tag_leaves_the_rest_readable(spark, order):
    tiff = bytearray(build_tiff(order, THUMB))
    # The first tag's value now lies outside the data.
    tiff[18:22] = struct.pack(f"{order}I", 1 << 30)
    blobs = spark.createDataFrame([("a.jpg", bytearray(as_jpeg(bytes(tiff))))], "hash_file string, content binary")
    tags = exif.exif_tags(blobs)
    rows = tags.collect()
    assert {r.directory for r in rows} == {"image", "exif", "gps", "thumbnail", None}
    assert [r.error for r in rows if r.error] == ["tag 0x010f value outside the data"]
    assert bytes(exif.thumbnails(blobs, tags).first().thumbnail) == THUMB
