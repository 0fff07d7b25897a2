"""A small sketch of many values, sent to all tasks to tell what may be among them."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A sketch has this many bits a value, and a value sets a bit for each shift. So few
# other values pass, however many there are. Beyond 32 MB a sketch stops growing; more
# values then pass, and none is lost.
_BITS_A_VALUE = 64
_SHIFTS = (0, 13, 26)
_MOST_BITS = 28


def sketch_of(values: DataFrame) -> np.ndarray:
    """Bits set for all ``values`` (one column), put together by Spark in small pieces."""
    (name,) = values.columns
    bits = min(max(int(values.count() * _BITS_A_VALUE).bit_length(), 16), _MOST_BITS)
    cells = values.select(F.explode(F.array(*[
        F.shiftrightunsigned(name, shift).bitwiseAND((1 << bits) - 1) + 1 for shift in _SHIFTS])).alias("cell"))
    pieces = cells.groupBy(F.bitmap_bucket_number("cell").alias("place")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("cell")).alias("bits")).collect()
    sketch = np.zeros(1 << bits >> 3, dtype=np.uint8)
    for piece in pieces:
        start = (piece.place - 1) * len(piece.bits)
        sketch[start:start + len(piece.bits)] = np.frombuffer(piece.bits, dtype=np.uint8)
    return sketch


def maybe_held(values: np.ndarray, sketch: np.ndarray) -> np.ndarray:
    """Places of the values that the sketch may hold."""
    left = np.arange(len(values))
    for shift in _SHIFTS:
        cells = (values[left] >> np.uint64(shift)) & np.uint64(8 * len(sketch) - 1)
        left = left[(sketch[cells >> np.uint64(3)] >> (cells & np.uint64(7)).astype(np.uint8)) & 1 > 0]
    return left
