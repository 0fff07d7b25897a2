"""Text formatting for display."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_REST = 1 << 30  # substring length that always reaches the end of the text

# Runs of letters and digits, or runs of anything else.
_WORD_OR_GAP = r"[\p{L}\p{N}]+|[^\p{L}\p{N}]+"


def _capitalise(c: Column) -> Column:
    return F.concat(F.upper(F.substring(c, 1, 1)), F.lower(F.substring(c, 2, _REST)))


def display_text(c: Column, default: str | None) -> Column:
    """``default`` for NULL, else first character upper-cased and the rest lower."""
    return F.coalesce(_capitalise(c), F.lit(default))


def title_case(c: Column) -> Column:
    """Upper-case each letter that starts the text or follows a character that is
    neither a letter nor a digit; lower-case every other letter.

    ``initcap`` only splits on spaces, so ``P/S BUK`` would become ``P/s Buk``.
    """
    parts = F.regexp_extract_all(c, F.lit(_WORD_OR_GAP), 0)
    return F.when(c.isNotNull(), F.array_join(F.transform(parts, _capitalise), ""))
