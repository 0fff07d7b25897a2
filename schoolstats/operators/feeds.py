"""Digest of news feeds: the first entries of each feed, for a side panel."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from schoolstats.operators.ordering import top_k

# Markup without visible text: comments, scripts and styles with their content, tags.
_MARKUP = r"(?is)<!--.*?-->|<(script|style)\b.*?</\1\s*>|</?[a-z][^<>]*>"


def feed_digest(entries: DataFrame, n: int = 2, summary_chars: int = 100) -> DataFrame:
    """For the first ``n`` entries of each feed (by ``entry_pos``): title, first
    link whose rel is ``alternate``, a ``Mon DD,YYYY`` label from the
    published text, and the first characters of the content without tags.

    ``entries``: feed_id, entry_pos, title, content, published (ISO text),
    links array<struct<rel, href>>.
    """
    first = top_k(entries, ["feed_id"], [F.col("entry_pos").asc()], n, salt_col="entry_pos")
    label = F.date_format(F.try_to_date(F.substring("published", 1, 10)), "MMM dd,yyyy")
    link = F.try_element_at(F.filter("links", lambda l: l["rel"] == "alternate"), F.lit(1))["href"]
    summary = F.substring(F.regexp_replace("content", _MARKUP, ""), 1, summary_chars)
    return first.select("feed_id", "position", "title", link.alias("link"), label.alias("date_label"),
                        summary.alias("summary"))
