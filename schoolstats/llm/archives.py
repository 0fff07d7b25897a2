"""Write web pages to WARC archives and read archives of any size back.

An archive is read in blocks by many tasks at once, and a block may start anywhere.
So every place where a record may start is a candidate, also inside a page that
happens to hold the start mark. A candidate tells where its successor must start.
Following these links from the start of the file by pointer jumping, which doubles
the stretch covered in every round, reaches the real records and no others.

Everything here is DataFrame functions: Spark's text source cuts the files at the
start mark and keeps their bytes as they are.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from schoolstats.session import checkpoint_dir

MARK = "WARC/1."
_LINE, _GAP = "\r\n", "\r\n\r\n"
_ID = "urn:page:"
# Records that lie across pieces are matched with them by stretches of this many bytes.
_STRETCH = 1 << 26


def base32_sha1(data: Column) -> Column:
    """SHA-1 of binary data as 32 base-32 characters, as archives write it."""
    hexadecimal = F.sha1(data)
    digits = [F.lpad(F.conv(F.substring(hexadecimal, start, 5), 16, 32), 4, "0")
              for start in range(1, 40, 5)]
    return F.translate(F.upper(F.concat(*digits)), "0123456789ABCDEFGHIJKLMNOPQRSTUV",
                       "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _lines(*fields: tuple[str, Column | str | None]) -> Column:
    """Header lines; a field without a value is left out."""
    return F.concat(*[F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit(_LINE)), F.lit(""))
                      for name, value in fields])


def write_archives(pages: DataFrame, path: str) -> None:
    """Write ``pages`` (page_id, url, html) as WARC files in the folder ``path/records``.

    Of pages with equal html, the one of largest id is written in full; the others
    refer to it (``revisit``). A null html is an empty page. Pages without an id, and
    rows that repeat the largest id, are written in full. Blanks and control
    characters in a url become ``%20``. Other columns are left out.
    """
    body = F.coalesce(F.col("html"), F.lit(""))
    digest = base32_sha1(body.cast("binary"))
    # The table of repeated pages is stored first: Spark then knows its size and sends
    # it to all tasks only if it is small.
    (pages.select("page_id", digest.alias("digest")).groupBy("digest")
     .agg(F.max("page_id").alias("full_id"), F.count("*").alias("copies"))
     .where("copies > 1").write.mode("overwrite").parquet(f"{path}/repeated"))
    repeated = pages.sparkSession.read.parquet(f"{path}/repeated").select("digest", "full_id")
    now = F.lit(datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ"))
    marked = pages.select("page_id", "url", body.alias("html"), digest.alias("digest")).join(
        repeated, "digest", "left")
    revisit = F.coalesce(F.col("page_id") != F.col("full_id"), F.lit(False))
    page_head = F.concat(F.lit(f"HTTP/1.1 200 OK{_LINE}"), _lines(
        ("Content-Type", F.lit("text/html; charset=utf-8")),
        ("Content-Length", F.octet_length("html").cast("string"))), F.lit(_LINE))
    block = F.concat(page_head, F.when(revisit, "").otherwise(F.col("html")))
    urn = lambda number: F.concat(F.lit(f"<{_ID}"), F.coalesce(number.cast("string"), F.lit("")), F.lit(">"))
    head = _lines(
        ("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        ("WARC-Record-ID", urn(F.col("page_id"))),
        ("WARC-Refers-To", F.when(revisit, urn(F.col("full_id")))),
        ("WARC-Profile", F.when(revisit, F.lit(
            "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))),
        ("WARC-Target-URI", F.regexp_replace("url", r"[\x00-\x20\x7F]", "%20")),
        ("WARC-Date", now),
        ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        ("Content-Type", F.lit("application/http; msgtype=response")),
        ("Content-Length", F.octet_length(block).cast("string")))
    (marked.select(F.concat(F.lit(f"{MARK}1{_LINE}"), head, F.lit(_LINE), block))
     .write.mode("overwrite").option("lineSep", _GAP).text(f"{path}/records"))


def _pieces(spark: SparkSession, path: str) -> DataFrame:
    """The archives cut at every start mark: (file, part, place, piece). ``place`` grows
    along each part of a file that a task reads."""
    return (spark.read.option("lineSep", MARK).text(path)
            .select(F.col("_metadata.file_path").alias("file"),
                    F.col("_metadata.file_block_start").alias("part"),
                    F.monotonically_increasing_id().alias("place"), F.col("value").alias("piece")))


def _field(head: str, name: str, value: str = r"([^\r]*)") -> Column:
    found = F.regexp_extract(head, rf"(?i)\r\n{name}:[ \t]*{value}", 1)
    return F.when(found != "", found)


def _after_gap(data: Column) -> Column:
    """Binary data after its first empty line."""
    head = F.octet_length(F.substring_index(data.cast("string"), _GAP, 1))
    return data.substr(head + 5, F.octet_length(data))


def _described(pieces: DataFrame, payloads: bool) -> DataFrame:
    """What the record that starts at each piece says of itself. ``length`` runs from
    its start mark to the next record and is null if no record can start here."""
    data = F.col("piece").cast("binary")
    read = (pieces
            .withColumn("head", F.substring_index("piece", _GAP, 1))
            .withColumn("block_bytes", _field("head", "Content-Length", r"(\d{1,18})(?=\r|$)").cast("long"))
            .withColumn("block_start", F.octet_length("head") + 5)
            .withColumn("size", F.octet_length("piece") + len(MARK))
            .withColumn("length", F.when(
                F.col("head").rlike(r"^\d\r\n") & (F.octet_length("piece") >= F.col("block_start") - 1),
                F.col("block_start") - 1 + F.col("block_bytes") + len(MARK) + len(_GAP)))
            .withColumn("whole", F.octet_length("piece") >= F.col("block_start") - 1 + F.col("block_bytes"))
            .withColumn("block", F.when(F.col("whole"), data.substr(
                F.col("block_start"), F.least("block_bytes", F.octet_length("piece")).cast("int"))))
            .withColumn("http", _field("head", "Content-Type").startswith("application/http"))
            .withColumn("http_head", F.when(F.col("http"), F.substring_index(F.col("block").cast("string"), _GAP, 1)))
            .withColumn("payload", F.when(F.col("http"), _after_gap(F.col("block"))).otherwise(F.col("block")))
            .withColumn("type", F.lower(_field("head", "WARC-Type"))))
    full = F.col("type") != "revisit"
    return read.select(
        *[c for c in pieces.columns if c != "piece"], "size", "length", "whole",
        _field("head", "WARC-Record-ID", "<?([^>\r]*)").alias("record_id"), "type",
        _field("head", "WARC-Target-URI").alias("url"),
        _field("head", "WARC-Refers-To", "<?([^>\r]*)").alias("refers_to"),
        F.when(full, F.octet_length("payload").cast("long"))
        .otherwise(_field("http_head", "Content-Length", r"(\d{1,18})(?=\r|$)").cast("long")).alias("payload_bytes"),
        F.when(full, base32_sha1(F.col("payload")))
        .otherwise(F.regexp_replace(_field("head", "WARC-Payload-Digest"), "^sha1:", "")).alias("payload_digest"),
        *([F.when(full, F.col("payload")).alias("payload")] if payloads else []))


def _placed(pieces: DataFrame) -> DataFrame:
    """Pieces with ``at``, where in the file their start mark stands. Sums run inside the
    parts, which a task can read whole, and over one total per part."""
    parts = pieces.groupBy("file", "part").agg(F.sum("size").alias("total"))
    before = Window.partitionBy("file").orderBy("part")
    starts = parts.select("file", "part", (F.sum("total").over(before) - F.col("total")).alias("start"))
    inside = Window.partitionBy("file", "part").orderBy("place")
    return (pieces.withColumn("inside", F.sum("size").over(inside) - F.col("size"))
            .join(starts, ["file", "part"])
            .withColumn("at", F.col("start") + F.col("inside") - len(MARK)).drop("start", "inside"))


def _reachable(candidates: DataFrame) -> DataFrame:
    """The candidates that the start of their file leads to.

    Neighbours that link to each other form a run, so only runs need jumps: as a rule
    one for each part of a file.
    """
    along = Window.partitionBy("file", "part").orderBy("at")
    follows = F.coalesce(F.lag(F.col("at") + F.col("length")).over(along) == F.col("at"), F.lit(False))
    run = Window.partitionBy("file", "part", "run")
    runs = (candidates.withColumn("new_run", (~follows).cast("int"))
            .withColumn("run", F.sum("new_run").over(along))
            .withColumn("leads_to", F.max(F.col("at") + F.col("length")).over(run)).checkpoint())
    ends = runs.select("file", F.col("leads_to").alias("at")).distinct()
    entries = (runs.join(ends, ["file", "at"], "left_semi")
               .unionByName(runs.where("at = 0")).select("file", "part", "run", "at", "leads_to").checkpoint())
    places = entries.select("file", "at")
    jumps = (entries.select("file", "at", F.col("leads_to").alias("to"))
             .join(places.withColumnRenamed("at", "to"), ["file", "to"], "left_semi").checkpoint())
    reached = places.where("at = 0")
    while not jumps.isEmpty():
        reached = reached.unionByName(
            reached.join(jumps, ["file", "at"]).select("file", F.col("to").alias("at"))).distinct().checkpoint()
        onward = jumps.select("file", F.col("at").alias("to"), F.col("to").alias("further"))
        jumps = jumps.join(onward, ["file", "to"]).select("file", "at", F.col("further").alias("to")).checkpoint()
    entered = (entries.join(reached, ["file", "at"], "left_semi")
               .groupBy("file", "part", "run").agg(F.min("at").alias("entry")))
    return (runs.join(entered, ["file", "part", "run"]).where(F.col("at") >= F.col("entry"))
            .drop("new_run", "run", "leads_to", "entry"))


def _joined(spark: SparkSession, path: str, records: DataFrame, payloads: bool) -> DataFrame:
    """Records that hold the start mark themselves, put together from their pieces. Only
    the files that hold such records are read again."""
    files = [row.file for row in records.select("file").distinct().collect()]
    pieces = _pieces(spark, path).where(F.col("file").isin(files))
    located = _placed(pieces.withColumn("size", F.octet_length("piece") + len(MARK)))
    stretch = lambda at: F.floor(at / _STRETCH)
    owners = records.select("file", F.col("at").alias("record"), (F.col("at") + F.col("length")).alias("end"))
    owners = owners.withColumn("stretch", F.explode(F.sequence(
        stretch(F.col("record")), stretch(F.col("end") - 1))))
    parts = (located.withColumn("stretch", stretch(F.col("at"))).join(owners, ["file", "stretch"])
             .where((F.col("at") >= F.col("record")) & (F.col("at") < F.col("end")))
             .groupBy("file", F.col("record").alias("at"))
             .agg(F.sort_array(F.collect_list(F.struct(F.col("at").alias("place"), "piece"))).alias("parts")))
    return _described(parts.select("file", "at", F.array_join("parts.piece", MARK).alias("piece")), payloads)


def read_archives(spark: SparkSession, path: str, payloads: bool = False) -> DataFrame:
    """Every record of the WARC files under ``path``: (file, at, record_id, type, url,
    refers_to, payload_bytes, payload_digest), and ``payload`` if asked for.

    A payload is what follows the HTTP header, or the whole block of a record without
    one. Size and digest are those of the payload read; a ``revisit`` holds none and
    gives those of the page that it refers to, as its headers state them. Fields that a
    record lacks are null. Reading stops at the first fault in a file: records behind it
    can't be told from page text. Files may be compressed with gzip; then one task reads
    each. Empty files give no records.
    """
    checkpoint_dir(spark)
    described = _described(_pieces(spark, path), payloads).checkpoint()
    candidates = _placed(described).where("length is not null and at >= 0")
    found = _reachable(candidates).checkpoint()
    columns = ["file", "at", "record_id", "type", "url", "refers_to", "payload_bytes", "payload_digest",
               *(["payload"] if payloads else [])]
    records, cut = found.where("whole").select(columns), found.where("not whole")
    if cut.isEmpty():
        return records
    return records.unionByName(_joined(spark, path, cut, payloads).where("whole").select(columns))


def page_of(record_id: Column) -> Column:
    """The page id that a record id written here stands for."""
    return F.regexp_extract(record_id, rf"^{_ID}(-?\d+)$", 1).try_cast("long")
