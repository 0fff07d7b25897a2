"""Community visit reports: dedupe, normalise, validate, parse packed answers,
and summarise per school."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from schoolstats.functions import (digits_id, is_blank, is_digits, is_email, is_photo_name,
                                   parse_visit_date, strip_controls)

COMMENT_LIMIT = 500

# Answers that count as a working facility, compared after lower-casing.
POSITIVE_ANSWERS = ("yes", "available and functional", "available but not functional")

_WS_ENDS = r"(?U)^\s+|\s+$"


def distinct_visits(raw: DataFrame) -> DataFrame:
    """One row per submission id; a report delivered twice arrives as identical
    copies, so any copy stands for it."""
    return raw.dropDuplicates(["submission_id"])


def without_photo_bytes(raw: DataFrame) -> DataFrame:
    """Reports whose photos keep their name and check mark only. Applied right at
    the scan, it also keeps the pictures from being read."""
    light = F.arrays_zip("photos.filename", "photos.verified").cast(
        "array<struct<filename:string,verified:string>>")
    return raw.withColumn("photos", light)


def school_key(c="schoolid"):
    """The school id text of a report with blanks trimmed from both ends."""
    return F.btrim(F.col(c) if isinstance(c, str) else c, F.lit(" "))


def strip_whitespace(c):
    return F.regexp_replace(c, _WS_ENDS, "")


def visits_per_school_key(visits: DataFrame) -> DataFrame:
    """Reports per trimmed school id text (``_key``). Counting is partially done
    before the shuffle, so a school holding most reports costs no more."""
    return (visits.select(school_key().alias("_key")).where(F.col("_key").isNotNull())
            .groupBy("_key").agg(F.count(F.lit(1)).alias("num_stories")))


def visits_of_schools(visits: DataFrame, school: DataFrame) -> DataFrame:
    """Reports whose trimmed school id equals a school id written in decimal,
    with that ``school_id``."""
    ids = school.select(F.col("id").alias("school_id")).distinct().withColumn(
        "_key", F.col("school_id").cast("string"))
    return visits.withColumn("_key", school_key()).join(ids, "_key").drop("_key")


def _header_fields() -> list[Column]:
    """Header fields cleaned: CR, LF and tab off both ends, empty to NULL; comments
    flattened to one line and cut to 500 characters; the visit date parsed."""
    comments = F.substring(F.btrim(F.regexp_replace("comments", "\n", " "), F.lit("\r\n\t")),
                           1, COMMENT_LIMIT)
    date_text = strip_controls(F.col("dateofvisit"))
    return [
        F.col("submission_id"), F.col("form_type"),
        strip_controls(F.col("schoolid")).alias("schoolid"),
        strip_controls(F.col("name")).alias("name"),
        strip_controls(F.col("email")).alias("email"),
        strip_controls(F.col("telephone")).alias("telephone"),
        date_text.alias("date_text"),
        parse_visit_date(date_text).alias("visit_date"),
        F.nullif(comments, F.lit("")).alias("comments"),
        F.col("received_at")]


def normalise_visits(visits: DataFrame) -> DataFrame:
    """The cleaned header fields of each report."""
    return visits.select(*_header_fields())


def answer_entries(visits: DataFrame, questions: DataFrame) -> DataFrame:
    """One row per comma-separated entry of each report's packed answers.

    ``field`` is the text before the first ``|`` and ``answer`` the text after it
    up to any next ``|``. ``question_id`` and ``qtype`` come from the survey
    question with that exact field name; ``ok`` says the entry is well formed
    and names a known field.
    """
    fields = (questions.where(F.col("qfield").isNotNull())
              .groupBy(F.col("qfield").alias("field"))
              .agg(F.min("id").alias("question_id"), F.min("qtype").alias("qtype")))
    entries = (visits.where(F.col("chkboxes").isNotNull() & (F.col("chkboxes") != ""))
               .select("submission_id", F.posexplode(F.split("chkboxes", ",")).alias("pos", "entry")))
    has_bar = F.instr("entry", "|") > 0
    parsed = entries.select(
        "submission_id", "pos", has_bar.alias("has_bar"),
        F.substring_index("entry", "|", 1).alias("field"),
        F.when(has_bar, F.substring_index(F.substring_index("entry", "|", 2), "|", -1)).alias("answer"))
    joined = parsed.join(fields, "field", "left")
    return joined.withColumn("ok", F.col("has_bar") & F.col("question_id").isNotNull())


def _entry_checks() -> list[Column]:
    """Over a report's entries: ``bad_answers`` when one is malformed or unknown, and
    ``numeric_invalid`` when an answer to a numeric question is not digits."""
    numeric_bad = (F.col("has_bar") & (F.col("qtype") == "numeric")
                   & ~is_digits(F.col("answer")))
    return [(~F.bool_and("ok")).alias("bad_answers"), F.bool_or(numeric_bad).alias("numeric_invalid")]


def entry_flags(entries: DataFrame) -> DataFrame:
    """``bad_answers`` and ``numeric_invalid`` of each report with entries."""
    return entries.groupBy("submission_id").agg(*_entry_checks())


def parse_answers(entries: DataFrame) -> DataFrame:
    """Answer rows of the reports whose every entry is good: one per question, the
    entry that comes last winning."""
    good = entry_flags(entries).where(~F.col("bad_answers")).select("submission_id")
    return (entries.join(good, "submission_id", "left_semi")
            .groupBy("submission_id", "question_id")
            .agg(F.max_by("answer", "pos").alias("answer")))


def _form_reasons() -> Column:
    """Form checks that a report fails, given its ``numeric_invalid``."""
    photo_bad = F.coalesce(F.exists("photos", lambda p: ~is_photo_name(p["filename"])),
                           F.lit(False))
    checks = [
        ("email_missing", is_blank(F.col("email"))),
        ("email_invalid", ~is_blank(F.col("email")) & ~is_email(F.col("email"))),
        ("date_missing", is_blank(F.col("dateofvisit"))),
        ("numeric_invalid", F.coalesce(F.col("numeric_invalid"), F.lit(False))),
        ("photo_invalid", photo_bad),
    ]
    return F.array(*[F.when(c, F.lit(n)) for n, c in checks])


def validate_visits(visits: DataFrame, entries: DataFrame) -> DataFrame:
    """The form checks that each report fails, as a sorted ``reasons`` array."""
    return (visits.join(entry_flags(entries), "submission_id", "left")
            .select("submission_id", F.array_sort(F.array_compact(_form_reasons())).alias("reasons")))


def judged_visits(visits: DataFrame, entries: DataFrame, school: DataFrame) -> DataFrame:
    """Whole reports with the ``reasons`` to reject them (the form checks,
    ``unknown_school`` and ``bad_answers``), ``accepted`` and their ``answers``: one per
    question, the entry that comes last winning; none where an entry is bad.

    Entries are gathered per report once, for the checks and the answers alike, so all
    that is stored of a report comes from one row.
    """
    gathered = entries.groupBy("submission_id").agg(*_entry_checks(), F.sort_array(
        F.collect_list(F.struct("question_id", "pos", "answer"))).alias("_entries"))
    ids = school.select(F.col("id").alias("_sid")).distinct().withColumn("_known", F.lit(True))
    rows = (visits.join(gathered, "submission_id", "left")
            .withColumn("_sid", digits_id(F.col("schoolid"))).join(ids, "_sid", "left"))
    extra = F.array(F.when(F.col("_known").isNull(), F.lit("unknown_school")),
                    F.when(F.col("bad_answers"), F.lit("bad_answers")))
    last = F.filter("_entries", lambda e, i: ~e["question_id"].eqNullSafe(F.get("_entries", i + 1)["question_id"]))
    answers = F.transform(last, lambda e: F.struct(e["question_id"].alias("question_id"), e["answer"].alias("answer")))
    return (rows.select(*visits.columns, F.array_sort(F.array_compact(F.concat(_form_reasons(), extra))).alias("reasons"),
                        F.when(~F.col("bad_answers"), answers).alias("answers"))
            .withColumn("accepted", F.size("reasons") == 0))


def visit_outcomes(judged: DataFrame) -> DataFrame:
    """Outcome of every report; accepted reports also count their answers and photos."""
    def count(items: str) -> Column:
        return F.when(F.col("accepted") & F.col(items).isNotNull(), F.size(items)).otherwise(0).cast("long")

    return judged.select("submission_id", "accepted", "reasons", count("answers").alias("num_answers"),
                         count("photos").alias("num_photos"))


def visit_totals(visits: DataFrame) -> DataFrame:
    """Reports and photos, and how many of each are verified: exactly one row."""
    photos = F.coalesce(F.size("photos"), F.lit(0))
    verified_photos = F.coalesce(F.size(F.filter("photos", lambda p: p["verified"] == "Y")), F.lit(0))
    return visits.agg(
        F.count(F.lit(1)).alias("num_visits"),
        F.coalesce(F.sum(F.when(F.col("verified") == "Y", 1).otherwise(0)), F.lit(0))
        .cast("long").alias("num_verified_visits"),
        F.coalesce(F.sum(photos), F.lit(0)).cast("long").alias("num_photos"),
        F.coalesce(F.sum(verified_photos), F.lit(0)).cast("long").alias("num_verified_photos"))


def visit_summary(school_visits: DataFrame) -> DataFrame:
    """Per school: reports, dated reports, distinct visit dates (in order of the
    first report holding each) and the comments in report order.

    ``school_visits``: normalised reports with ``school_id``. Reports are first
    reduced per (school, date), which spreads a busy school over several
    tasks and leaves one row per distinct date; only the comments, which the
    result lists in full, are then gathered per school.
    """
    date_key = F.regexp_replace(F.btrim("date_text", F.lit(" ")), "/", "-")
    commented = F.when(F.col("comments").isNotNull(),
                       F.struct("submission_id", strip_whitespace(F.col("comments")).alias("c")))
    per_date = school_visits.groupBy("school_id", date_key.alias("d")).agg(
        F.count(F.lit(1)).alias("n"), F.count("date_text").alias("nd"),
        F.min("submission_id").alias("first"), F.collect_list(commented).alias("cs"))
    summary = per_date.groupBy("school_id").agg(
        F.sum("n").cast("long").alias("num_stories"),
        F.sum("nd").cast("long").alias("num_dated_visits"),
        F.sort_array(F.collect_list(F.when(F.col("d").isNotNull(), F.struct("first", "d"))))
        .alias("_d"),
        F.sort_array(F.flatten(F.collect_list("cs"))).alias("_c"))
    return summary.select(
        "school_id", "num_stories", "num_dated_visits",
        F.transform("_d", lambda x: x["d"]).alias("dates"),
        F.transform("_c", lambda x: x["c"]).alias("comments"))


def facility_consensus(school_answers: DataFrame) -> DataFrame:
    """``Yes`` for a school and question only if every answer is positive; one
    negative or NULL answer gives ``No or Not known``."""
    positive = F.coalesce(F.lower("answer").isin(*POSITIVE_ANSWERS), F.lit(False))
    return (school_answers.groupBy("school_id", "qtext").agg(F.bool_and(positive).alias("_all"))
            .select("school_id", "qtext",
                    F.when(F.col("_all"), "Yes").otherwise("No or Not known").alias("value")))


def questionnaire(questions: DataFrame) -> DataFrame:
    """Visit form questions of schools (1) and preschools (2) numbered by id, one
    row per option; a question without options gives one row of NULL options."""
    qs = questions.where(F.col("hiertype").isin(1, 2))
    position = F.row_number().over(Window.partitionBy("hiertype").orderBy("id"))
    numbered = qs.withColumn("position", position)
    return numbered.select(
        "hiertype", F.col("id").alias("question_id"), "position", "qtext", "qfield", "qtype",
        F.posexplode_outer("options").alias("_pos", "_opt")).select(
        "hiertype", "question_id", "position", "qtext", "qfield", "qtype",
        (F.col("_pos") + 1).cast("int").alias("option_pos"),
        F.col("_opt.field").alias("option_field"), F.col("_opt.label").alias("option_label"))


def stored_visits(visits: DataFrame) -> DataFrame:
    """Visit rows as stored: the report id as a stable visit id, the school id as a
    long, normalised header fields, arrival time and moderation flag."""
    verified = F.coalesce(F.col("verified") == "Y", F.lit(False)).alias("verified")
    return visits.select(*_header_fields(), verified).select(
        F.col("submission_id").alias("visit_id"), digits_id(F.col("schoolid")).alias("school_id"),
        "name", "email", "telephone", "date_text", "visit_date", "comments", "received_at",
        "verified")


def school_key_or_null(c="schoolid"):
    """Trimmed school id text; empty becomes NULL so all keyless reports group together."""
    return F.nullif(school_key(c), F.lit(""))
