"""Declared schemas of the source tables and their insert defaults."""

from __future__ import annotations

from pyspark.sql.types import (ArrayType, BinaryType, DateType, DecimalType,
                               IntegerType, LongType, StringType, StructField,
                               StructType, TimestampType)


def _schema(*fields):
    return StructType([StructField(name, dtype, nullable) for name, dtype, nullable in fields])


L, I, S, D = LongType(), IntegerType(), StringType(), DateType()

BOUNDARY = _schema(("id", L, False), ("parent", L, True), ("name", S, False),
                   ("hid", I, False), ("type", I, False))

SCHOOL = _schema(("id", L, False), ("aid", L, False), ("bid", L, False),
                 ("dise_code", S, True), ("name", S, False), ("cat", S, True),
                 ("sex", S, True), ("moi", S, True), ("mgmt", S, True),
                 ("status", I, False))

ADDRESS = _schema(("id", L, False), ("address", S, True), ("area", S, True),
                  ("pincode", S, True), ("landmark", S, True),
                  ("instidentification", S, True), ("bus", S, True),
                  ("instidentification2", S, True))

CLASSROOM = _schema(("id", L, False), ("sid", L, True), ("name", S, False),
                    ("section", S, True))

STUDENT = _schema(("id", L, False), ("cid", L, False), ("name", S, True),
                  ("dob", D, True), ("sex", S, False), ("mt", S, True),
                  ("otherstudentid", S, True), ("status", I, False))

ENROLMENT = _schema(("stuid", L, False), ("clid", L, False), ("ayid", I, False),
                    ("status", I, False))

ASSESSMENT = _schema(("id", L, False), ("name", S, False), ("pid", L, True),
                     ("programme", S, False), ("partner", S, True),
                     ("programme_type", I, False), ("ayid", I, True),
                     ("start", D, True), ("end", D, True),
                     ("programme_start", D, True), ("programme_end", D, True))

QUESTION = _schema(("id", L, False), ("assid", L, True), ("desc", S, False),
                   ("qtype", I, True), ("maxmarks", DecimalType(18, 2), True),
                   ("minmarks", DecimalType(18, 2), True), ("grade", S, True))

STUDENT_EVAL = _schema(("qid", L, False), ("stuid", L, False),
                       ("mark", DecimalType(5, 2), True), ("grade", S, True))

OPTION = StructType([StructField("field", S), StructField("label", S)])
SURVEY_QUESTION = _schema(("id", L, False), ("hiertype", I, True), ("qtext", S, True),
                          ("qfield", S, True), ("qtype", S, True),
                          ("options", ArrayType(OPTION), True))

PHOTO = StructType([StructField("filename", S), StructField("content", BinaryType()),
                    StructField("verified", S)])
VISIT_SUBMISSION = _schema(("submission_id", L, False), ("received_at", TimestampType(), False),
                           ("form_type", S, False), ("schoolid", S, True), ("name", S, True),
                           ("email", S, True), ("telephone", S, True),
                           ("dateofvisit", S, True), ("comments", S, True),
                           ("chkboxes", S, True), ("photos", ArrayType(PHOTO), True),
                           ("verified", S, True))

GEO_POINT = _schema(("ref_id", S, False), ("kind", S, False), ("coord", S, True))

ELECTED_REP = _schema(("id", L, False), ("const_ward_name", S, True),
                      ("current_elected_rep", S, True), ("current_elected_party", S, True))

SCHOOL_CONSTITUENCY = _schema(("sid", L, False), ("mla_const_id", L, True), ("mp_const_id", L, True))

PHOTO_FILE = _schema(("id", L, False), ("filename", S, True), ("content", BinaryType(), True))

REPORT_FILE = _schema(("id", L, False), ("path", S, False), ("size", L, True))

TABLES = {
    "boundary": BOUNDARY,
    "school": SCHOOL,
    "address": ADDRESS,
    "classroom": CLASSROOM,
    "student": STUDENT,
    "enrolment": ENROLMENT,
    "assessment": ASSESSMENT,
    "question": QUESTION,
    "student_eval": STUDENT_EVAL,
    "survey_question": SURVEY_QUESTION,
    "visit_submission": VISIT_SUBMISSION,
    "geo_point": GEO_POINT,
    "elected_rep": ELECTED_REP,
    "school_constituency": SCHOOL_CONSTITUENCY,
    "photo_file": PHOTO_FILE,
    "report_file": REPORT_FILE,
}

# Column defaults the database applies when an insert leaves a column out.
DEFAULTS = {
    "school": {"sex": "Co-ed", "moi": "English", "mgmt": "Department of Education"},
    "student": {"sex": "male", "mt": "English"},
    "question": {"minmarks": 0},
    "visit_submission": {"verified": "N"},
}

# Allowed values of the enumerated columns.
SCHOOL_SEXES = ("Co-ed", "Boys", "Girls")
CHILD_SEXES = ("male", "female")
SURVEY_QTYPES = ("text", "numeric", "radio", "checkbox")
DOMAINS = {"school": {"sex": SCHOOL_SEXES}, "student": {"sex": CHILD_SEXES}}

# Declared maximum lengths, in characters, of bounded text columns.
MAX_LENGTHS = {
    "school": {"dise_code": 14},
    "classroom": {"name": 50, "section": 1},
    "student_eval": {"grade": 2},
    "visit_submission": {"name": 100, "email": 100, "telephone": 50,
                         "dateofvisit": 50, "comments": 500},
}

# Primary keys of the keyed tables.
PRIMARY_KEYS = {
    "boundary": ["id"], "school": ["id"], "address": ["id"], "classroom": ["id"],
    "student": ["id"], "assessment": ["id"], "question": ["id"],
    "survey_question": ["id"], "student_eval": ["qid", "stuid"],
    "visit_submission": ["submission_id"], "geo_point": ["kind", "ref_id"],
}
