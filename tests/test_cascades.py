"""Deletions that spread over several levels of references, against a plain loop."""

from collections import Counter

import pytest

from schoolstats.operators.integrity import doomed_keys, without_doomed
from schoolstats.plans import integrity
from schoolstats.session import checkpoint_dir
from tests.conftest import data_dir

REFERENCES = [("question", "assid", "assessment"), ("student_eval", "qid", "question"),
              ("area", "parent", "area"), ("school", "bid", "area"), ("student_eval", "sid", "school")]
TABLES = {
    "assessment": ("id long, name string", [(1, "a"), (2, "b"), (3, None)]),
    "question": ("id long, assid long", [(10, 1), (11, 2), (12, None), (13, 99), (11, 1)]),
    "student_eval": ("qid long, sid long, mark int",
                     [(10, 5, 1), (11, 5, 2), (11, 5, 2), (12, None, 3), (13, 6, 4), (None, 7, 5)]),
    "area": ("id long, parent long", [(20, 0), (21, 20), (22, 21), (23, 24), (24, 23), (25, None)]),
    "school": ("id long, bid long", [(5, 22), (6, 25), (7, 23)]),
}


def plain_cascade(start):
    """Deletes row by row until nothing refers to a deleted row."""
    columns = {name: [part.split()[0] for part in schema.split(", ")] for name, (schema, _) in TABLES.items()}
    rows = {name: [dict(zip(columns[name], row)) for row in data] for name, (_, data) in TABLES.items()}
    gone = {name: set(keys) for name, keys in start.items()}
    while True:
        found = [(name, row) for name in rows for row in rows[name]
                 if ("id" in row and row["id"] in gone.get(name, ())) or any(
                     child == name and row[column] is not None and row[column] in gone.get(parent, ())
                     for child, column, parent in REFERENCES)]
        if not found:
            return {name: Counter(tuple(r.values()) for r in rows[name]) for name in rows}
        for name, row in found:
            rows[name].remove(row)
            gone.setdefault(name, set()).add(row.get("id"))


@pytest.mark.parametrize("start", [{"assessment": [1]}, {"area": [20]}, {"area": [24], "assessment": [2, 3]},
                                   {"school": [8]}])
def test_deletions_reach_every_level(spark, start):
    checkpoint_dir(spark)
    tables = {name: spark.createDataFrame(rows, schema) for name, (schema, rows) in TABLES.items()}
    keys = {name: spark.createDataFrame([(k,) for k in ids], "id long") for name, ids in start.items()}
    left = without_doomed(tables, doomed_keys(tables, keys, REFERENCES), REFERENCES)
    assert {name: Counter(map(tuple, df.collect())) for name, df in left.items()} == plain_cascade(start)


def test_a_second_deletion_finds_nothing(spark, tmp_path):
    from schoolstats.plans.inputs import Sources

    integrity.delete_academic_year(spark, data_dir("sf0.01"))
    stored = f"{Sources(spark, data_dir('sf0.01')).store}/without_year_101"
    names = ["enrolment", "assessment", "question", "student_eval"]
    for name in names:
        spark.read.parquet(f"{stored}/{name}").write.parquet(str(tmp_path / f"{name}.parquet"))
    again = integrity.delete_academic_year(spark, str(tmp_path)).collect()
    assert {(r.table_name, r.rows_deleted) for r in again} == {(name, 0) for name in names}
