"""State and national constituencies: who represents each school, and one report
per constituency."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from schoolstats.functions import display_text

NOT_AVAILABLE = "Not available"
# Kind of constituency and the column of a school's row that names it.
KINDS = {"mla": "mla_const_id", "mp": "mp_const_id"}


def representatives(reps: DataFrame) -> DataFrame:
    """Constituencies in display form: constituency_id, constituency, and member as
    ``name (party)``, without brackets for a member of no party."""
    party = F.concat(F.lit(" ("), "current_elected_party", F.lit(")"))
    return reps.select(
        F.col("id").alias("constituency_id"),
        display_text(F.col("const_ward_name"), NOT_AVAILABLE).alias("constituency"),
        display_text(F.concat("current_elected_rep", F.coalesce(party, F.lit(""))), NOT_AVAILABLE)
        .alias("member"))


def school_representatives(links: DataFrame, reps: DataFrame) -> DataFrame:
    """Each school's state (``mla``) and national (``mp``) constituency and their
    members. A missing or unknown constituency reads ``Not available``."""
    rows = links.select(F.col("sid").alias("school_id"), *KINDS.values()).distinct()
    for kind, column in KINDS.items():
        named = representatives(reps).select(F.col("constituency_id").alias(column),
                                             F.col("constituency").alias(kind),
                                             F.col("member").alias(f"{kind}name"))
        rows = rows.join(named, column, "left")
    shown = [F.coalesce(c, F.lit(NOT_AVAILABLE)).alias(c) for c in ("mla", "mlaname", "mp", "mpname")]
    return rows.select("school_id", *shown)


def constituency_reports(links: DataFrame, reps: DataFrame, summary: DataFrame,
                         facilities: DataFrame) -> DataFrame:
    """One row per constituency with a school: member, schools, enrolment, visits and
    the share of schools with each facility.

    ``summary``: one row per school (school_id, boys, girls, students, num_stories).
    ``facilities``: (school_id, qtext, value), value being ``Yes`` or not.
    """
    roles = F.array(*[F.struct(F.lit(kind).alias("kind"), F.col(column).alias("constituency_id"))
                      for kind, column in KINDS.items()])
    members = (links.select(F.col("sid").alias("school_id"), F.explode(roles).alias("role"))
               .select("school_id", "role.*").distinct())
    keys = ["kind", "constituency_id"]
    sums = [F.sum(c).cast("long").alias(c) for c in ("boys", "girls", "students", "num_stories")]
    totals = (members.join(summary, "school_id").groupBy(*keys)
              .agg(F.count(F.lit(1)).cast("long").alias("num_schools"), *sums))
    shares = (members.join(facilities.where(F.col("qtext").isNotNull()), "school_id")
              .groupBy(*keys, "qtext").agg(F.avg((F.col("value") == "Yes").cast("int")).alias("share"))
              .groupBy(*keys).agg(F.map_from_entries(F.collect_list(F.struct("qtext", "share")))
                                  .alias("facilities")))
    none = F.create_map().cast("map<string,double>")
    return (totals.join(representatives(reps), "constituency_id").join(shares, keys, "left")
            .select(*keys, "constituency", "member", "num_schools", "boys", "girls", "students",
                    "num_stories", F.coalesce("facilities", none).alias("facilities")))
