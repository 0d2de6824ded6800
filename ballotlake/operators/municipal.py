"""Municipal station rows: one candidate column per header, headers differing by workbook.

Each station row carries its workbook's candidate cells as an array of
(header, votes). Headers are data: they are cleaned into names per cell, so
workbooks with different or reordered columns never credit votes to the
wrong person.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ballotlake.functions.names import clean_candidate_name, has_cased_letter, split_first_name, split_last_name
from ballotlake.operators.lookups import apply_aliases, attach_full_name_party
from ballotlake.schemas import MUNICIPAL

CONTEST = ["annee", "tour", "num_circ"]


def distinct_station_rows(muni: DataFrame) -> DataFrame:
    """Station rows with repeats (same workbook and sheet row) counted once."""
    return muni.dropDuplicates(["workbook", "sheet_row"])


def blank_null(df: DataFrame | None = None) -> Column:
    """Blank + spoiled: the combined column when given, else the two split columns (null as 0)."""
    split = F.coalesce(F.col("nb_blanc"), F.lit(0)) + F.coalesce(F.col("nb_nul"), F.lit(0))
    return F.coalesce(F.col("nb_bl_nul"), split)


def with_names(df: DataFrame, header_col: str = "header") -> DataFrame:
    """Add ``full_name``, ``last_name`` and ``first_name`` cleaned from a header column."""
    return df.withColumn("full_name", clean_candidate_name(F.col(header_col))).withColumns(
        {"last_name": split_last_name(F.col("full_name")), "first_name": split_first_name(F.col("full_name"))}
    )


def candidate_cells(muni: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per distinct station row and candidate entry, zero and empty cells kept."""
    keep = keep or ["workbook", "sheet_row", "annee", "tour", "num_circ"]
    return distinct_station_rows(muni).select(*keep, F.inline("candidates"))


def clean_candidate_headers(muni: DataFrame) -> DataFrame:
    """Every distinct header with its full name, family name and given name."""
    headers = muni.select(F.explode("candidates").alias("c")).select(F.col("c.header").alias("header")).distinct()
    return with_names(headers).select("header", "full_name", "last_name", "first_name")


def harmonized_candidates(muni: DataFrame, aliases: DataFrame) -> DataFrame:
    """Distinct raw headers with cleaned names, family name harmonised."""
    return apply_aliases(clean_candidate_headers(muni), aliases, "last_name")


def lookup_municipal_party(muni: DataFrame, aliases: DataFrame, party_lookup: DataFrame) -> DataFrame:
    """Each distinct cleaned candidate with its party by full name (names harmonised first)."""
    cands = harmonized_candidates(muni, aliases)
    grouped = cands.groupBy("last_name", "first_name").agg(F.count_distinct("header").cast("long").alias("headers"))
    named = grouped.withColumn("lookup_name", F.concat_ws(" ", "last_name", "first_name"))
    return attach_full_name_party(named, party_lookup).select(
        "last_name", "first_name", "lookup_name", "party_label", "headers"
    )


def clean_municipal(muni: DataFrame, aliases: DataFrame, party_lookup: DataFrame) -> DataFrame:
    """Municipal results per district and candidate in the canonical long shape.

    Contest totals are summed over the distinct station rows of each
    (year, round, district), across all of its workbooks; each station counts
    once however many candidates it lists. Candidate votes are summed over
    every cell whose cleaned, harmonised name matches.
    """
    rows = distinct_station_rows(muni.filter(F.col("num_circ").isNotNull()))

    def total(c: Column) -> Column:
        return F.coalesce(F.sum(F.coalesce(c, F.lit(0))), F.lit(0)).cast("long")

    totals = rows.groupBy(*CONTEST).agg(
        total(F.col("nb_inscr")).alias("registered"),
        total(F.col("nb_votant")).alias("voters"),
        total(F.col("nb_exprim")).alias("valid"),
        total(blank_null()).alias("blank_null"),
    )
    cells = with_names(rows.select(*CONTEST, F.inline("candidates")))
    cells = apply_aliases(cells, aliases, "last_name")
    votes = cells.groupBy(*CONTEST, "last_name", "first_name").agg(
        F.coalesce(F.sum(F.coalesce(F.col("votes"), F.lit(0))), F.lit(0)).cast("long").alias("votes")
    )
    named = votes.join(totals, CONTEST, "inner").withColumn(
        "lookup_name", F.concat_ws(" ", "last_name", "first_name")
    )
    return attach_full_name_party(named, party_lookup).select(
        F.lit(MUNICIPAL).alias("election_type"),
        F.col("annee").alias("election_year"),
        F.col("tour").alias("election_round"),
        F.col("num_circ").alias("district_code"),
        "last_name",
        "first_name",
        "party_label",
        "registered",
        "voters",
        "valid",
        "blank_null",
        "votes",
    )


def municipal_balance_flags(muni: DataFrame) -> DataFrame:
    """Distinct station rows with the five validation flags and ``votes_gap``."""
    rows = distinct_station_rows(muni)
    votes_sum = F.aggregate("candidates", F.lit(0).cast("long"), lambda acc, x: acc + F.coalesce(x["votes"], F.lit(0)))
    combined_given = F.col("nb_bl_nul").isNotNull()
    split_given = F.col("nb_blanc").isNotNull() & F.col("nb_nul").isNotNull()
    return rows.withColumns(
        {
            "voters_ok": F.coalesce(F.col("nb_votant") == F.col("nb_exprim") + blank_null(), F.lit(False)),
            "votes_ok": F.coalesce(votes_sum == F.col("nb_exprim"), F.lit(False)),
            "complete_ok": F.coalesce(~F.exists("candidates", lambda x: x["votes"].isNull()), F.lit(True)),
            "district_ok": F.col("num_circ").isNotNull(),
            "split_ok": combined_given != split_given,
            "votes_gap": (votes_sum - F.col("nb_exprim")).cast("long"),
        }
    )


MUNICIPAL_FLAGS = ["voters_ok", "votes_ok", "complete_ok", "district_ok", "split_ok"]


def split_municipal_balances(muni: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(passing station rows, failing station rows with all columns and flags)."""
    flagged = municipal_balance_flags(muni)
    ok = F.col("voters_ok") & F.col("votes_ok") & F.col("complete_ok") & F.col("district_ok") & F.col("split_ok")
    return flagged.filter(ok).select(*muni.columns), flagged.filter(~ok)


def municipal_station_balances(muni: DataFrame) -> DataFrame:
    """One row per station row breaking a rule: workbook, sheet row, flags and gap."""
    _, failing = split_municipal_balances(muni)
    return failing.select("workbook", "sheet_row", *MUNICIPAL_FLAGS, "votes_gap")


def workbook_header_audit(muni: DataFrame) -> DataFrame:
    """Per workbook: distinct names, names of its contest it lacks, junk columns, column order.

    A workbook's contest is its year, round and most frequent district. Every
    count is a grouped aggregation; "missing" is the contest's distinct names
    minus the workbook's own, since the contest's names are the union of its
    workbooks' names.
    """
    rows = distinct_station_rows(muni)
    district = (
        rows.filter(F.col("num_circ").isNotNull())
        .groupBy("workbook", "num_circ")
        .agg(F.count(F.lit(1)).alias("_n"))
        .groupBy("workbook")
        .agg(F.max_by("num_circ", F.struct(F.col("_n"), -F.col("num_circ"))).alias("district_code"))
    )
    books = (
        rows.groupBy("workbook")
        .agg(
            F.min("annee").alias("annee"),
            F.min("tour").alias("tour"),
            (F.count_distinct(F.transform("candidates", lambda x: x["header"])) > 1).alias("reordered"),
        )
        .join(district, "workbook", "left")
    )
    names = with_names(rows.select("workbook", F.inline("candidates"))).select("workbook", "full_name").distinct()
    junk = ~has_cased_letter(F.col("full_name")) | F.col("full_name").startswith("Unnamed")
    own = names.groupBy("workbook").agg(
        F.count(F.lit(1)).cast("long").alias("headers"),
        F.count_if(junk).cast("long").alias("junk"),
    )
    contest_names = (
        names.join(books.select("workbook", "annee", "tour", "district_code"), "workbook", "inner")
        .select("annee", "tour", "district_code", "full_name")
        .distinct()
        .groupBy("annee", "tour", "district_code")
        .agg(F.count(F.lit(1)).cast("long").alias("_contest_names"))
    )
    b = books.join(own, "workbook", "left")
    cond = (
        (b["annee"].eqNullSafe(contest_names["annee"]))
        & (b["tour"].eqNullSafe(contest_names["tour"]))
        & (b["district_code"].eqNullSafe(contest_names["district_code"]))
    )
    return b.join(contest_names, cond, "left").select(
        b["workbook"],
        b["annee"],
        b["tour"],
        b["district_code"],
        F.coalesce(b["headers"], F.lit(0)).cast("long").alias("headers"),
        F.coalesce(F.col("_contest_names") - F.coalesce(b["headers"], F.lit(0)), F.lit(0)).cast("long").alias("missing"),
        F.coalesce(b["junk"], F.lit(0)).cast("long").alias("junk"),
        b["reordered"],
    )


def candidate_roster(muni: DataFrame) -> DataFrame:
    """Every distinct non-empty cleaned name from all workbook headers (no alias replacement)."""
    headers = muni.select(F.explode("candidates").alias("c")).select(F.col("c.header").alias("header")).distinct()
    return (
        headers.select(clean_candidate_name(F.col("header")).alias("name"))
        .filter(F.col("name") != "")
        .distinct()
    )
