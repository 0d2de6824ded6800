"""Result tables over the canonical long results and the joined facts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ballotlake.functions.ratios import safe_ratio, turnout, vote_share
from ballotlake.operators.stations import candidate_codes, coded_slots, current_rows
from ballotlake.schemas import CONTEST_KEY, STATION_KEY


def union_results(*frames: DataFrame) -> DataFrame:
    """All rows of several long-result tables, columns matched by name."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def preview(df: DataFrame, order_by: list[str], n: int = 5) -> DataFrame:
    """The first ``n`` rows in key order: a quick look at a table after a cleaning step.

    Spark plans the ordered limit as a top-k: every task keeps only its ``n``
    smallest rows, so at most ``n`` rows per partition reach the final task.
    """
    return df.orderBy(*order_by).limit(n)


def numbered_results(long: DataFrame) -> DataFrame:
    """Long results with ``position``: each row's place in its round by district, family name and given name.

    Rows are numbered inside their district, and each district starts after
    the rows of those before it, so no task sorts a whole round. Nulls come
    before any text.
    """
    sizes = long.groupBy(*CONTEST_KEY).agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.partitionBy(*CONTEST_KEY[:3]).orderBy("district_code").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(*CONTEST_KEY, F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    place = F.row_number().over(Window.partitionBy(*CONTEST_KEY).orderBy("last_name", "first_name"))
    return long.withColumn("position", place).join(starts, CONTEST_KEY).select(
        *long.columns, (F.col("_start") + F.col("position")).alias("position")
    )


def registered_percentage(long: DataFrame) -> DataFrame:
    """Long results with ``pct_registered``: votes per hundred registered voters, rounded half up to two decimals."""
    votes, registered = F.col("votes").cast("decimal(12,0)"), F.nullif("registered", F.lit(0)).cast("decimal(12,0)")
    return long.withColumn("pct_registered", F.round(votes * 100 / registered, 2).cast("decimal(18,2)"))


def contest_statistics(long: DataFrame) -> DataFrame:
    """One row per contest with its ballot counts, candidate rows and total votes."""
    return long.groupBy(*CONTEST_KEY).agg(
        F.max("registered").alias("registered"),
        (F.max("registered") - F.max("voters")).alias("abstentions"),
        F.max("voters").alias("voters"),
        F.max("valid").alias("valid"),
        F.max("blank_null").alias("blank_null"),
        F.count(F.lit(1)).cast("long").alias("candidates"),
        F.coalesce(F.sum("votes"), F.lit(0)).cast("long").alias("total_votes"),
    )


def turnout_change(contests: DataFrame) -> DataFrame:
    """Turnout of each contest and its change from the previous election of the same type.

    The previous election is the greatest earlier year with a contest in the
    same district and round; the window holds one row per year of one
    district and round, so it stays small whatever the data volume.
    """
    w = Window.partitionBy("election_type", "election_round", "district_code").orderBy("election_year")
    t = contests.withColumn("turnout", turnout(F.col("voters"), F.col("registered")))
    return t.select(
        *CONTEST_KEY,
        "turnout",
        F.lag("election_year").over(w).alias("previous_year"),
        (F.col("turnout") - F.lag("turnout").over(w)).alias("change"),
    )


def candidate_party_history(long: DataFrame) -> DataFrame:
    """Each candidate's years, contests, distinct parties, first party and total votes."""
    earliest = F.when(
        F.col("party_label").isNotNull(), F.struct("election_year", "election_round", "party_label")
    )
    return long.groupBy("last_name", "first_name").agg(
        F.min("election_year").alias("first_year"),
        F.max("election_year").alias("last_year"),
        F.count_distinct(F.struct(*CONTEST_KEY)).cast("long").alias("contests"),
        F.count_distinct("party_label").cast("long").alias("parties"),
        F.min_by("party_label", earliest).alias("first_party"),
        F.coalesce(F.sum("votes"), F.lit(0)).cast("long").alias("total_votes"),
    )


def party_results(facts: DataFrame) -> DataFrame:
    """Votes, share and turnout per contest and party, summing candidates of a party."""
    keys = [*CONTEST_KEY, "party_label"]
    grouped = facts.groupBy(*keys).agg(
        F.coalesce(F.sum("votes"), F.lit(0)).cast("long").alias("votes"),
        F.max("registered").alias("registered"),
        F.max("voters").alias("voters"),
        F.max("valid").alias("valid"),
    )
    return grouped.withColumns(
        {
            "vote_share": vote_share(F.col("votes"), F.col("valid")),
            "turnout": turnout(F.col("voters"), F.col("registered")),
        }
    )


def final_round(results: DataFrame) -> DataFrame:
    """The last round held in each district of each election, and how many rounds it had."""
    return results.groupBy("election_type", "election_year", "district_code").agg(
        F.max("election_round").alias("final_round"),
        F.count_distinct("election_round").cast("long").alias("rounds"),
    )


def latest_year(results: DataFrame, election_type: str) -> DataFrame:
    """One-row table with the latest year of an election type."""
    return results.filter(F.col("election_type") == election_type).agg(F.max("election_year").alias("election_year"))


def final_round_winners(results: DataFrame) -> DataFrame:
    """Winner of each district's final round in every election year of one type.

    Ties on the share go to the smallest party label; the margin is the
    winner's share minus the runner-up's (the winner's share when alone). The
    ranking window holds one district's parties.
    """
    district = ["election_year", "district_code"]
    last = results.withColumn("final_round", F.max("election_round").over(Window.partitionBy(*district))).filter(
        F.col("election_round") == F.col("final_round")
    )
    order = Window.partitionBy(*district).orderBy(F.col("vote_share").desc(), F.col("party_label").asc_nulls_last())
    ranked = last.withColumns({"_pos": F.row_number().over(order), "_runner_up": F.lead("vote_share", 1, 0.0).over(order)})
    return ranked.filter(F.col("_pos") == 1).select(
        *district,
        "final_round",
        F.col("party_label").alias("winner"),
        "vote_share",
        "turnout",
        (F.col("vote_share") - F.col("_runner_up")).alias("margin"),
    )


def district_winners(results: DataFrame, election_type: str = "Presidentielle") -> DataFrame:
    """Winner of each district's final round in the latest election of a type.

    The latest year is chosen by a semi join with a one-row aggregate, so no
    value travels through the Spark driver.
    """
    typed = results.filter(F.col("election_type") == election_type)
    latest = typed.join(latest_year(results, election_type), "election_year", "left_semi")
    return final_round_winners(latest).select(
        "district_code", "election_year", "final_round", "winner", "vote_share", "turnout", "margin"
    )


def last_two_years(facts: DataFrame) -> DataFrame:
    """Per election type: its newest year, the year before it (null when none) and its year count."""
    years = facts.select("election_type", "election_year").distinct()
    w = Window.partitionBy("election_type").orderBy(F.col("election_year").desc())
    ranked = years.withColumn("_r", F.row_number().over(w))
    return ranked.groupBy("election_type").agg(
        F.max(F.when(F.col("_r") == 2, F.col("election_year"))).alias("older_year"),
        F.max(F.when(F.col("_r") == 1, F.col("election_year"))).alias("newer_year"),
        F.count(F.lit(1)).cast("long").alias("years"),
    )


def party_share_swing(results: DataFrame) -> DataFrame:
    """Change of each party's first-round share per district between consecutive elections.

    The previous election of a district is found on the distinct
    (type, district, year) rows; the party's earlier share is then a left join,
    0.0 when the party ran no candidate that year.
    """
    r1 = results.filter(F.col("election_round") == 1)
    held = r1.select("election_type", "district_code", "election_year").distinct()
    w = Window.partitionBy("election_type", "district_code").orderBy("election_year")
    prev = held.withColumn("previous_year", F.lag("election_year").over(w))
    cur = r1.select("election_type", "election_year", "district_code", "party_label", F.col("vote_share").alias("share"))
    with_prev = cur.join(prev, ["election_type", "district_code", "election_year"], "inner")
    earlier = r1.select(
        "election_type",
        "district_code",
        F.col("election_year").alias("previous_year"),
        F.col("party_label").alias("_p"),
        F.col("vote_share").alias("_prev_share"),
    )
    cond = (
        (with_prev["election_type"] == earlier["election_type"])
        & (with_prev["district_code"] == earlier["district_code"])
        & (with_prev["previous_year"] == earlier["previous_year"])
        & (with_prev["party_label"].eqNullSafe(earlier["_p"]))
    )
    joined = with_prev.join(earlier, cond, "left")
    previous_share = F.when(with_prev["previous_year"].isNotNull(), F.coalesce(F.col("_prev_share"), F.lit(0.0)))
    return joined.select(
        with_prev["election_type"],
        with_prev["election_year"],
        with_prev["district_code"],
        with_prev["party_label"],
        with_prev["share"],
        with_prev["previous_year"],
        previous_share.alias("previous_share"),
        (with_prev["share"] - previous_share).alias("swing"),
    )


def candidate_totals(stations: DataFrame, aliases: DataFrame) -> DataFrame:
    """National votes, stations and share of valid ballots per candidate and round.

    Rows travel with a code for each candidate instead of names. A candidate filling two slots of one station counts that
    station once. An entry without a code carries the station's valid ballots, and a window over the small per-candidate
    result adds them to each row of the round.
    """
    candidates = candidate_codes(stations, aliases)
    current = current_rows(coded_slots(stations, candidates, ["exprimes"]).repartition(*STATION_KEY), columns=["exprimes", "codes", "votes"])
    round_keys = ["election_year", "election_round"]
    valid = F.struct(F.lit(None).cast("long").alias("code"), F.coalesce("exprimes", F.lit(0)).alias("votes"), F.lit(True).alias("first"))
    entries = F.transform("codes", lambda c, i: F.struct(c.alias("code"), F.get("votes", i).alias("votes"), (F.array_position("codes", c) == i + 1).alias("first")))
    sums = current.select(*round_keys, F.inline(F.array_append(entries, valid))).groupBy(*round_keys, "code").agg(
        F.sum("votes").cast("long").alias("votes"), F.count_if("first").alias("stations")
    )
    names = candidates.select("code", "last_name", "first_name").distinct()
    totals = sums.join(names, "code", "left").withColumn("_valid_part", F.when(F.col("code").isNull(), F.col("votes")))
    # One row per round and candidate: the round window stays small.
    valid = F.coalesce(F.sum("_valid_part").over(Window.partitionBy(*round_keys)), F.lit(0))
    return totals.withColumn("_valid", valid).filter(F.col("last_name").isNotNull()).select(
        *round_keys,
        "last_name",
        "first_name",
        "votes",
        "stations",
        safe_ratio(F.col("votes"), F.col("_valid"), default=None).alias("share"),
    )


def department_party_totals(national: DataFrame) -> DataFrame:
    """Votes, valid ballots and share per department, round and party (null party kept).

    One aggregation per department and party over the national results. The
    first candidate row of each district (a window over rows that are already
    partitioned by district) carries the district's valid ballots, and a window
    over the small per-party result adds them up per department.
    """
    keys = ["election_year", "election_round", "department_code"]
    in_district = Window.partitionBy(*keys, "district_code").orderBy("last_name", "first_name")
    flagged = national.withColumn(
        "_valid_part", F.when(F.row_number().over(in_district) == 1, F.coalesce(F.col("valid"), F.lit(0)))
    )
    parties = flagged.groupBy(*keys, "party_label").agg(
        F.coalesce(F.sum("votes"), F.lit(0)).cast("long").alias("votes"),
        F.count_distinct(F.struct("last_name", "first_name")).cast("long").alias("candidates"),
        F.sum("_valid_part").alias("_valid_part"),
    )
    valid = F.coalesce(F.sum("_valid_part").over(Window.partitionBy(*keys)), F.lit(0)).cast("long")
    return parties.withColumn("valid", valid).select(
        *keys,
        "party_label",
        "votes",
        "valid",
        vote_share(F.col("votes"), F.col("valid")).alias("share"),
        "candidates",
    )


def check_constraints(long: DataFrame, max_name_length: int = 100) -> DataFrame:
    """Rows of long results that break the warehouse constraints, one row per violation.

    Null counts take the warehouse's zero default before the checks.
    """
    counts = ["registered", "voters", "valid", "blank_null", "votes"]
    rows = long.withColumns({c: F.coalesce(F.col(c), F.lit(0)) for c in counts})
    too_long = (F.length("last_name") > max_name_length) | (F.length("first_name") > max_name_length)
    row_rules = {
        "null_party": F.col("party_label").isNull(),
        "name_too_long": too_long,
        "negative_count": F.least(*counts) < 0,
    }
    broken = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in row_rules.items()]))
    row_violations = rows.select(F.explode(broken).alias("rule"), *CONTEST_KEY, "last_name", "first_name")
    null_contest = [F.lit(None).cast(t).alias(c) for c, t in zip(CONTEST_KEY, ["string", "int", "int", "int"])]
    party_conflict = (
        rows.groupBy("last_name", "first_name")
        .agg(F.count_distinct("party_label").alias("_parties"))
        .filter(F.col("_parties") >= 2)
        .select(F.lit("party_conflict").alias("rule"), *null_contest, "last_name", "first_name")
    )
    contest_conflict = (
        rows.groupBy(*CONTEST_KEY)
        .agg(*[F.count_distinct(c).alias(f"_{c}") for c in ["registered", "voters", "valid", "blank_null"]])
        .filter((F.col("_registered") > 1) | (F.col("_voters") > 1) | (F.col("_valid") > 1) | (F.col("_blank_null") > 1))
        .select(
            F.lit("contest_conflict").alias("rule"),
            *CONTEST_KEY,
            F.lit(None).cast("string").alias("last_name"),
            F.lit(None).cast("string").alias("first_name"),
        )
    )
    return row_violations.unionByName(party_conflict).unionByName(contest_conflict)
