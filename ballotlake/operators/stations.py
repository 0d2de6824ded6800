"""Presidential station deliveries: current rows, revisions, delivery delays and checks.

A station is identified by year, round, department, commune and station code.
Files deliver rows for many stations; a station can arrive in several files
(later corrections) and a file slice can arrive twice (exact copies). Rows of
one file for one station are copies, so a station's distinct versions are its
distinct delivering files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ballotlake.functions.names import contains_ignoring_case, strip_spaces
from ballotlake.functions.ratios import turnout
from ballotlake.operators.lookups import apply_aliases
from ballotlake.schemas import MAX_SLOTS, STATION_KEY, slot_column
from ballotlake.sources.writers import written_once


#: Columns besides the key that the checks and reports over current rows use.
TURNOUT_COLUMNS = ["inscrits", "votants", "code_circonscription"]


def slot_columns(*names: str) -> list[str]:
    """The columns of all candidate slots for some of their fields."""
    return [slot_column(name, i) for name in names for i in range(1, MAX_SLOTS + 1)]


def _payload_columns(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c not in STATION_KEY]


def _current_order() -> Column:
    return F.struct(F.col("received_at"), F.col("source_file"))


def current_rows(stations: DataFrame, keep_first: bool = False, columns: list[str] | None = None) -> DataFrame:
    """One current row per station, with ``versions`` = distinct rows delivered.

    ``columns`` limits the payload carried through the shuffle to the columns a
    caller needs (the arrival time and file are always kept).

    The current row has the latest ``received_at``, then the greatest
    ``source_file``. With ``keep_first`` the earliest version (earliest
    ``received_at``, then smallest ``source_file``) is kept as a ``first``
    struct as well.

    Plan: a single grouped aggregation on the station key. ``max_by`` is
    combined map-side, and the distinct count of files is planned by Spark as
    a pre-aggregation on (station, file) before the station shuffle, so exact
    copies collapse before they travel.
    """
    payload = _payload_columns(stations)
    if columns is not None:
        wanted = {"received_at", "source_file", *columns}
        payload = [c for c in payload if c in wanted]
    row = F.struct(*[F.col(c) for c in payload])
    aggs = [
        F.count_distinct("source_file").alias("versions"),
        F.max_by(row, _current_order()).alias("_current"),
    ]
    if keep_first:
        aggs.append(F.min_by(row, _current_order()).alias("first"))
    grouped = stations.groupBy(*STATION_KEY).agg(*aggs)
    cols = [*STATION_KEY, *[F.col(f"_current.{c}").alias(c) for c in payload], "versions"]
    if keep_first:
        cols.append("first")
    return grouped.select(*cols)


def latest_station_rows(stations: DataFrame) -> DataFrame:
    """The key, delivering file and arrival time of each station's current row."""
    return current_rows(stations, columns=[]).select(*STATION_KEY, "source_file", "received_at", F.col("versions").cast("long"))


def department_turnout_ranking(stations: DataFrame, marked: int = 10) -> DataFrame:
    """Departments of each round placed by turnout from both ends, the first and last ``marked`` flagged.

    Equal turnouts are placed by department code. The ranking window holds one
    row per department of a round.
    """
    departments = current_rows(stations, columns=["inscrits", "votants"]).groupBy(
        "election_year", "election_round", "code_departement"
    ).agg(
        F.coalesce(F.sum("inscrits"), F.lit(0)).alias("registered"), F.coalesce(F.sum("votants"), F.lit(0)).alias("voters")
    ).withColumn("turnout", turnout(F.col("voters"), F.col("registered")))
    one_round = Window.partitionBy("election_year", "election_round")
    placed = departments.withColumn("rank", F.row_number().over(one_round.orderBy(F.desc("turnout"), "code_departement")))
    both = placed.withColumn("bottom_rank", (F.count(F.lit(1)).over(one_round) + 1 - F.col("rank")).cast("int"))
    return both.withColumns({"top_ten": F.col("rank") <= marked, "bottom_ten": F.col("bottom_rank") <= marked})


def station_revisions(stations: DataFrame) -> DataFrame:
    """Stations delivered in more than one version, first against current version."""
    both = current_rows(stations, keep_first=True, columns=["exprimes", "votants", *slot_columns("voix")]).filter(F.col("versions") > 1)
    changed = sum(
        (~F.col(slot_column("voix", i)).eqNullSafe(F.col(f"first.{slot_column('voix', i)}"))).cast("int")
        for i in range(1, MAX_SLOTS + 1)
    )
    return both.select(
        *STATION_KEY,
        F.col("versions").cast("long"),
        F.col("first.received_at").alias("first_received"),
        F.col("received_at").alias("current_received"),
        (F.col("exprimes") - F.col("first.exprimes")).alias("valid_delta"),
        (F.col("votants") - F.col("first.votants")).alias("voters_delta"),
        changed.cast("int").alias("slots_changed"),
    )


def late_deliveries(stations: DataFrame, late_after_hours: float = 24.0) -> DataFrame:
    """Each delivered file with its delay after the first delivery of its round."""
    files = stations.groupBy("source_file").agg(
        F.min("election_year").alias("election_year"),
        F.min("election_round").alias("election_round"),
        F.count(F.lit(1)).alias("rows"),
        F.min("received_at").alias("first_received"),
    )
    rounds = files.groupBy("election_year", "election_round").agg(F.min("first_received").alias("_round_first"))
    delay = F.timestamp_diff("MICROSECOND", F.col("_round_first"), F.col("first_received")) / F.lit(3_600_000_000.0)
    return (
        files.join(rounds, ["election_year", "election_round"], "inner")
        .select(
            "source_file",
            "election_year",
            "election_round",
            F.col("rows").cast("long"),
            "first_received",
            delay.cast("double").alias("delay_hours"),
        )
        .withColumn("late", F.col("delay_hours") > F.lit(late_after_hours))
        .withColumn("correction", F.col("source_file").endswith("_rectif.csv"))
    )


def filter_area(stations: DataFrame, pattern: str) -> DataFrame:
    """Rows whose department label contains ``pattern``, ignoring case."""
    return stations.filter(contains_ignoring_case(F.col("libelle_departement"), pattern))


def area_counts(stations: DataFrame, pattern: str) -> DataFrame:
    """Kept rows and distinct stations per department code and label as stored."""
    kept = filter_area(stations, pattern)
    return kept.groupBy("code_departement", "libelle_departement").agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.count_distinct(F.struct("election_year", "election_round", "code_commune", "code_bvote")).cast("long").alias("stations"),
    )


def slot_votes_sum(df: DataFrame) -> Column:
    """Sum of the non-null ``voix`` of all slots of a station row."""
    return sum(F.coalesce(F.col(slot_column("voix", i)), F.lit(0)) for i in range(1, MAX_SLOTS + 1))


def station_balance_flags(current: DataFrame) -> DataFrame:
    """Adds the five ballot-identity flags and ``votes_gap`` to current station rows."""
    complete = None
    for i in range(1, MAX_SLOTS + 1):
        ok = F.col(slot_column("nom", i)).isNull() | F.col(slot_column("voix", i)).isNotNull()
        complete = ok if complete is None else complete & ok
    total = slot_votes_sum(current)
    return current.withColumns(
        {
            "reg_ok": F.coalesce(F.col("inscrits") == F.col("votants") + F.col("abstentions"), F.lit(False)),
            "voters_ok": F.coalesce(
                F.col("votants") == F.col("exprimes") + F.col("blancs") + F.col("nuls"), F.lit(False)
            ),
            "votes_ok": F.coalesce(total == F.col("exprimes"), F.lit(False)),
            "complete_ok": complete,
            "district_ok": F.col("code_circonscription").isNotNull(),
            "votes_gap": (total - F.col("exprimes")).cast("long"),
        }
    )


BALANCE_FLAGS = ["reg_ok", "voters_ok", "votes_ok", "complete_ok", "district_ok"]


def split_station_balances(current: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(passing rows unchanged, failing rows with all columns plus flags)."""
    flagged = station_balance_flags(current)
    all_ok = F.col("reg_ok") & F.col("voters_ok") & F.col("votes_ok") & F.col("complete_ok") & F.col("district_ok")
    passing = flagged.filter(all_ok).select(*current.columns)
    failing = flagged.filter(~all_ok)
    return passing, failing


def check_station_balances(current: DataFrame) -> DataFrame:
    """One row per current station breaking a ballot identity: key, flags and gap."""
    _, failing = split_station_balances(current)
    return failing.select(*STATION_KEY, *BALANCE_FLAGS, "votes_gap")


def slot_structs(df: DataFrame) -> Column:
    """The 12 candidate slots of a station row as an array of structs.

    Slot fields missing from ``df`` (pruned by the caller) become typed nulls.
    """
    present = set(df.columns)
    fields = [("slot", None), ("panel", "no_panneau"), ("sex", "sexe"), ("nom", "nom"), ("prenom", "prenom"),
              ("voix", "voix"), ("pct", "pct_voix_ins")]
    types = {"panel": "int", "sex": "string", "nom": "string", "prenom": "string", "voix": "bigint", "pct": "string"}

    def field(alias: str, source: str | None, i: int) -> Column:
        if source is None:
            return F.lit(i).alias(alias)
        name = slot_column(source, i)
        return (F.col(name) if name in present else F.lit(None).cast(types[alias])).alias(alias)

    return F.array(*[F.struct(*[field(a, s, i) for a, s in fields]) for i in range(1, MAX_SLOTS + 1)])


def filled_slots(df: DataFrame, keep: list[str]) -> DataFrame:
    """One row per station row and filled slot (``nom`` not null), keeping ``keep`` columns."""
    filled = F.filter(slot_structs(df), lambda s: s["nom"].isNotNull())
    return df.select(*keep, F.inline(filled))


def candidate_codes(stations: DataFrame, aliases: DataFrame) -> DataFrame:
    """A stored table of every name that fills a slot, as delivered (``delivered`` is its code) and as corrected: ``code``, last and first name."""
    slots = F.array(*[F.struct(F.col(slot_column("nom", i)).alias("nom"), F.col(slot_column("prenom", i)).alias("prenom")) for i in range(1, MAX_SLOTS + 1)])
    names = stations.select(F.inline(slots)).filter("nom is not null").distinct()
    named = apply_aliases(names.withColumns({"last_name": strip_spaces(F.col("nom")), "first_name": strip_spaces(F.col("prenom"))}), aliases)
    return written_once(named.select(F.xxhash64("nom", "prenom").alias("delivered"), F.xxhash64("last_name", "first_name").alias("code"), "last_name", "first_name").dropDuplicates(["delivered"]), "candidates")


def coded_slots(stations: DataFrame, candidates: DataFrame, keep: list[str]) -> DataFrame:
    """Delivered rows with their key, version, ``keep`` columns and filled slots as two arrays of numbers: ``codes`` and ``votes`` (null as 0).

    Numbers take a fraction of the room of names when the rows are sorted and shuffled by station.
    """
    slots = F.array(*[
        F.struct(F.when(F.col(slot_column("nom", i)).isNotNull(), F.xxhash64(slot_column("nom", i), slot_column("prenom", i))).alias("code"),
                 F.coalesce(slot_column("voix", i), F.lit(0)).alias("votes"))
        for i in range(1, MAX_SLOTS + 1)
    ])
    corrected = candidates.filter("delivered != code").agg(F.map_from_entries(F.collect_list(F.struct("delivered", "code"))).alias("_corrected"))
    rows = stations.select(*STATION_KEY, "received_at", "source_file", *keep, F.filter(slots, lambda s: s["code"].isNotNull()).alias("_slots"))
    return rows.crossJoin(F.broadcast(corrected)).select(
        *STATION_KEY, "received_at", "source_file", *keep,
        F.transform("_slots", lambda s: F.coalesce(F.col("_corrected")[s["code"]], s["code"])).alias("codes"), F.col("_slots.votes").alias("votes"),
    )


def presidential_candidate_rows(current: DataFrame) -> DataFrame:
    """Unpivot the numbered slots into one row per station and candidate, names as stored."""
    return filled_slots(current, STATION_KEY).select(
        *STATION_KEY,
        F.col("slot").cast("int"),
        "panel",
        "sex",
        F.col("nom").alias("last_name"),
        F.col("prenom").alias("first_name"),
        F.col("voix").alias("votes"),
    )


def check_station_percentages(current: DataFrame) -> DataFrame:
    """Parse each filled slot's decimal-comma percentage and compare it with votes / registered.

    The expected value is rounded half up to two decimals with integer
    arithmetic, so no floating-point error can move it across a rounding edge.
    """
    slots = filled_slots(current, [*STATION_KEY, "inscrits"])
    parsed = F.regexp_replace(F.col("pct"), ",", ".").try_cast("decimal(7,2)")
    hundredths = F.when(
        F.col("voix").isNotNull() & (F.col("inscrits") != 0),
        F.expr("(2 * voix * 10000 + inscrits) div (2 * inscrits)"),
    )
    expected = (hundredths.cast("decimal(20,0)") / F.lit(100)).try_cast("decimal(7,2)")
    return slots.select(
        *STATION_KEY,
        F.col("slot").cast("int"),
        parsed.alias("pct_parsed"),
        expected.alias("pct_expected"),
    ).withColumn("agrees", F.col("pct_parsed") == F.col("pct_expected"))


def station_turnouts(current: DataFrame) -> DataFrame:
    """Current rows with registered voters and their turnout."""
    return current.filter(F.col("inscrits") > 0).withColumn(
        "turnout", F.col("votants").cast("double") / F.col("inscrits").cast("double")
    )


def station_turnout_outliers(current: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Stations more than ``threshold`` population deviations from their district's mean turnout.

    District statistics are a grouped aggregation joined back on the district
    key; the statistics table has one row per district and round.
    """
    district = ["election_year", "election_round", "code_departement", "code_circonscription"]
    rows = station_turnouts(current).filter(F.col("code_circonscription").isNotNull())
    stats = rows.groupBy(*district).agg(
        F.avg("turnout").alias("district_mean"), F.stddev_pop("turnout").alias("_sd")
    )
    joined = rows.select(*STATION_KEY, "code_circonscription", "turnout").join(stats, district, "inner")
    return joined.filter(
        (F.col("_sd") > 0) & (F.abs(F.col("turnout") - F.col("district_mean")) > F.lit(threshold) * F.col("_sd"))
    ).select(
        *STATION_KEY,
        F.col("code_circonscription").alias("district_code"),
        "turnout",
        "district_mean",
        ((F.col("turnout") - F.col("district_mean")) / F.col("_sd")).alias("z"),
    )


def approx_turnout_quantiles(current: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 10th, 50th and 90th turnout percentiles per department and round.

    ``percentile_approx`` keeps a mergeable quantile sketch per group, so the
    aggregation is combined map-side; its rank error is at most
    ``stations / accuracy``.
    """
    q = F.percentile_approx("turnout", [0.1, 0.5, 0.9], accuracy)
    return (
        station_turnouts(current)
        .groupBy("election_year", "election_round", "code_departement")
        .agg(F.count(F.lit(1)).cast("long").alias("stations"), q.alias("_q"))
        .select(
            "election_year",
            "election_round",
            "code_departement",
            "stations",
            F.col("_q")[0].alias("q10"),
            F.col("_q")[1].alias("q50"),
            F.col("_q")[2].alias("q90"),
        )
    )


def sample_stations_for_audit(current: DataFrame, fraction: str = "0.01", seed: int = 42) -> DataFrame:
    """Exactly ceil(fraction x s) stations from each (year, round, department) stratum of s stations.

    Stations are ordered by a seeded hash of their key, so each station of a
    stratum is equally likely and the draw does not depend on partitioning.
    The rank inside a stratum is computed without sending a stratum to one
    task (see ``rank_within``); the fraction is applied in decimal arithmetic.
    """
    from decimal import Decimal

    from ballotlake.operators.common import rank_within, seeded_hash

    stratum = ["election_year", "election_round", "code_departement"]
    keys = current.select(*STATION_KEY)
    sizes = keys.groupBy(*stratum).agg(F.count(F.lit(1)).cast("long").alias("stratum_stations"))
    hashed = keys.withColumn("_h", seeded_hash(seed, STATION_KEY))
    ranked = rank_within(hashed, stratum, "_h", ["code_commune", "code_bvote"], rank_col="_rank")
    quota = F.ceil(F.col("stratum_stations") * F.lit(Decimal(fraction)))
    return (
        ranked.join(sizes, stratum, "inner")
        .filter(F.col("_rank") <= quota)
        .select(*STATION_KEY, "stratum_stations")
    )
