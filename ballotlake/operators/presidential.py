"""Presidential district results from current station rows.

Both the area job (the capital's districts) and the national job share these
operators; they differ only in the columns that identify a district.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ballotlake.functions.names import strip_spaces
from ballotlake.operators.lookups import apply_aliases, attach_surname_party
from ballotlake.operators.stations import current_rows, filled_slots, filter_area, slot_columns, slot_structs
from ballotlake.schemas import MAX_SLOTS, PRESIDENTIAL, slot_column
from ballotlake.session import checkpoint_root

STATION_COUNTS = ["inscrits", "votants", "exprimes", "blancs", "nuls"]


def result_columns() -> list[str]:
    """Columns of current station rows that district results need."""
    cols = ["code_circonscription", *STATION_COUNTS]
    for i in range(1, MAX_SLOTS + 1):
        cols += [slot_column(n, i) for n in ("no_panneau", "nom", "prenom", "voix")]
    return cols


def current_result_rows(stations: DataFrame, area: str | None = None) -> DataFrame:
    """Current station rows (optionally of one area) with a district number."""
    rows = stations if area is None else filter_area(stations, area)
    return current_rows(rows, columns=result_columns()).filter(F.col("code_circonscription").isNotNull())


def contest_totals(current: DataFrame, district_cols: list[str]) -> DataFrame:
    """Registered, voters, valid and blank + spoiled summed over each district's stations."""
    keys = ["election_year", "election_round", *district_cols]

    def total(c):
        return F.coalesce(F.sum(F.coalesce(F.col(c), F.lit(0))), F.lit(0)).cast("long")

    blank_null = F.coalesce(F.col("blancs"), F.lit(0)) + F.coalesce(F.col("nuls"), F.lit(0))
    return current.groupBy(*keys).agg(
        total("inscrits").alias("registered"),
        total("votants").alias("voters"),
        total("exprimes").alias("valid"),
        F.coalesce(F.sum(blank_null), F.lit(0)).cast("long").alias("blank_null"),
    )


def candidate_slot_rows(current: DataFrame, aliases: DataFrame, keep: list[str]) -> DataFrame:
    """One row per station and filled slot, with trimmed and harmonised names."""
    slots = filled_slots(current, keep).select(
        *keep,
        "slot",
        "panel",
        strip_spaces(F.col("nom")).alias("last_name"),
        strip_spaces(F.col("prenom")).alias("first_name"),
        "voix",
    )
    return apply_aliases(slots, aliases, "last_name")


def candidate_votes(current: DataFrame, aliases: DataFrame, district_cols: list[str]) -> DataFrame:
    """Votes per district and candidate (null votes count 0), with the lowest panel number seen."""
    keys = ["election_year", "election_round", *district_cols]
    slots = candidate_slot_rows(current, aliases, keys)
    return slots.groupBy(*keys, "last_name", "first_name").agg(
        F.coalesce(F.sum(F.coalesce(F.col("voix"), F.lit(0))), F.lit(0)).cast("long").alias("votes"),
        F.min("panel").alias("panel"),
    )


def district_results(
    current: DataFrame, aliases: DataFrame, surnames: DataFrame, district_cols: list[str]
) -> DataFrame:
    """Long results per district and candidate, with the district's contest totals.

    One pass over the current rows: each station row is exploded into its
    filled slots (a station with none keeps one empty row), and the first row
    of every station carries the station's counts. One map-side-combined
    aggregation per district and candidate then gives votes, the lowest panel
    and the parts of the totals; a window over that small per-candidate result
    adds the parts up per district. Stations without a candidate still count
    in their district's totals; districts without any candidate give no row.
    """
    keys = ["election_year", "election_round", *district_cols]
    filled = F.filter(slot_structs(current), lambda s: s["nom"].isNotNull())
    exploded = current.select(*keys, *STATION_COUNTS, F.posexplode_outer(filled))
    first = F.coalesce(F.col("pos"), F.lit(0)) == 0

    def zero(c: str):
        return F.coalesce(F.col(c), F.lit(0))

    parts = {
        "registered": zero("inscrits"),
        "voters": zero("votants"),
        "valid": zero("exprimes"),
        "blank_null": zero("blancs") + zero("nuls"),
    }
    rows = exploded.select(
        *keys,
        F.col("col.panel").alias("panel"),
        strip_spaces(F.col("col.nom")).alias("last_name"),
        strip_spaces(F.col("col.prenom")).alias("first_name"),
        F.col("col.voix").alias("voix"),
        *[F.when(first, v).cast("long").alias(f"_{k}") for k, v in parts.items()],
    )
    per_candidate = apply_aliases(rows, aliases, "last_name").groupBy(*keys, "last_name", "first_name").agg(
        F.coalesce(F.sum(zero("voix")), F.lit(0)).cast("long").alias("votes"),
        F.min("panel").alias("panel"),
        *[F.sum(f"_{k}").alias(f"_{k}") for k in parts],
    )
    district = Window.partitionBy(*keys)
    totals = {k: F.coalesce(F.sum(f"_{k}").over(district), F.lit(0)).cast("long") for k in parts}
    named = per_candidate.withColumns(totals).filter(F.col("last_name").isNotNull())
    return attach_surname_party(
        named.select(*keys, "last_name", "first_name", "votes", "panel", *parts), surnames
    )


def clean_presidential(stations: DataFrame, aliases: DataFrame, surnames: DataFrame, area: str = "capitale") -> DataFrame:
    """Presidential results of one area in the canonical long shape.

    A district is its number (``code_circonscription``); rows of stations with
    no district number are dropped after each station's current row is chosen.
    """
    current = current_result_rows(stations, area)
    res = district_results(current, aliases, surnames, ["code_circonscription"])
    return res.select(
        F.lit(PRESIDENTIAL).alias("election_type"),
        "election_year",
        "election_round",
        F.col("code_circonscription").alias("district_code"),
        "last_name",
        "first_name",
        "party_label",
        "registered",
        "voters",
        "valid",
        "blank_null",
        "votes",
    )


def national_district_results(stations: DataFrame, aliases: DataFrame, surnames: DataFrame) -> DataFrame:
    """Presidential results per candidate for every district of every department."""
    current = current_result_rows(stations)
    res = district_results(current, aliases, surnames, ["code_departement", "code_circonscription"])
    return res.select(
        "election_year",
        "election_round",
        F.col("code_departement").alias("department_code"),
        F.col("code_circonscription").alias("district_code"),
        "last_name",
        "first_name",
        "party_label",
        "registered",
        "voters",
        "valid",
        "blank_null",
        "votes",
    )


def district_wide(stations: DataFrame, aliases: DataFrame, surnames: DataFrame, area: str = "capitale",
                  party_fallback: bool = True) -> DataFrame:
    """Area results per district and round in the wide shape: numbered candidate slots.

    Candidates of a contest are numbered by their lowest panel number, then
    name; each slot carries family name, given name, votes and party. With
    ``party_fallback`` a candidate without a party shows its family name in
    the party column, as the historical wide files do.
    """
    current = current_result_rows(stations, area)
    keys = ["election_year", "election_round", "code_circonscription"]
    totals = ["registered", "voters", "valid", "blank_null"]
    votes = district_results(current, aliases, surnames, ["code_circonscription"])
    if party_fallback:
        votes = votes.withColumn("party_label", F.coalesce(F.col("party_label"), F.col("last_name")))
    numbered = votes.withColumn(
        "slot",
        F.row_number().over(Window.partitionBy(*keys).orderBy(F.col("panel").asc_nulls_last(), "last_name", "first_name")),
    )
    # A district can have more candidates than a station row has slots: the slots follow the data.
    # The numbered rows (one per district and candidate) are kept, as they are used twice.
    checkpoint_root(stations.sparkSession)
    numbered = numbered.checkpoint()
    slots = max(MAX_SLOTS, numbered.agg(F.max("slot")).first()[0] or 0)
    # The totals are constant within a district, so grouping by them keeps one row per district.
    wide = numbered.groupBy(*keys, *totals).pivot("slot", list(range(1, slots + 1))).agg(
        F.first("last_name").alias("last_name"),
        F.first("first_name").alias("first_name"),
        F.first("votes").alias("votes"),
        F.first("party_label").alias("party"),
    )
    slot_cols = []
    for i in range(1, slots + 1):
        slot_cols += [
            F.col(f"{i}_last_name").alias(f"last_name_{i}"),
            F.col(f"{i}_first_name").alias(f"first_name_{i}"),
            F.col(f"{i}_votes").alias(f"votes_{i}"),
            F.col(f"{i}_party").alias(f"party_{i}"),
        ]
    return wide.select(
        "election_year",
        "election_round",
        F.col("code_circonscription").alias("district_code"),
        "registered",
        (F.col("registered") - F.col("voters")).alias("abstentions"),
        "voters",
        "valid",
        "blank_null",
        *slot_cols,
    )


def with_row_index(wide: DataFrame) -> DataFrame:
    """Number a round's districts 0, 1, 2, ... by the text of their ordinal (10e, 11e, ..., 1e, 2e, ...)."""
    ordinal = F.concat(F.col("district_code").cast("string"), F.lit("e"))
    place = F.row_number().over(Window.partitionBy("election_year", "election_round").orderBy(ordinal))
    return wide.withColumn("row_index", (place - 1).cast("long"))


def long_from_wide(wide: DataFrame) -> DataFrame:
    """One row per filled candidate slot of wide results: the long shape, with the line's row index."""
    slots = sum(c.startswith("last_name_") for c in wide.columns)
    fields = {"last_name": "last_name", "first_name": "first_name", "party": "party_label", "votes": "votes"}
    candidates = F.array(*[F.struct(*[F.col(f"{c}_{i}").alias(name) for c, name in fields.items()]) for i in range(1, slots + 1)])
    filled = wide.select("*", F.inline(F.filter(candidates, lambda s: s["last_name"].isNotNull())))
    return filled.select(
        F.lit(PRESIDENTIAL).alias("election_type"), "election_year", "election_round", "district_code", "last_name", "first_name",
        "party_label", "registered", "voters", "valid", "blank_null", "votes", "row_index",
    )


def parse_district_labels(stations: DataFrame) -> DataFrame:
    """Distinct district labels with the number read from them and whether it matches the code."""
    from ballotlake.functions.names import parse_district_code

    labels = stations.select("code_departement", "libelle_circonscription", "code_circonscription").distinct()
    parsed = labels.withColumn("parsed_code", parse_district_code(F.col("libelle_circonscription")))
    return parsed.withColumn("consistent", F.col("parsed_code") == F.col("code_circonscription"))


def recode_presidential_party(stations: DataFrame, aliases: DataFrame, surnames: DataFrame) -> DataFrame:
    """Party of each harmonised family name per year, round and slot, with misses reported.

    ``fallback_label`` keeps the family name when the lookup misses, the rule
    of the historical wide files; ``party_label`` stays null instead.
    """
    keys = ["election_year", "election_round"]
    slots = filled_slots(stations.select(*keys, *slot_columns("nom")), keys).select(*keys, "slot", strip_spaces(F.col("nom")).alias("last_name"))
    names = apply_aliases(slots.distinct(), aliases, "last_name").distinct()
    coded = attach_surname_party(names, surnames)
    return coded.select(
        *keys,
        F.col("slot").cast("int"),
        "last_name",
        "party_label",
        F.coalesce(F.col("party_label"), F.col("last_name")).alias("fallback_label"),
        F.col("party_label").isNotNull().alias("matched"),
    )
