"""Loading long results into the six-table warehouse, idempotently, parents first.

Every step inserts only natural keys that are not stored yet, so a load can
be repeated, or resumed after a stop, without duplicates. Ids:

- small dimensions (parties, elections, districts, candidates): the stored
  maximum plus the rank of each new key in a seeded hash order;
- contests: a 64-bit hash of the natural key, checked for collisions inside
  the plan (the job fails rather than merge two keys).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ballotlake.functions.names import fold_name
from ballotlake.operators.common import rank_within, seeded_hash
from ballotlake.schemas import CONTEST_KEY, MAX_NAME_LENGTH, SEEDED_DISTRICTS, SEEDED_PARTIES
from ballotlake.sources.warehouse_store import TABLE_ORDER, WarehouseStore, run_together

# Seed of the hash order in which new keys receive their ids.
ID_ORDER_SEED = 7


def max_id(df: DataFrame, id_col: str) -> int:
    """Largest stored id (0 for an empty table); a single scalar comes back to the Spark driver."""
    value = df.agg(F.max(id_col)).collect()[0][0]
    return int(value or 0)


def new_keys_with_ids(existing: DataFrame, incoming: DataFrame, key_cols: list[str], id_col: str) -> DataFrame:
    """Distinct incoming keys not stored yet, numbered after the stored maximum id.

    The numbering follows a seeded hash of the key (ties broken by the key),
    so it is the same for the same input whatever its partitioning.
    """
    fresh = incoming.select(*key_cols).distinct().join(existing.select(*key_cols), key_cols, "left_anti")
    start = max_id(existing, id_col)
    hashed = fresh.withColumn("_h", seeded_hash(ID_ORDER_SEED, key_cols))
    ranked = rank_within(hashed, [], "_h", key_cols, rank_col="_rank")
    return ranked.select((F.lit(start) + F.col("_rank")).cast("long").alias(id_col), *key_cols)


def contest_ids(keys: DataFrame, id_expr=None) -> DataFrame:
    """A 64-bit id per contest key: ``xxhash64`` of the natural key (or ``id_expr``).

    The id depends only on the key, so it is stable across reruns, load
    orders and partitionings. Keys sharing an id make the job fail (checked by
    a window over the id, raised inside the plan).
    """
    distinct = keys.select(*CONTEST_KEY).distinct()
    ident = id_expr if id_expr is not None else F.xxhash64(*[F.col(c) for c in CONTEST_KEY])
    with_id = distinct.withColumn("contest_id", ident)
    per_id = F.count(F.lit(1)).over(Window.partitionBy("contest_id"))
    return with_id.withColumn("_n", per_id).select(
        *CONTEST_KEY,
        F.when(F.col("_n") > 1, F.raise_error(F.lit("contest id collision: two contest keys share one id")))
        .otherwise(F.col("contest_id"))
        .cast("long")
        .alias("contest_id"),
    )


def dimension_rows(long: DataFrame, extra_parties: DataFrame | None = None) -> dict[str, DataFrame]:
    """Natural keys of the three dimensions: seeded values plus those found in the data."""
    spark = long.sparkSession
    parties = spark.createDataFrame([(p,) for p in SEEDED_PARTIES], "party_label string").unionByName(
        long.select("party_label").filter(F.col("party_label").isNotNull())
    )
    if extra_parties is not None:
        parties = parties.unionByName(extra_parties.select("party_label").filter(F.col("party_label").isNotNull()))
    districts = spark.createDataFrame([(d,) for d in SEEDED_DISTRICTS], "district_code int").unionByName(
        long.select("district_code").filter(F.col("district_code").isNotNull())
    )
    elections = long.select("election_type", "election_year", "election_round")
    return {"parties": parties.distinct(), "districts": districts.distinct(), "elections": elections.distinct()}


DIMENSION_KEYS = {
    "parties": (["party_label"], "party_id"),
    "elections": (["election_type", "election_year", "election_round"], "election_id"),
    "districts": (["district_code"], "district_id"),
}


def load_dimensions(store: WarehouseStore, long: DataFrame, extra_parties: DataFrame | None = None) -> None:
    """Create the dimension tables when absent and insert their unseen keys."""
    store.create(["parties", "elections", "districts"])

    def load(name: str, rows: DataFrame) -> None:
        keys, id_col = DIMENSION_KEYS[name]
        store.append(name, new_keys_with_ids(store.read(name), rows, keys, id_col))

    # The three dimensions are independent tables: their jobs run side by side.
    run_together((lambda n=n, r=r: load(n, r)) for n, r in dimension_rows(long, extra_parties).items())


def dimension_view(store: WarehouseStore) -> DataFrame:
    """All dimension keys as (dimension, natural_key, id) rows."""
    parties = store.read("parties").select(
        F.lit("party").alias("dimension"), F.col("party_label").alias("natural_key"), F.col("party_id").alias("id")
    )
    elections = store.read("elections").select(
        F.lit("election").alias("dimension"),
        F.concat_ws("|", "election_type", F.col("election_year").cast("string"), F.col("election_round").cast("string")).alias(
            "natural_key"
        ),
        F.col("election_id").alias("id"),
    )
    districts = store.read("districts").select(
        F.lit("district").alias("dimension"),
        F.col("district_code").cast("string").alias("natural_key"),
        F.col("district_id").alias("id"),
    )
    return parties.unionByName(elections).unionByName(districts)


def contest_rows(long: DataFrame) -> DataFrame:
    """One row per contest with its five counts (equal on all input rows of a contest)."""
    return long.groupBy(*CONTEST_KEY).agg(
        F.coalesce(F.max("registered"), F.lit(0)).alias("registered"),
        F.coalesce(F.max("voters"), F.lit(0)).alias("voters"),
        F.coalesce(F.max("valid"), F.lit(0)).alias("valid"),
        F.coalesce(F.max("blank_null"), F.lit(0)).alias("blank_null"),
    ).withColumn("abstentions", F.col("registered") - F.col("voters"))


def load_contests(store: WarehouseStore, long: DataFrame) -> None:
    """Insert one row per unseen contest, after resolving its election and district ids."""
    store.create(["contests"])
    rows = contest_ids(contest_rows(long)).join(contest_rows(long), CONTEST_KEY, "inner")
    resolved = rows.join(store.read("elections"), ["election_type", "election_year", "election_round"], "inner").join(
        store.read("districts"), ["district_code"], "inner"
    )
    fresh = resolved.join(store.read("contests").select("contest_id"), "contest_id", "left_anti")
    store.append("contests", fresh)


def remove_contests(store: WarehouseStore, keys: DataFrame, *others: str) -> None:
    """Delete the contests with these keys and their votes, and their rows of other stored tables that hold contest keys."""
    store.create(["contests", "votes"])
    gone = contest_view(store).join(keys, CONTEST_KEY, "left_semi").select("contest_id")
    kept = {name: store.read(name).join(gone, "contest_id", "left_anti") for name in ("contests", "votes")}
    store.replace_all(kept | {name: store.read(name).join(keys, CONTEST_KEY, "left_anti") for name in others if store.holds(name)})


def contest_view(store: WarehouseStore) -> DataFrame:
    """Stored contests with their natural key."""
    return (
        store.read("contests")
        .join(store.read("elections"), "election_id", "inner")
        .join(store.read("districts"), "district_id", "inner")
        .select(*CONTEST_KEY, "contest_id", "registered", "abstentions", "voters", "valid", "blank_null")
    )


def join_null_safe(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join on key columns that may be null on both sides: candidates without a given name are candidates too."""
    renamed = right.withColumnsRenamed({k: f"_r_{k}" for k in keys})
    condition = [left[k].eqNullSafe(renamed[f"_r_{k}"]) for k in keys]
    return left.join(renamed, condition, how).drop(*[f"_r_{k}" for k in keys])


def incoming_candidates(long: DataFrame) -> DataFrame:
    """Distinct incoming (last_name, first_name), with the party, year and round of their earliest
    (year, round) row that has a party (ties to the smallest label)."""
    earliest = F.when(F.col("party_label").isNotNull(), F.struct("election_year", "election_round", "party_label"))
    return long.groupBy("last_name", "first_name").agg(
        F.min_by("party_label", earliest).alias("party_label"),
        F.min_by("election_year", earliest).alias("first_year"),
        F.min_by("election_round", earliest).alias("first_round"),
    )


def resolve_candidate_ids(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Match incoming names to stored candidates ignoring case, accents and trailing spaces.

    Both names must match. ``matches`` counts matching stored rows;
    ``outcome`` is 'matched' (one), 'new' (none) or 'ambiguous' (several).
    """
    stored = existing.select(
        F.col("candidate_id").alias("_cid"),
        fold_name(F.col("last_name")).alias("_fl"),
        fold_name(F.col("first_name")).alias("_ff"),
    )
    keyed = incoming.withColumns({"_fl": fold_name(F.col("last_name")), "_ff": fold_name(F.col("first_name"))})
    joined = join_null_safe(keyed, stored, ["_fl", "_ff"], "left")
    grouped = joined.groupBy("last_name", "first_name").agg(
        F.count("_cid").cast("long").alias("matches"), F.max("_cid").alias("_any")
    )
    return grouped.select(
        "last_name",
        "first_name",
        "matches",
        F.when(F.col("matches") == 1, F.col("_any")).cast("long").alias("candidate_id"),
        F.when(F.col("matches") == 1, "matched").when(F.col("matches") == 0, "new").otherwise("ambiguous").alias("outcome"),
    )


def added_candidates(long: DataFrame, existing: DataFrame) -> DataFrame:
    """Incoming candidates with no stored match and a party: fresh ids above the stored maximum."""
    cands = incoming_candidates(long)
    outcome = resolve_candidate_ids(cands.select("last_name", "first_name"), existing)
    new = join_null_safe(cands, outcome.filter(F.col("outcome") == "new"), ["last_name", "first_name"]).filter(
        F.col("party_label").isNotNull()
    )
    start = max_id(existing, "candidate_id")
    hashed = new.withColumn("_h", seeded_hash(ID_ORDER_SEED, ["last_name", "first_name"]))
    ranked = rank_within(hashed, [], "_h", ["last_name", "first_name"], rank_col="_rank")
    return ranked.select(
        (F.lit(start) + F.col("_rank")).cast("long").alias("candidate_id"),
        "last_name",
        "first_name",
        "party_label",
        "first_year",
        "first_round",
    )


def upsert_candidates(long: DataFrame, existing: DataFrame) -> DataFrame:
    """Existing candidate rows unchanged plus the added ones, tagged by ``source``."""
    kept = existing.select("candidate_id", "last_name", "first_name", "party_label", "first_year").withColumn(
        "source", F.lit("existing")
    )
    return kept.unionByName(added_candidates(long, existing).drop("first_round").withColumn("source", F.lit("added")))


def unresolved_votes(long: DataFrame, existing: DataFrame) -> DataFrame:
    """Input rows whose candidate cannot be loaded: 'ambiguous' match, or 'no_party' for a
    new candidate without a party in any input row."""
    cands = incoming_candidates(long)
    outcome = join_null_safe(
        resolve_candidate_ids(cands.select("last_name", "first_name"), existing),
        cands.select("last_name", "first_name", F.col("party_label").alias("_party")),
        ["last_name", "first_name"],
    )
    reason = F.when(F.col("outcome") == "ambiguous", "ambiguous").when(
        (F.col("outcome") == "new") & F.col("_party").isNull(), "no_party"
    )
    rejected = outcome.select("last_name", "first_name", reason.alias("reason")).filter(F.col("reason").isNotNull())
    return join_null_safe(long, rejected, ["last_name", "first_name"]).select(
        *CONTEST_KEY, "last_name", "first_name", "votes", "reason"
    )


def candidate_view(store: WarehouseStore) -> DataFrame:
    """Stored candidates with their party label."""
    return store.read("candidates").join(store.read("parties"), "party_id", "inner").select(
        "candidate_id", "last_name", "first_name", "party_label", "first_year", "first_round"
    )


# What decides between several rows of one person: the earliest row with a party, then the smallest values.
FIRST_SEEN = ["first_year", "first_round", "party_label", "last_name", "first_name"]


def _folded(candidates: DataFrame) -> DataFrame:
    return candidates.withColumns({"_fl": fold_name(F.col("last_name")), "_ff": fold_name(F.col("first_name"))})


def revised_candidates(long: DataFrame, existing: DataFrame) -> DataFrame:
    """Candidates of earlier loads that ``long`` shows in an earlier election, with the party and spelling from there.

    Candidates without a ``first_round`` come from a candidate table, not from results, and stay as they are.
    """
    seen = _folded(incoming_candidates(long).filter(F.col("party_label").isNotNull()))
    earliest = seen.groupBy("_fl", "_ff").agg(F.min(F.struct(*FIRST_SEEN)).alias("_first"))
    loaded = _folded(existing.filter(F.col("first_round").isNotNull()))
    return join_null_safe(loaded, earliest, ["_fl", "_ff"]).filter(F.col("_first") < F.struct(*FIRST_SEEN)).select("candidate_id", "_first.*")


def load_candidates(store: WarehouseStore, long: DataFrame, revise: bool = True) -> None:
    """Insert candidates that match no stored row and have a party, and revise those first seen in a later election.

    A candidate's party thus comes from their earliest election, whichever order the elections are loaded in. Without
    ``revise``, stored candidates stay as they are.
    """
    store.create(["candidates"])
    stored = candidate_view(store)
    loaded_before = revise and not stored.filter(F.col("first_round").isNotNull()).isEmpty()
    revised = revised_candidates(long, stored)
    if loaded_before and not revised.isEmpty():
        kept = stored.join(revised.select("candidate_id"), "candidate_id", "left_anti")
        store.replace_all({"candidates": kept.unionByName(revised).join(store.read("parties"), "party_label", "inner")})
    # Two new spellings equal up to case, accents and trailing spaces are one
    # person: store the earliest of them, so that later loads resolve both
    # spellings to that single row instead of finding two.
    added = added_candidates(long, candidate_view(store))
    single = _folded(added).groupBy("_fl", "_ff").agg(
        F.min_by(F.struct(*added.columns), F.struct(*FIRST_SEEN)).alias("_row")
    ).select("_row.*")
    store.append("candidates", single.join(store.read("parties"), "party_label", "inner"))


def seed_candidates(store: WarehouseStore, prior: DataFrame) -> None:
    """Insert prior candidates (with their own ids) that are not stored yet."""
    store.create(["candidates"])
    fresh = prior.join(store.read("candidates").select("candidate_id"), "candidate_id", "left_anti").withColumn("first_round", F.lit(None))
    store.append("candidates", fresh.join(store.read("parties"), "party_label", "inner"))


def resolved_votes(store: WarehouseStore, long: DataFrame) -> DataFrame:
    """Input rows with their stored candidate and contest ids, votes summed per pair."""
    outcome = resolve_candidate_ids(long.select("last_name", "first_name").distinct(), candidate_view(store))
    matched = outcome.filter(F.col("outcome") == "matched").select("last_name", "first_name", "candidate_id")
    contests = contest_view(store).select(*CONTEST_KEY, "contest_id")
    rows = join_null_safe(long, matched, ["last_name", "first_name"]).join(contests, CONTEST_KEY, "inner")
    return rows.groupBy("candidate_id", "contest_id").agg(
        F.coalesce(F.sum("votes"), F.lit(0)).cast("long").alias("votes")
    )


def load_votes(store: WarehouseStore, long: DataFrame) -> None:
    """Insert one vote row per unseen (candidate, contest) pair."""
    store.create(["votes"])
    fresh = resolved_votes(store, long).join(
        store.read("votes").select("candidate_id", "contest_id"), ["candidate_id", "contest_id"], "left_anti"
    )
    store.append("votes", fresh)


def vote_facts(store: WarehouseStore) -> DataFrame:
    """Stored votes joined to contest, election, district, candidate and party."""
    return (
        store.read("votes")
        .join(contest_view(store), "contest_id", "inner")
        .join(candidate_view(store).drop("first_year", "first_round"), "candidate_id", "inner")
    )


def loaded_facts(store: WarehouseStore) -> DataFrame:
    """One row per stored vote with its contest key, candidate and contest counts."""
    return vote_facts(store).select(
        *CONTEST_KEY,
        "candidate_id",
        "last_name",
        "first_name",
        "party_label",
        "votes",
        "registered",
        "abstentions",
        "voters",
        "valid",
        "blank_null",
    )


def election_facts(store: WarehouseStore, full: bool = False) -> DataFrame:
    """The joined fact view used for modelling (``full`` adds abstentions and blank_null)."""
    counts = ["registered", "abstentions", "voters", "valid", "blank_null"] if full else ["registered", "voters", "valid"]
    return vote_facts(store).select(*CONTEST_KEY, "party_label", "votes", *counts)


def warehouse_violations(store: WarehouseStore) -> DataFrame:
    """Rows of the stored tables that break a declared constraint: (table, rule, detail)."""
    out = []

    def add(table: str, rule: str, df: DataFrame, detail) -> None:
        out.append(df.select(F.lit(table).alias("table"), F.lit(rule).alias("rule"), detail.cast("string").alias("detail")))

    for name in TABLE_ORDER:
        t = store.read(name)
        nulls = None
        for f in store.schemas[name].fields:
            if not f.nullable:
                c = F.col(f.name).isNull()
                nulls = c if nulls is None else nulls | c
        add(name, "null_value", t.filter(nulls), F.to_json(F.struct(*t.columns)))
    for name, keys in {"parties": ["party_label"], "candidates": ["last_name", "first_name"],
                       "contests": ["election_id", "district_id"], "elections": ["election_type", "election_year", "election_round"],
                       "districts": ["district_code"], "votes": ["candidate_id", "contest_id"]}.items():
        dup = store.read(name).groupBy(*keys).count().filter(F.col("count") > 1)
        add(name, "duplicate_key", dup, F.to_json(F.struct(*keys)))
    cands = store.read("candidates")
    add("candidates", "name_too_long",
        cands.filter((F.length("last_name") > MAX_NAME_LENGTH) | (F.length("first_name") > MAX_NAME_LENGTH)),
        F.col("candidate_id"))
    for child, parent, key in [("candidates", "parties", "party_id"), ("contests", "elections", "election_id"),
                               ("contests", "districts", "district_id"), ("votes", "candidates", "candidate_id"),
                               ("votes", "contests", "contest_id")]:
        orphans = store.read(child).join(store.read(parent).select(key), key, "left_anti")
        add(child, f"orphan_{key}", orphans, F.col(key))
    result = out[0]
    for df in out[1:]:
        result = result.unionByName(df)
    return result
