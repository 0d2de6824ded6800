"""Warehouse jobs: loading both election types and reading the joined facts back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotlake.operators import corrections as cor
from ballotlake.operators import presidential as pres
from ballotlake.operators import profile as prof
from ballotlake.operators import stations as st
from ballotlake.operators import warehouse as wh
from ballotlake.plans.municipal import clean_municipal
from ballotlake.plans.presidential import DEFAULT_AREA
from ballotlake.plans.results import union_results
from ballotlake.schemas import CONTEST_KEY
from ballotlake.session import fresh_folder
from ballotlake.sources.tables import Tables
from ballotlake.sources.warehouse_store import WarehouseStore, run_together
from ballotlake.sources.writers import written_once

REJECTS = "rejected_votes"
VIOLATIONS = "violations"


def load_into(store: WarehouseStore, long: DataFrame, prior: DataFrame | None = None, replaced: DataFrame | None = None) -> DataFrame:
    """Load long results into a warehouse, parents before children, and return its vote facts.

    Steps, each inserting only unseen natural keys (so loading again adds
    nothing twice): dimensions, prior candidates, new candidates, contests,
    votes. Rows whose candidate cannot be loaded go to the reject table and are
    tried again by every later load; constraint checks over the stored tables
    go to the violations table. All tables change together at the end: a load
    that stops earlier leaves the warehouse as it was.

    With ``replaced`` (contest keys), ``long`` holds new results of these
    contests: what the warehouse has of them is deleted first, and stored
    candidates stay as they are.
    """
    long = long.cache()
    with store.transaction():
        store.create()
        if replaced is not None:
            wh.remove_contests(store, replaced, REJECTS)
        wh.load_dimensions(store, long, prior)

        def candidates() -> None:
            if prior is not None:
                wh.seed_candidates(store, prior)
            wh.load_candidates(store, long, revise=replaced is None)

        # Candidates need only the parties, contests only the elections and
        # districts; votes and rejects need both; the checks read every table.
        run_together([candidates, lambda: wh.load_contests(store, long)])
        rows = with_earlier_rejects(store, long)
        run_together([
            lambda: wh.load_votes(store, rows),
            lambda: store.replace_all({REJECTS: wh.unresolved_votes(rows, wh.candidate_view(store))}),
        ])
        store.replace_all({VIOLATIONS: wh.warehouse_violations(store)})
    long.unpersist()
    return wh.loaded_facts(store)


def with_earlier_rejects(store: WarehouseStore, long: DataFrame) -> DataFrame:
    """The votes of this load and those that earlier loads rejected, unless this load brings them anew."""
    key = [*CONTEST_KEY, "last_name", "first_name"]
    rows = long.select(*key, "party_label", "votes")
    if not store.holds(REJECTS):
        return rows
    rejects = store.read(REJECTS).withColumn("party_label", F.lit(None).cast("string"))
    return rows.unionByName(wh.join_null_safe(rejects.select(rows.columns), long.select(*key).distinct(), key, "left_anti"))


def run_load_warehouse(spark: SparkSession, base: str, warehouse_root: str, area: str = DEFAULT_AREA) -> DataFrame:
    """Entry point: clean both election types of ``base`` and load them into ``warehouse_root``."""
    store = WarehouseStore(spark, warehouse_root)
    return load_into(store, union_results(spark, base, area), Tables(spark, base).prior_candidates)


def load_warehouse(spark: SparkSession, base: str, area: str = DEFAULT_AREA) -> DataFrame:
    """Load both election types into a new warehouse folder and return the loaded vote facts."""
    return run_load_warehouse(spark, base, fresh_folder(spark, "warehouse"), area)


def loaded_store(spark: SparkSession, base: str, area: str = DEFAULT_AREA) -> WarehouseStore:
    """A new warehouse folder loaded from ``base``."""
    store = WarehouseStore(spark, fresh_folder(spark, "warehouse"))
    load_into(store, union_results(spark, base, area), Tables(spark, base).prior_candidates)
    return store


def correct_warehouse(store: WarehouseStore, base: str, area: str = DEFAULT_AREA) -> DataFrame:
    """Carry the correction files of ``base`` into a loaded warehouse and return the vote facts that they change.

    Only contests with a corrected station are replaced, all in one step: a run that stops changes nothing, and a second
    run finds nothing to change.
    """
    t, before = Tables(store.spark, base), wh.loaded_facts(store)
    contests = written_once(cor.corrected_contests(st.filter_area(t.pres_stations, area)), "corrected-contests")
    results = pres.clean_presidential(t.pres_stations, t.name_aliases, t.surname_parties, area)
    after = load_into(store, results.join(contests, CONTEST_KEY, "left_semi").select(results.columns), replaced=contests)
    return cor.changed_facts(before, after)


def apply_corrections(spark: SparkSession, base: str, area: str = DEFAULT_AREA) -> DataFrame:
    """Load a new warehouse without the correction files, then carry them in and return what they change."""
    t, store = Tables(spark, base), WarehouseStore(spark, fresh_folder(spark, "warehouse"))
    first = pres.clean_presidential(t.pres_stations.filter(~cor.is_correction()), t.name_aliases, t.surname_parties, area)
    load_into(store, first.unionByName(clean_municipal(spark, base)), t.prior_candidates)
    return correct_warehouse(store, base, area)


def resolve_candidate_ids(spark: SparkSession, base: str, area: str = DEFAULT_AREA) -> DataFrame:
    """Each incoming candidate matched to the prior candidates without case, accents or trailing spaces."""
    incoming = union_results(spark, base, area).select("last_name", "first_name").distinct()
    return wh.resolve_candidate_ids(incoming, Tables(spark, base).prior_candidates)


def upsert_candidates(spark: SparkSession, base: str, area: str = DEFAULT_AREA) -> DataFrame:
    """Prior candidates unchanged plus the unseen candidates that have a party."""
    return wh.upsert_candidates(written_once(union_results(spark, base, area), "long-results"), Tables(spark, base).prior_candidates)


def run_upsert_candidates(spark: SparkSession, base: str, candidate_table: str, area: str = DEFAULT_AREA) -> None:
    """Merge incoming candidates into a Parquet candidate table in place (appending only added rows).

    The table needs the columns of ``prior_candidates``; running again with the
    same input adds nothing.
    """
    from ballotlake.schemas import PRIOR_CANDIDATES

    existing = spark.read.schema(PRIOR_CANDIDATES).parquet(candidate_table)
    added = wh.added_candidates(written_once(union_results(spark, base, area), "long-results"), existing)
    added.select(*PRIOR_CANDIDATES.fieldNames()).write.mode("append").parquet(candidate_table)


def unresolved_votes(spark: SparkSession, base: str, area: str = DEFAULT_AREA) -> DataFrame:
    """Long-result rows whose candidate cannot be loaded, with the reason."""
    return wh.unresolved_votes(written_once(union_results(spark, base, area), "long-results"), Tables(spark, base).prior_candidates)


def load_dimensions(spark: SparkSession, base: str, area: str = DEFAULT_AREA) -> DataFrame:
    """Seed and derive the party, election and district dimensions into a new warehouse."""
    store = WarehouseStore(spark, fresh_folder(spark, "warehouse"))
    wh.load_dimensions(store, union_results(spark, base, area))
    return wh.dimension_view(store)


def load_contests(spark: SparkSession, base: str, area: str = DEFAULT_AREA) -> DataFrame:
    """Load the dimensions and one row per contest into a new warehouse; return the contests."""
    store = WarehouseStore(spark, fresh_folder(spark, "warehouse"))
    long = union_results(spark, base, area)
    wh.load_dimensions(store, long)
    wh.load_contests(store, long)
    return wh.contest_view(store)


def assign_ids(spark: SparkSession, base: str, area: str = DEFAULT_AREA) -> DataFrame:
    """A stable, collision-checked 64-bit id per contest key."""
    return wh.contest_ids(union_results(spark, base, area).select(*CONTEST_KEY))


def election_facts(spark: SparkSession, base: str, area: str = DEFAULT_AREA) -> DataFrame:
    """The joined fact view over a freshly loaded warehouse."""
    return wh.election_facts(loaded_store(spark, base, area))


def election_facts_full(spark: SparkSession, base: str, area: str = DEFAULT_AREA) -> DataFrame:
    """The joined fact view with all contest counts."""
    return wh.election_facts(loaded_store(spark, base, area), full=True)


def split_by_round(spark: SparkSession, base: str, round_number: int = 1, area: str = DEFAULT_AREA) -> DataFrame:
    """Write the full facts as one table per round to a new folder and return one round's table, without the round column."""
    facts, output = election_facts_full(spark, base, area), fresh_folder(spark, "facts-by-round")
    write_split_by_round(facts, output)
    rounds = spark.read.schema(facts.schema).parquet(output)
    return rounds.filter(F.col("election_round") == round_number).select(*[c for c in facts.columns if c != "election_round"])


def write_split_by_round(facts: DataFrame, output: str) -> None:
    """Write one table per round (``round_1``, ``round_2``, ...), without the round column.

    Written as a round-partitioned table: each ``election_round=N`` folder is
    that round's table and its files hold no round column.
    """
    facts.write.mode("overwrite").partitionBy("election_round").parquet(output)


def profile_election_facts(spark: SparkSession, base: str, area: str = DEFAULT_AREA, output: str | None = None) -> DataFrame:
    """Row and non-null counts per column of the full facts, overall and per round.

    The facts are also written split by round, into ``output`` or a new folder.
    """
    facts = election_facts_full(spark, base, area)
    write_split_by_round(facts, output or fresh_folder(spark, "facts-by-round"))
    scopes = {"all": None, "round_1": F.col("election_round") == 1, "round_2": F.col("election_round") == 2}
    return prof.profile_table(facts, scopes)


def cascade_changes(spark: SparkSession, base: str, area: str = DEFAULT_AREA) -> DataFrame:
    """Prune a freshly loaded warehouse and report what each table lost or kept.

    The change set is derived from the data: contests without valid ballots
    are deleted (their votes follow), candidates left without votes are
    deleted, and every party, election and district is offered for deletion
    (referenced ones are blocked).
    """
    from ballotlake.operators.cascade import apply_deletions

    store = loaded_store(spark, base, area)
    contests = store.read("contests")
    deletions = {
        "contests": contests.filter(F.col("valid") <= 0).select("contest_id"),
        "parties": store.read("parties").select("party_id"),
        "elections": store.read("elections").select("election_id"),
        "districts": store.read("districts").select("district_id"),
    }
    return apply_deletions(store, deletions, delete_unvoted_candidates=True)
