"""Jobs over the delivered presidential station rows of a table folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ballotlake.operators import bellwethers, coverage
from ballotlake.operators import presidential as pres
from ballotlake.operators import results as res
from ballotlake.operators import spellings
from ballotlake.operators import stations as st
from ballotlake.operators import timeline, transfers
from ballotlake.sources.tables import Tables
from ballotlake.sources.writers import written_once


def _current(spark: SparkSession, base: str, columns: list[str]) -> DataFrame:
    """Current station rows with their key, delivery and only these columns, so that no other is read."""
    return st.current_rows(Tables(spark, base).pres_stations, columns=columns)


def latest_station_rows(spark: SparkSession, base: str) -> DataFrame:
    """One current row per station and how many distinct versions arrived."""
    return st.latest_station_rows(Tables(spark, base).pres_stations)


def write_current_stations(spark: SparkSession, base: str, output: str) -> None:
    """Write the current station rows with all columns (and ``versions``) as a Parquet table."""
    st.current_rows(Tables(spark, base).pres_stations).write.mode("overwrite").parquet(output)


def department_turnout_ranking(spark: SparkSession, base: str) -> DataFrame:
    """Departments ranked by presidential turnout in each round, the top and bottom ten marked."""
    return st.department_turnout_ranking(Tables(spark, base).pres_stations)


def station_revisions(spark: SparkSession, base: str) -> DataFrame:
    """Stations delivered in more than one version: first against current version."""
    return st.station_revisions(Tables(spark, base).pres_stations)


def late_deliveries(spark: SparkSession, base: str) -> DataFrame:
    """Each delivered file with its delay after its round's first delivery."""
    return st.late_deliveries(Tables(spark, base).pres_stations)


def filter_area(spark: SparkSession, base: str, pattern: str = "capitale") -> DataFrame:
    """Rows and stations per department whose label contains ``pattern`` (case ignored)."""
    return st.area_counts(Tables(spark, base).pres_stations, pattern)


def check_station_balances(spark: SparkSession, base: str) -> DataFrame:
    """Current stations breaking a ballot identity, with their flags."""
    return st.check_station_balances(_current(spark, base, [*st.TURNOUT_COLUMNS, "abstentions", "exprimes", "blancs", "nuls", *st.slot_columns("nom", "voix")]))


def quarantine_station_balances(spark: SparkSession, base: str, passed_output: str, quarantine_output: str) -> None:
    """Write passing current rows unchanged and failing rows (all columns and flags) apart."""
    passing, failing = st.split_station_balances(st.current_rows(Tables(spark, base).pres_stations))
    passing.write.mode("overwrite").parquet(passed_output)
    failing.write.mode("overwrite").parquet(quarantine_output)


def check_station_percentages(spark: SparkSession, base: str) -> DataFrame:
    """Parsed against expected percentage of registered per filled slot."""
    return st.check_station_percentages(_current(spark, base, ["inscrits", *st.slot_columns("nom", "voix", "pct_voix_ins")]))


def station_turnout_outliers(spark: SparkSession, base: str) -> DataFrame:
    """Stations more than three deviations from their district's mean turnout."""
    return st.station_turnout_outliers(_current(spark, base, st.TURNOUT_COLUMNS))


def approx_turnout_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate turnout deciles and median per department and round."""
    return st.approx_turnout_quantiles(_current(spark, base, st.TURNOUT_COLUMNS))


def sample_stations_for_audit(spark: SparkSession, base: str, fraction: str = "0.01", seed: int = 42) -> DataFrame:
    """A reproducible one-per-cent stratified sample of current stations."""
    return st.sample_stations_for_audit(_current(spark, base, []), fraction, seed)


def presidential_candidate_rows(spark: SparkSession, base: str) -> DataFrame:
    """One row per current station and filled candidate slot."""
    return st.presidential_candidate_rows(_current(spark, base, st.slot_columns("no_panneau", "sexe", "nom", "prenom", "voix")))


def parse_district_labels(spark: SparkSession, base: str) -> DataFrame:
    """District numbers read from labels, compared with the code column."""
    return pres.parse_district_labels(Tables(spark, base).pres_stations)


def recode_presidential_party(spark: SparkSession, base: str) -> DataFrame:
    """Party of each slot's harmonised family name, with misses."""
    t = Tables(spark, base)
    return pres.recode_presidential_party(t.pres_stations, t.name_aliases, t.surname_parties)


def candidate_totals(spark: SparkSession, base: str) -> DataFrame:
    """National votes and share per candidate and round."""
    t = Tables(spark, base)
    return res.candidate_totals(t.pres_stations, t.name_aliases)


def results_timeline(spark: SparkSession, base: str) -> DataFrame:
    """National votes and share per candidate at the end of each delivery day, corrections included."""
    t = Tables(spark, base)
    return timeline.results_timeline(t.pres_stations, t.name_aliases)


def vote_transfers(spark: SparkSession, base: str) -> DataFrame:
    """Estimated moves of each first-round candidate's voters, and of non-voters, in the second round."""
    t = Tables(spark, base)
    return transfers.vote_transfers(t.pres_stations, t.name_aliases)


def suggest_name_aliases(spark: SparkSession, base: str) -> DataFrame:
    """Family names that are probably two spellings of one candidate, in either election type."""
    t = Tables(spark, base)
    return spellings.suggest_aliases(spellings.named_candidates(t.pres_stations, t.muni_stations), t.name_aliases)


def missing_stations(spark: SparkSession, base: str) -> DataFrame:
    """Stations that reported one round of a presidential election but not the other."""
    return coverage.missing_stations(Tables(spark, base).pres_stations)


def bellwether_stations(spark: SparkSession, base: str) -> DataFrame:
    """Stations ranked by how closely they have matched the national result over all rounds."""
    t = Tables(spark, base)
    national = written_once(res.candidate_totals(t.pres_stations, t.name_aliases), "national-totals")
    return bellwethers.bellwether_stations(bellwethers.station_gaps(t.pres_stations, t.name_aliases, national))
