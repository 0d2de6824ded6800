"""How first-round voters moved in the second round, estimated from the results of all stations.

Each station tells which part of its registered voters took each choice in both rounds. The transfers are the fractions,
alike in all stations, that explain the second round best by the first: least squares in which each choice's fractions are
not negative and sum to 1. Spark reduces the stations to sums of products between choices. These have as many rows as there
are pairs of candidates in a year, whatever the number of stations, and the fractions are found from them alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ballotlake.operators.stations import candidate_codes, coded_slots, current_rows
from ballotlake.session import ship_package

STATION = ["code_departement", "code_commune", "code_bvote"]
NO_CANDIDATE = "no candidate"
PRODUCTS = "election_year int, round_a int, choice_a string, round_b int, choice_b string, product double"
#: The estimate's sum of squares exceeds the least one by at most this part of it, and this much for each registered voter.
PART, PER_VOTER = 1e-8, 1e-11


def station_choices(stations: DataFrame, aliases: DataFrame, rounds: tuple[int, int] = (1, 2)) -> DataFrame:
    """One row per year and station: registered voters of both rounds and the votes for each candidate."""
    delivered = stations.filter(F.col("election_round").isin(*rounds))
    candidates = candidate_codes(delivered, aliases)
    rows = coded_slots(delivered, candidates, ["inscrits"]).repartition("election_year", *STATION)
    current = current_rows(rows, columns=["inscrits", "codes", "votes"]).filter(F.size("codes") > 0)
    registered = [F.max(F.when(F.col("election_round") == r, F.col("inscrits"))).cast("double") for r in rounds]
    slots = F.struct(F.col("election_round").alias("round"), "codes", "votes")
    both = current.groupBy("election_year", *STATION).agg(
        *(F.coalesce(c, F.lit(0.0)).alias(f"registered_{i}") for i, c in enumerate(registered)), F.collect_list(slots).alias("_rounds")
    )
    choice = F.concat("last_name", F.lit(" "), F.coalesce("first_name", F.lit("")))
    names = candidates.select("code", choice.alias("choice")).distinct().agg(F.map_from_entries(F.collect_list(F.struct("code", "choice"))).alias("_names"))

    def votes(own: Column) -> Column:
        return F.zip_with(own["codes"], own["votes"], lambda c, v: F.struct(own["round"].alias("round"), F.col("_names")[c].alias("choice"), v.cast("double").alias("votes")))

    return both.crossJoin(F.broadcast(names)).withColumn("votes", F.flatten(F.transform("_rounds", votes))).drop("_rounds", "_names")


def _products(rounds: tuple[int, int]):
    """Weighted sums of products between the choices of a batch of stations, year by year."""

    def one_year(year: int, rows: pa.RecordBatch) -> list[tuple]:
        registered = np.stack([rows[f"registered_{i}"].to_numpy() for i in range(2)])
        used = (registered > 0).all(0)
        votes = rows["votes"].flatten()
        station = np.repeat(np.arange(len(rows)), np.diff(rows["votes"].offsets.to_numpy()))
        of_round, names, counts = (votes.field(i).to_numpy(zero_copy_only=False) for i in range(3))
        choices = sorted(set(zip(of_round.tolist(), names.tolist(), strict=True)) | {(r, NO_CANDIDATE) for r in rounds})
        place = {choice: i for i, choice in enumerate(choices)}
        parts = np.zeros((len(rows), len(choices)))
        voters = np.where(used, registered, 1.0)[(of_round == rounds[1]).astype(int), station]
        np.add.at(parts, (station, [place[c] for c in zip(of_round.tolist(), names.tolist(), strict=True)]), counts / voters)
        for r in rounds:
            parts[:, place[r, NO_CANDIDATE]] += 1 - parts[:, [i for (own, _), i in place.items() if own == r]].sum(1)
        sums = (parts * np.where(used, registered[0], 0.0)[:, None]).T @ parts
        return [(year, *a, *b, float(sums[i, j])) for i, a in enumerate(choices) for j, b in enumerate(choices)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["election_year", "round_a", "choice_a", "round_b", "choice_b", "product"]
        kinds = [pa.int32(), pa.int32(), pa.string(), pa.int32(), pa.string(), pa.float64()]
        for batch in batches:
            years = batch["election_year"].to_numpy()
            found = [row for year in np.unique(years).tolist() for row in one_year(year, batch.filter(pa.array(years == year)))]
            yield pa.RecordBatch.from_arrays([pa.array([row[i] for row in found], kind) for i, kind in enumerate(kinds)], names)

    return run


def _on_simplex(rows: np.ndarray) -> np.ndarray:
    """The nearest rows whose numbers are not negative and sum to 1."""
    ordered = -np.sort(-rows, axis=1)
    excess = (np.cumsum(ordered, axis=1) - 1) / np.arange(1, rows.shape[1] + 1)
    count = (ordered > excess).sum(axis=1)
    return np.maximum(rows - excess[np.arange(len(rows)), count - 1][:, None], 0)


def constrained_fractions(own: np.ndarray, cross: np.ndarray, total: float, voters: float) -> np.ndarray:
    """Fractions T that minimise total - 2 <T, cross> + <T, own T> with rows on the simplex.

    Accelerated projected gradient steps. As the numbers of `own` are not negative, its row sums bound the curvature of each
    row. The distance to the least value is at most the gap that is tested, so the result is proven to be close enough.
    """
    steps = np.maximum(own.sum(axis=1), 1e-300)[:, None]
    found = ahead = np.full(cross.shape, 1 / cross.shape[1])
    momentum = 1.0
    for turn in range(1_000_000):
        moved = _on_simplex(ahead - (own @ ahead - cross) / steps)
        if ((ahead - moved) * (moved - found) * steps).sum() > 0:
            momentum = 1.0  # the last steps led uphill: start anew from here
        following = (1 + np.sqrt(1 + 4 * momentum**2)) / 2
        ahead, found, momentum = moved + (momentum - 1) / following * (moved - found), moved, following
        if turn % 50 == 0:
            slope = 2 * (own @ found - cross)
            value = total + (found * (slope / 2 - cross)).sum()
            if ((found * slope).sum(axis=1) - slope.min(axis=1)).sum() <= PART * max(value, 0.0) + PER_VOTER * voters:
                break
    return found


def estimated_transfers(choices: DataFrame, rounds: tuple[int, int] = (1, 2)) -> DataFrame:
    """One row per year, first-round choice and second-round choice of station_choices: the fraction that moved.

    Stations without registered voters in either round tell nothing; a year without any other station has no rows.
    """
    ship_package(choices.sparkSession)
    products = choices.mapInArrow(_products(rounds), PRODUCTS)
    years: dict[int, dict] = {}
    for year, *pair, product in products.groupBy(*products.columns[:-1]).agg(F.sum("product")).toLocalIterator():
        years.setdefault(year, {})[tuple(pair[:2]), tuple(pair[2:])] = product
    rows = []
    for year, sums in sorted(years.items()):
        first, second = (sorted({a for a, _ in sums if a[0] == r}) for r in rounds)
        own, cross, other = (np.array([[sums.get((a, b), 0.0) for b in right] for a in left]) for left, right in ((first, first), (first, second), (second, second)))
        if own.sum() > 0:
            found = constrained_fractions(own, cross, float(np.trace(other)), float(own.sum()))
            rows += [(year, a[1], b[1], float(found[i, j])) for i, a in enumerate(first) for j, b in enumerate(second)]
    return choices.sparkSession.createDataFrame(rows, "election_year int, from_choice string, to_choice string, transfer double")


def vote_transfers(stations: DataFrame, aliases: DataFrame) -> DataFrame:
    """The transfers of every presidential year, from the current rows of its stations."""
    return estimated_transfers(station_choices(stations, aliases))
