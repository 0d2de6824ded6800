"""Vote transfers: their sum of squares against that of other fractions, on stations and on the shared tables."""

from __future__ import annotations

import numpy as np
import pytest

from ballotlake.operators import transfers
from ballotlake.plans.stations import vote_transfers
from ballotlake.sources.tables import Tables


def squares(stations: list, found: dict, year: int) -> tuple[float, float, np.ndarray, np.ndarray, np.ndarray]:
    """(sum of squares, registered voters, parts of round 1, parts of round 2, weights), straight from the station rows."""
    sides = [sorted({key[i] for key in found if key[0] == year}) for i in (1, 2)]
    parts, weights = ([], []), []
    for row in stations:
        if row.election_year != year or not (row.registered_0 > 0 and row.registered_1 > 0):
            continue
        weights.append(row.registered_0)
        for r, side in enumerate(sides):
            own = dict.fromkeys(side, 0.0)
            for vote in row.votes:
                if vote.round == r + 1:
                    own[vote.choice] += vote.votes / (row.registered_0, row.registered_1)[r]
            own[transfers.NO_CANDIDATE] += 1 - sum(own.values())
            parts[r].append([own[c] for c in side])
    x, y, w = np.array(parts[0]), np.array(parts[1]), np.array(weights)
    fractions = np.array([[found[year, a, b] for b in sides[1]] for a in sides[0]])
    return float((w[:, None] * (y - x @ fractions) ** 2).sum()), float(w.sum()), x, y, w


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_no_other_fractions_explain_the_second_round_better(spark, folder, request):
    base = request.getfixturevalue(folder)
    found = {(r.election_year, r.from_choice, r.to_choice): r.transfer for r in vote_transfers(spark, base).collect()}
    t = Tables(spark, base)
    stations = transfers.station_choices(t.pres_stations, t.name_aliases).collect()
    assert found and min(found.values()) >= 0
    for year in {key[0] for key in found}:
        value, voters, x, y, w = squares(stations, found, year)
        fractions = np.array([v for k, v in sorted(found.items()) if k[0] == year]).reshape(x.shape[1], y.shape[1])
        assert np.allclose(fractions.sum(axis=1), 1, atol=1e-9)
        # The function is convex: no fractions are better than the tangent at the result allows.
        slope = -2 * x.T @ (w[:, None] * (y - x @ fractions))
        gap = ((fractions * slope).sum(axis=1) - slope.min(axis=1)).sum()
        assert gap <= 1e-6 * value + 1e-9 * voters


def test_known_moves_are_found_again(spark):
    """Stations made up so that all voters of A stay, those of B split evenly, and non-voters stay at home."""
    votes = [[(1, "A", a), (1, "B", b), (2, "A", a + b / 2), (2, "C", b / 2)] for a, b in [(50.0, 20.0), (10.0, 60.0), (30.0, 30.0), (70.0, 10.0), (0.0, 40.0)]]
    rows = [(2022, 100.0, 100.0, v) for v in votes] + [(2022, 0.0, 100.0, votes[0]), (2017, 100.0, 0.0, votes[0])]
    schema = "election_year int, registered_0 double, registered_1 double, votes array<struct<round: int, choice: string, votes: double>>"
    found = {tuple(r)[:3]: r.transfer for r in transfers.estimated_transfers(spark.createDataFrame(rows, schema)).collect()}
    stayed = {("A", "A"): 1, ("B", "A"): 0.5, ("B", "C"): 0.5, ("no candidate", "no candidate"): 1}
    assert len(found) == 9 and all(abs(v - stayed.get(k[1:], 0)) < 1e-3 for k, v in found.items())
