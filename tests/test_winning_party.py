"""The model over all winning parties, on district results made up for the test."""

from __future__ import annotations

import pytest

from ballotlake.operators import winning_party as wp

SCHEMA = "election_year int, election_round int, department_code string, district_code int, party_label string, votes long, valid long, voters long, registered long"


def made_up(spark, parties="ABC"):
    """Each district elects the party that led there before, but for one that elects D."""
    rows = []
    for district in range(30):
        leader = parties[district % len(parties)]
        for party in parties:
            votes = 70 + district if party == leader else 10
            rows += [(2017, 1, "01", district, party, votes, 200, 210, 300), (2022, 1, "01", district, party, 50, 200, 210, 300)]
            rows.append((2022, 2, "01", district, "D" if district == 7 and party == leader else party, votes, 200, 210, 300))
    rows += [(2022, 1, "02", 1, None, 99, 100, 100, 100), (2022, 1, "02", 2, "B", 5, 0, 0, 0), (2022, 1, "02", 2, "A", 5, 0, 0, 0)]
    return spark.createDataFrame(rows, SCHEMA)


def test_winners_follow_from_the_election_before(spark):
    rows = wp.winner_rows(wp.party_shares(made_up(spark))).checkpoint()
    won = {(r.department_code, r.district_code): r for r in rows.collect()}
    assert len(won) == 31 and won["01", 7].winner == "D" and won["02", 2].winner == "A" and set(won["02", 2].features) == {0.0}
    assert won["01", 0].features == [0.35, 0.05, 0.05, 0.7]  # three shares of the one earlier round, then its turnout
    first, again = (sorted(map(tuple, wp.predict_winners(rows).collect())) for _ in range(2))
    assert first == again and len(first) == 31
    assert all(0 <= p <= 1 for *_, p in first)
    assert all(winner == prediction for department, district, winner, prediction, _ in first if department == "01" and district != 7)


def test_party_scores(spark):
    counts = spark.createDataFrame([("A", "A", 3), ("A", "B", 1), ("B", "A", 2), ("B", "B", 0)], "true_label string, predicted_label string, count long")
    assert sorted(map(tuple, wp.party_scores(counts).collect())) == [("A", 0.6, 0.75, 4), ("B", 0.0, 0.0, 2)]


def test_one_year_or_one_winner_is_an_error(spark):
    shares = wp.party_shares(made_up(spark))
    with pytest.raises(ValueError):
        wp.winner_rows(shares.filter("election_year = 2022"))
    with pytest.raises(ValueError):
        wp.predict_winners(wp.winner_rows(shares).filter("winner = 'A'"))
