"""The training table on a hand-worked example: elimination, one-round districts, ties,
zero denominators and missing history."""

from __future__ import annotations

import pytest

from ballotlake.operators.training import build_training_set

FACTS = "election_type string, election_year int, election_round int, district_code int, party_label string, " \
        "votes bigint, registered bigint, voters bigint, valid bigint"


def rows_of(t, y, r, d, parties, reg, vot, val):
    return [(t, y, r, d, p, v, reg, vot, val) for p, v in parties]


@pytest.fixture()
def facts(spark):
    rows = (
        rows_of("Presidentielle", 2022, 1, 1, [("C", 40), ("G", 25), ("G", 20), ("D", 15)], 200, 110, 100)
        + rows_of("Presidentielle", 2022, 2, 1, [("C", 60), ("G", 40)], 200, 125, 100)
        + rows_of("Presidentielle", 2022, 1, 2, [("G", 30), ("D", 30)], 100, 62, 60)
        + rows_of("Presidentielle", 2017, 1, 1, [("C", 50), ("G", 50)], 200, 100, 100)
        + rows_of("Municipales", 2014, 1, 1, [("G", 0)], 0, 0, 0)
        + rows_of("Municipales", 2020, 1, 2, [("D", 45), ("G", 5)], 100, 50, 50)
    )
    return spark.createDataFrame(rows, FACTS)


def test_worked_example(facts):
    table = build_training_set(facts)
    assert table.columns == [
        "district_code", "party_label", "winning_party",
        "target_share_year_1_tour_1", "taux_participation_Presidentielle_2017_tour_1",
        "secondary_share_year_1_tour_1", "taux_participation_Municipales_2014_tour_1",
        "secondary_share_year_2_tour_1", "taux_participation_Municipales_2020_tour_1",
    ]
    got = {(r[0], r[1]): tuple(r[2:]) for r in table.collect()}
    assert got == {
        (1, "C"): ("Won", 0.5, 0.5, 0.0, 0.0, 0.0, 0.0),
        (1, "D"): ("Lost", 0.0, 0.5, 0.0, 0.0, 0.0, 0.0),
        (1, "G"): ("Lost", 0.5, 0.5, 0.0, 0.0, 0.0, 0.0),
        (2, "D"): ("Won", 0.0, 0.0, 0.0, 0.0, 0.9, 0.5),
        (2, "G"): ("Lost", 0.0, 0.0, 0.0, 0.0, 0.1, 0.5),
    }


def test_each_district_has_one_winner(facts):
    table = build_training_set(facts)
    won = [r["district_code"] for r in table.filter("winning_party = 'Won'").collect()]
    assert sorted(won) == [1, 2]


def test_same_types_are_rejected(facts):
    with pytest.raises(ValueError):
        build_training_set(facts, "Presidentielle", "Presidentielle")


def test_fewer_than_two_years_is_an_error(facts):
    with pytest.raises(ValueError):
        build_training_set(facts.filter("election_year <> 2014"))
