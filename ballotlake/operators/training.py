"""The district x party training table: a Won/Lost label and past shares and turnouts."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ballotlake.functions.ratios import label_outcome
from ballotlake.operators.results import party_results
from ballotlake.schemas import MUNICIPAL, PRESIDENTIAL


@dataclass(frozen=True)
class FeatureElection:
    """One past election whose shares and turnouts become feature columns."""

    name: str
    election_type: str
    year: int
    rounds: tuple[int, ...]

    def share_column(self, r: int) -> str:
        return f"{self.name}_tour_{r}"

    def turnout_column(self, r: int) -> str:
        return f"taux_participation_{self.election_type}_{self.year}_tour_{r}"


@dataclass(frozen=True)
class TrainingPlan:
    target_type: str
    target_year: int
    features: tuple[FeatureElection, ...]


def election_calendar(results: DataFrame) -> dict[str, dict[int, tuple[int, ...]]]:
    """Years and the rounds held in each, per election type (one row per round held, whatever the number of votes)."""
    rows = results.select("election_type", "election_year", "election_round").distinct().collect()
    calendar: dict[str, dict[int, set]] = {}
    for t, y, r in rows:
        calendar.setdefault(t, {}).setdefault(y, set()).add(r)
    return {t: {y: tuple(sorted(rs)) for y, rs in ys.items()} for t, ys in calendar.items()}


def two_latest(calendar: dict, election_type: str, below: int | None = None) -> tuple[int, int]:
    """(older, newer) of the two latest years of a type; fewer than two is an error."""
    years = sorted(y for y in calendar.get(election_type, {}) if below is None or y < below)
    if len(years) < 2:
        raise ValueError(f"need at least two years of {election_type!r}, found {years}")
    return years[-2], years[-1]


def plan_training(results: DataFrame, target_type: str = PRESIDENTIAL, secondary_type: str = MUNICIPAL,
                  past_only: bool = False) -> TrainingPlan:
    """Choose the target year and the three feature elections.

    Y is the latest target-type year and T1 the one before; S1 < S2 are the
    two latest secondary-type years (before Y when ``past_only``).
    """
    if target_type == secondary_type:
        raise ValueError("target and secondary election types must differ")
    return plan_from(election_calendar(results), target_type, secondary_type, past_only)


def plan_from(cal: dict, target_type: str, secondary_type: str, past_only: bool = False) -> TrainingPlan:
    """The plan for the latest target year of a calendar."""
    t1, y = two_latest(cal, target_type)
    s1, s2 = two_latest(cal, secondary_type, below=y if past_only else None)
    feats = (
        FeatureElection("target_share_year_1", target_type, t1, cal[target_type][t1]),
        FeatureElection("secondary_share_year_1", secondary_type, s1, cal[secondary_type][s1]),
        FeatureElection("secondary_share_year_2", secondary_type, s2, cal[secondary_type][s2]),
    )
    return TrainingPlan(target_type, y, feats)


def feature_columns(plan: TrainingPlan) -> list[str]:
    """Feature column names in table order: per election and round, the share then the turnout."""
    cols = []
    for fe in plan.features:
        for r in fe.rounds:
            cols += [fe.share_column(r), fe.turnout_column(r)]
    return cols


def label_rows(results: DataFrame, plan: TrainingPlan) -> DataFrame:
    """District x party rows of the target year, labelled Won/Lost by the final round's top share."""
    target = results.filter((F.col("election_type") == plan.target_type) & (F.col("election_year") == plan.target_year))
    pairs = target.select("district_code", "party_label").distinct()
    finals = target.groupBy("district_code").agg(F.max("election_round").alias("_final"))
    last = target.join(finals, "district_code", "inner").filter(F.col("election_round") == F.col("_final"))
    winners = last.groupBy("district_code").agg(
        F.min_by("party_label", F.struct((-F.col("vote_share")).alias("s"), F.col("party_label").alias("p"))).alias("_winner")
    )
    return pairs.join(winners, "district_code", "left").select(
        "district_code", "party_label", label_outcome(F.col("party_label"), F.col("_winner")).alias("winning_party")
    )


def election_features(results: DataFrame, fe: FeatureElection) -> tuple[DataFrame, DataFrame]:
    """(share per district and party, turnout per district) pivoted to one column per round."""
    rows = results.filter((F.col("election_type") == fe.election_type) & (F.col("election_year") == fe.year))
    rounds = list(fe.rounds)
    shares = rows.groupBy("district_code", "party_label").pivot("election_round", rounds).agg(F.max("vote_share"))
    shares = shares.select("district_code", "party_label", *[F.col(str(r)).alias(fe.share_column(r)) for r in rounds])
    turnouts = rows.groupBy("district_code").pivot("election_round", rounds).agg(F.max("turnout"))
    turnouts = turnouts.select("district_code", *[F.col(str(r)).alias(fe.turnout_column(r)) for r in rounds])
    return shares, turnouts


def training_rows(results: DataFrame, plan: TrainingPlan) -> DataFrame:
    """The labelled rows of the plan's target year with its features; missing ones are 0.0."""
    return with_features(label_rows(results, plan), results, plan.features)


def with_features(rows: DataFrame, results: DataFrame, features: tuple[FeatureElection, ...]) -> DataFrame:
    """Rows of districts and parties with the shares and turnouts of past elections; missing ones are 0.0."""
    own, table = rows.columns, rows
    for fe in features:
        shares, turnouts = election_features(results, fe)
        table = table.join(shares, ["district_code", "party_label"], "left").join(turnouts, "district_code", "left")
    columns = [c for fe in features for r in fe.rounds for c in (fe.share_column(r), fe.turnout_column(r))]
    return table.select(*own, *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in columns])


def build_training_set(facts: DataFrame, target_type: str = PRESIDENTIAL, secondary_type: str = MUNICIPAL,
                       past_only: bool = False) -> DataFrame:
    """One row per district and party of the latest target election, with features.

    Features missing for a row (a party absent from a past election, a
    district without it) are 0.0.
    """
    results = party_results(facts)
    return training_rows(results, plan_training(results, target_type, secondary_type, past_only))


def by_role(table: DataFrame, features: tuple[FeatureElection, ...]) -> DataFrame:
    """Turnout columns named after the part that their election plays, so that tables of different years match."""
    return table.withColumnsRenamed({fe.turnout_column(r): f"{fe.name}_turnout_tour_{r}" for fe in features for r in fe.rounds})


def usable_years(calendar: dict, target_type: str = PRESIDENTIAL, secondary_type: str = MUNICIPAL) -> list[int]:
    """Target years that have an earlier year of their type and two earlier ones of the other type."""
    targets, others = (sorted(calendar.get(t, {})) for t in (target_type, secondary_type))
    return [y for y in targets if y > targets[0] and sum(o < y for o in others) >= 2]


def rows_of_all_years(results: DataFrame, target_type: str = PRESIDENTIAL, secondary_type: str = MUNICIPAL) -> DataFrame:
    """Training rows of every usable target year (``election_year``), each with features from earlier elections only."""
    calendar = election_calendar(results)
    years = usable_years(calendar, target_type, secondary_type)
    if len(years) < 2:
        raise ValueError(f"need a {target_type!r} year to train on and a later one to test, found {years}")
    tables = []
    for year in years:
        before = {t: {y: rounds for y, rounds in held.items() if y < year or (y == year and t == target_type)} for t, held in calendar.items()}
        plan = plan_from(before, target_type, secondary_type)
        tables.append(by_role(training_rows(results, plan), plan.features).withColumn("election_year", F.lit(year)))
    table = tables[0]
    for more in tables[1:]:
        table = table.unionByName(more, allowMissingColumns=True)
    return table.fillna(0.0)


def rows_to_forecast(results: DataFrame, plan: TrainingPlan) -> DataFrame:
    """Districts and parties of the target year as they stand before the next election, features named by role.

    The target year's own shares and turnouts take the place of the year before it.
    """
    last, *others = plan.features
    moved = (FeatureElection(last.name, plan.target_type, plan.target_year, last.rounds), *others)
    held = results.filter((F.col("election_type") == plan.target_type) & (F.col("election_year") == plan.target_year))
    return by_role(with_features(held.select("district_code", "party_label").distinct(), results, moved), moved)
