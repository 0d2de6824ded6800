"""Column profiles per scope against counts taken in Python, on invented rows with nulls."""

from __future__ import annotations

from pyspark.sql import functions as F

from ballotlake.operators.profile import profile_table


def test_profile_counts_rows_and_non_nulls_per_scope(spark):
    rows = [(1, 10, "A"), (1, None, "B"), (2, 5, None), (2, None, None), (None, 3, "C"), (1, 10, "A")]
    df = spark.createDataFrame(rows, "election_round int, votes bigint, party_label string")
    scopes = {"all": None, "round_1": F.col("election_round") == 1, "round_2": F.col("election_round") == 2}
    got = {(r["scope"], r["column_name"]): (r["data_type"], r["rows"], r["non_null"]) for r in profile_table(df, scopes).collect()}
    keep = {"all": lambda r: True, "round_1": lambda r: r[0] == 1, "round_2": lambda r: r[0] == 2}
    types = {"election_round": "int", "votes": "bigint", "party_label": "string"}
    want = {}
    for scope, cond in keep.items():
        part = [r for r in rows if cond(r)]
        for i, col in enumerate(types):
            want[(scope, col)] = (types[col], len(part), sum(r[i] is not None for r in part))
    assert got == want
