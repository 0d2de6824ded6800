"""Explicit schemas of the raw inputs, the canonical long table and the warehouse."""

from __future__ import annotations

from pyspark.sql import types as T

# Number of candidate slots a presidential station row can carry.
MAX_SLOTS = 12

# Columns that identify one polling station in one round.
STATION_KEY = ["election_year", "election_round", "code_departement", "code_commune", "code_bvote"]
#: What names a polling station over all years and rounds.
STATION = ["code_departement", "code_commune", "code_bvote"]

# Per-slot columns of the presidential rows; slot 1 has no suffix.
SLOT_FIELDS = [
    ("no_panneau", T.IntegerType()),
    ("sexe", T.StringType()),
    ("nom", T.StringType()),
    ("prenom", T.StringType()),
    ("voix", T.LongType()),
    ("pct_voix_ins", T.StringType()),
]


def slot_column(name: str, slot: int) -> str:
    """Column name of a slot field: ``nom`` for slot 1, ``nom2`` for slot 2."""
    return name if slot == 1 else f"{name}{slot}"


def _presidential_schema() -> T.StructType:
    fields = [
        T.StructField("source_file", T.StringType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("election_year", T.IntegerType()),
        T.StructField("election_round", T.IntegerType()),
        T.StructField("code_departement", T.StringType()),
        T.StructField("libelle_departement", T.StringType()),
        T.StructField("code_circonscription", T.IntegerType()),
        T.StructField("libelle_circonscription", T.StringType()),
        T.StructField("code_commune", T.StringType()),
        T.StructField("libelle_commune", T.StringType()),
        T.StructField("code_bvote", T.StringType()),
        T.StructField("inscrits", T.LongType()),
        T.StructField("abstentions", T.LongType()),
        T.StructField("votants", T.LongType()),
        T.StructField("blancs", T.LongType()),
        T.StructField("nuls", T.LongType()),
        T.StructField("exprimes", T.LongType()),
    ]
    for slot in range(1, MAX_SLOTS + 1):
        for name, dtype in SLOT_FIELDS:
            fields.append(T.StructField(slot_column(name, slot), dtype))
    return T.StructType(fields)


PRES_STATIONS = _presidential_schema()

MUNI_STATIONS = T.StructType(
    [
        T.StructField("workbook", T.StringType()),
        T.StructField("sheet_row", T.IntegerType()),
        T.StructField("id_bvote", T.StringType()),
        T.StructField("scrutin", T.StringType()),
        T.StructField("date", T.StringType()),
        T.StructField("num_quartier", T.IntegerType()),
        T.StructField("num_arrond", T.IntegerType()),
        T.StructField("num_bureau", T.IntegerType()),
        T.StructField("annee", T.IntegerType()),
        T.StructField("tour", T.IntegerType()),
        T.StructField("num_circ", T.IntegerType()),
        T.StructField("nb_inscr", T.LongType()),
        T.StructField("nb_votant", T.LongType()),
        T.StructField("nb_exprim", T.LongType()),
        T.StructField("nb_bl_nul", T.LongType()),
        T.StructField("nb_blanc", T.LongType()),
        T.StructField("nb_nul", T.LongType()),
        T.StructField("nb_procu", T.LongType()),
        T.StructField("nb_emarg", T.LongType()),
        T.StructField(
            "candidates",
            T.ArrayType(
                T.StructType([T.StructField("header", T.StringType()), T.StructField("votes", T.LongType())])
            ),
        ),
    ]
)

PARTY_LOOKUP = T.StructType([T.StructField("full_name", T.StringType()), T.StructField("party_label", T.StringType())])
SURNAME_PARTIES = T.StructType([T.StructField("last_name", T.StringType()), T.StructField("party_label", T.StringType())])
NAME_ALIASES = T.StructType([T.StructField("variant", T.StringType()), T.StructField("canonical", T.StringType())])
ROSTER_LINES = T.StructType([T.StructField("line_no", T.LongType()), T.StructField("line", T.StringType())])
PRIOR_CANDIDATES = T.StructType(
    [
        T.StructField("candidate_id", T.LongType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("party_label", T.StringType()),
        T.StructField("first_year", T.IntegerType()),
    ]
)

RAW_TABLES = {
    "pres_stations": PRES_STATIONS,
    "muni_stations": MUNI_STATIONS,
    "party_lookup": PARTY_LOOKUP,
    "surname_parties": SURNAME_PARTIES,
    "name_aliases": NAME_ALIASES,
    "roster_lines": ROSTER_LINES,
    "prior_candidates": PRIOR_CANDIDATES,
}

# Contest columns: one election round in one district.
CONTEST_KEY = ["election_type", "election_year", "election_round", "district_code"]
CONTEST_COUNTS = ["registered", "voters", "valid", "blank_null"]

# The canonical long results: one row per contest and candidate.
LONG_RESULTS = T.StructType(
    [
        T.StructField("election_type", T.StringType()),
        T.StructField("election_year", T.IntegerType()),
        T.StructField("election_round", T.IntegerType()),
        T.StructField("district_code", T.IntegerType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("party_label", T.StringType()),
        T.StructField("registered", T.LongType()),
        T.StructField("voters", T.LongType()),
        T.StructField("valid", T.LongType()),
        T.StructField("blank_null", T.LongType()),
        T.StructField("votes", T.LongType()),
    ]
)
LONG_COLUMNS = [f.name for f in LONG_RESULTS.fields]

PRESIDENTIAL = "Presidentielle"
MUNICIPAL = "Municipales"

# Party labels seeded into the warehouse before any load.
SEEDED_PARTIES = ["EXG", "RG", "COM", "G", "CG", "C", "EXD", "RD", "SOU", "D", "CD"]
# District codes seeded into the warehouse before any load (the capital's 18 districts).
SEEDED_DISTRICTS = list(range(1, 19))

# Warehouse tables: four dimensions, the contest table and the vote table.
WAREHOUSE = {
    "elections": T.StructType(
        [
            T.StructField("election_id", T.LongType(), False),
            T.StructField("election_type", T.StringType(), False),
            T.StructField("election_year", T.IntegerType(), False),
            T.StructField("election_round", T.IntegerType(), False),
        ]
    ),
    "parties": T.StructType(
        [T.StructField("party_id", T.LongType(), False), T.StructField("party_label", T.StringType(), False)]
    ),
    "districts": T.StructType(
        [T.StructField("district_id", T.LongType(), False), T.StructField("district_code", T.IntegerType(), False)]
    ),
    "candidates": T.StructType(
        [
            T.StructField("candidate_id", T.LongType(), False),
            T.StructField("party_id", T.LongType(), False),
            T.StructField("last_name", T.StringType(), False),
            T.StructField("first_name", T.StringType(), False),
            T.StructField("first_year", T.IntegerType(), True),
            T.StructField("first_round", T.IntegerType(), True),
        ]
    ),
    "contests": T.StructType(
        [
            T.StructField("contest_id", T.LongType(), False),
            T.StructField("election_id", T.LongType(), False),
            T.StructField("district_id", T.LongType(), False),
            T.StructField("registered", T.LongType(), False),
            T.StructField("abstentions", T.LongType(), False),
            T.StructField("voters", T.LongType(), False),
            T.StructField("valid", T.LongType(), False),
            T.StructField("blank_null", T.LongType(), False),
        ]
    ),
    "votes": T.StructType(
        [
            T.StructField("candidate_id", T.LongType(), False),
            T.StructField("contest_id", T.LongType(), False),
            T.StructField("votes", T.LongType(), False),
        ]
    ),
}

# Longest text a warehouse name column accepts.
MAX_NAME_LENGTH = 100
