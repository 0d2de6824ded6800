"""Name cleaning, splitting, folding and district-label parsing on invented rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ballotlake.functions.names import (
    clean_candidate_name,
    contains_ignoring_case,
    fold_name,
    parse_district_code,
    split_first_name,
    split_last_name,
)


def clean_and_split(spark, header):
    df = spark.createDataFrame([(header,)], "h string").select(clean_candidate_name(F.col("h")).alias("full"))
    row = df.select("full", split_last_name(F.col("full")).alias("last"), split_first_name(F.col("full")).alias("first")).first()
    return row["full"], row["last"], row["first"]


@pytest.mark.parametrize(
    "header, full, last, first",
    [
        ("Mme DE LA TOUR Anne Lise ", "DE LA TOUR Anne Lise", "DE LA TOUR", "Anne Lise"),
        ("M. D'ÉTANG Éric", "D'ÉTANG Éric", "D'ÉTANG", "Éric"),
        (" M. ROC Jo", "M. ROC Jo", "M. ROC", "Jo"),
        ("McKAY Jo", "McKAY Jo", "", "McKAY Jo"),
        ("ROC 2", "ROC 2", "ROC", "2"),
        ("", "", "", ""),
        ("Mme ", "", "", ""),
        ("\tLE  BRUN\tMarie-Jo ", "LE  BRUN\tMarie-Jo", "LE BRUN", "Marie-Jo"),
        ("M. M. DUPONT Jean", "M. DUPONT Jean", "M. DUPONT", "Jean"),
        ("Unnamed: 27", "Unnamed: 27", "", "Unnamed: 27"),
    ],
)
def test_clean_and_split(spark, header, full, last, first):
    assert clean_and_split(spark, header) == (full, last, first)


def test_prefix_is_case_sensitive(spark):
    assert clean_and_split(spark, "MME ROC Jo")[1] == "MME ROC"


@pytest.mark.parametrize(
    "label, code",
    [("1ere circonscription", 1), ("2eme circonscription", 2), ("10eme circonscription", 10),
     ("18eme circonscription", 18), ("Circonscription unique", None), (None, None), ("123456789012 x", None)],
)
def test_parse_district_code(spark, label, code):
    df = spark.createDataFrame([(label,)], "l string")
    assert df.select(parse_district_code(F.col("l"))).first()[0] == code


def test_fold_name_ignores_case_accents_and_trailing_spaces(spark):
    # Made-up names for the test.
    rows = [("LÉGER ",), ("leger",), ("Léger",), ("Léger",), ("LEGER X",), (" leger",)]
    folded = [r[0] for r in spark.createDataFrame(rows, "n string").select(fold_name(F.col("n"))).collect()]
    assert folded[:4] == ["leger"] * 4
    assert folded[4] == "leger x"
    assert folded[5] == " leger"


def test_contains_ignoring_case(spark):
    df = spark.createDataFrame([("Cité-Capitale",), ("CITÉ-CAPITALE ",), ("Capitole",), (None,)], "l string")
    kept = [r[0] for r in df.filter(contains_ignoring_case(F.col("l"), "CAPITALE")).collect()]
    assert kept == ["Cité-Capitale", "CITÉ-CAPITALE "]
