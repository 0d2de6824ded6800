"""All stages of the corpus pipeline on documents with missing, repeated and clashing ids. All texts are made up."""

from __future__ import annotations

import random

import pytest

pipeline = pytest.importorskip("corpus_pipeline")

VOCABULARY = {"aa": [f"{a}{b}ab" for a in "abcde" for b in "abcde"], "bb": [f"{a}{b}xy" for a in "vwxyz" for b in "vwxyz"]}
ITEM = "which of these made up questions is asked in no other place than in this one test"


def text(seed: int, lang: str, count: int = 40) -> str:
    return " ".join(random.Random(seed).choices(VOCABULARY[lang], k=count))


@pytest.fixture()
def folder(spark, scratch) -> str:
    rows = [(i, text(i, lang), lang) for i in range(60) for lang in [("aa", "bb")[i % 2]]]
    rows += [(None, text(100, "aa"), "aa"), (None, text(101, "bb"), None), (None, f"{text(102, 'aa')} {ITEM}", "aa")]
    rows += [(7, text(103, "aa"), "bb"), (7, text(103, "aa"), "bb"), (7, text(104, "bb"), "bb"), (200, None, "aa"), (201, "12 %", "aa"), (202, "", None)]
    rows += [(300, f"{text(105, 'aa')} password=xK9vLq27 {text(106, 'aa')}", "aa")]
    documents = [(i, t, lang, "s", len(t or ""), "kept", 1.5) for i, t, lang in rows]
    spark.createDataFrame(documents, "doc_id long, text string, lang string, source string, n_chars long, found string, row double").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, ITEM), (None, None)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    return scratch


def test_stages_lose_and_repeat_no_rows(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, tables = docs.columns, []
    for name, stage in pipeline.STAGES:
        docs = pipeline.stored(stage(spark, docs, folder), name.replace(" ", "-"))
        tables.append(docs)
    known, unique, clean, hidden, encoded = tables
    assert all(t.columns == columns for t in tables[:-1])
    assert known.count() == 67 and known.filter("text = '' OR text IS NULL OR doc_id = 201").isEmpty()
    assert {r.lang for r in known.filter(known.text == text(103, "aa")).collect()} == {"aa"}
    assert unique.count() == 66 and unique.filter("doc_id IS NULL").count() == 3 and unique.filter("doc_id = 7").count() == 3
    assert clean.count() == 65 and clean.filter("doc_id IS NULL").count() == 2
    assert hidden.count() == 65 and "password=" not in hidden.filter("doc_id = 300").first().text
    assert encoded.count() == 65 and encoded.filter("restored").count() == 65


def test_an_empty_table_passes_all_stages(spark, folder, scratch):
    empty = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    empty.write.parquet(f"{scratch}/none/documents.parquet")
    spark.read.parquet(f"{folder}/benchmark.parquet").write.parquet(f"{scratch}/none/benchmark.parquet")
    assert pipeline.run(spark, f"{scratch}/none").count() == 0
