"""Operators over documents, against plain versions on small tables that hold odd rows. All texts are made up."""

from __future__ import annotations

import hashlib
import os
import random
import re
import string

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ballotlake.llm import decontamination, language, near_duplicates, pieces, quality, secrets

SCHEMA = "doc_id long, text string, id long, component string"  # the last two clash with names used inside


def words(seed: int, count: int, pool: str = "abcdefgh") -> str:
    r = random.Random(seed)
    return " ".join("".join(r.choices(pool, k=5)) for _ in range(count))


@pytest.fixture(scope="module")
def documents(spark):
    base = words(1, 200)
    changed = [" ".join(["new"] * n + base.split()[n:]) for n in (10, 20, 30, 40)]
    texts = [base, base.upper(), *changed, words(2, 100), "", None, "one two", "One  two", " ", words(3, 30_000), words(2, 100)]
    return spark.createDataFrame([(i, t, 7, "x") for i, t in enumerate(texts, 1)] + [(None, base, 7, "x")], SCHEMA)


def shingles(text):
    w = (text or "").encode().lower().split()
    return {tuple(w[i : i + 5]) for i in range(len(w) - 4)} if len(w) > 4 else {tuple(w)} if w else set()


def components(sets):
    found = {i: i for i in sets}
    for _ in sets:
        for a, x in sets.items():
            for b, y in sets.items():
                if x and y and 100 * len(x & y) >= 75 * len(x | y):
                    found[a] = found[b] = min(found[a], found[b])
    return found


def test_near_duplicates_are_those_of_a_comparison_of_all_pairs(documents):
    rows = near_duplicates.near_duplicates(documents).collect()
    sets = {r.doc_id: shingles(r.text) for r in documents.collect() if r.doc_id}
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in rows if r.doc_id}
    assert got == {i: (len(sets[i]), c, i == c) for i, c in components(sets).items()}
    assert [(r.component_id, r.kept) for r in rows if r.doc_id is None] == [(1, False)]


def test_empty_tables_give_empty_results(spark, documents):
    empty = documents.limit(0)
    items = spark.createDataFrame([], "item_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert near_duplicates.near_duplicates(empty).count() == 0
    assert language.identify_languages(empty, language.learn_languages(empty.withColumn("lang", F.lit("a")))).count() == 0
    assert quality.score_quality(empty, labels).count() == 0
    assert secrets.find_secrets(empty).count() == 0
    assert decontamination.find_contamination(documents, items).count() == 0


def edits(item: str, text: str) -> int:
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        last, row[0] = row[0], i
        for j, b in enumerate(text, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (a != b))
    return min(row)


def test_bit_parallel_distance_equals_dynamic_programming():
    r = random.Random(4)
    for _ in range(300):
        item, text = ("".join(r.choices("ab ", k=r.randint(1, n))) for n in (90, 120))
        assert decontamination.best_match(item, text)[0] == edits(item, text)


def test_benchmark_items_are_found_up_to_the_error_rate(spark):
    item = words(8, 30)
    spoilt = {0: item, 14: "#" * 14 + item[14:], 15: "#" * 15 + item[15:]}
    rows = [(n, f"{words(9, 50)}\n{t.upper()} {words(10, 50)}") for n, t in spoilt.items()] + [(99, None), (98, "")]
    found = decontamination.find_contamination(
        spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame([(5, item), (6, None), (7, "")], "item_id long, text string")
    )
    assert {(r.doc_id, r.item_id, r.edits) for r in found.collect()} == {(0, 5, 0), (14, 5, 14)}


def test_secrets_follow_the_patterns_and_the_guess_cost(spark):
    long_hex = hashlib.md5(b"made up").hexdigest()
    texts = [f"é token = \"{long_hex}\" AKIA{'Q7' * 9}", "password=changeme password: abc", "pwd=xK9#vLq2!pZ%w", None, "", "secret=token:abcdef"]
    rows = sorted(secrets.find_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect())
    assert [r.spans for r in rows] == [
        f"assign:2:{11 + 32},hard:11:43,hex:11:43,access:45:67".replace("hard:11:43,hex:11:43", "hex:11:43,hard:11:43"), "assign:0:17", "hard:4:17", "", "", ""]
    assert rows[3].base_sha256 == hashlib.sha256(b"").hexdigest()
    assert secrets.guess_bits("qwertyuiop") < secrets.guess_bits("qwxrtbuzop") and secrets.guess_bits("q" * 5000) < 2000
    assert secrets.redacted(texts[0]) == "é [SECRET]\" [SECRET]" and secrets.redacted("plain") == "plain"


def test_short_random_passwords_are_hard_and_words_are_not():
    r = random.Random(6)
    letters = string.ascii_letters + string.digits
    for alphabet in (letters, letters + "!#$%&*+-?@^_~"):
        made_up = ["".join(r.choices(alphabet, k=8)) for _ in range(500)]
        assert sum(secrets.guess_bits(v) >= secrets.HARD_BITS for v in made_up) > 450
    assert secrets.redacted("pwd=k7Tq9ZrB password=xK9#vLq2") == "pwd=[SECRET] password=[SECRET]"  # made up
    plain = "required Required. disabled read-only sign-in Section12 userPass Password123! abc123abc123 20240131"
    assert [v for v in plain.split() if secrets.guess_bits(v) >= secrets.HARD_BITS] == []


def test_languages_and_quality_of_documents_that_nothing_was_fitted_on(spark):
    vocabulary = {"aa": words(1, 40, "abcde").split(), "bb": words(2, 40, "vwxyz").split()}
    rows = [(i, " ".join(random.Random(i).choices(vocabulary[lang], k=60)), lang) for i in range(200) for lang in [("aa", "bb")[i % 2]]]
    rows += [(1000, None, "aa"), (1001, "12 %", "bb"), (1002, words(1, 80, "abcde") + " " + words(2, 40, "vwxyz"), None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = {r.doc_id: r for r in language.identify_languages(documents, language.learn_languages(documents.filter(~language.held_out()))).collect()}
    assert all(found[i].lang_pred == lang for i, _, lang in rows[:200]) and found[0].score > 0.99
    assert [(found[i].lang_pred, found[i].score) for i in (1000, 1001)] == [("und", 0.0)] * 2
    assert found[1002].languages == "aa,bb"
    labels = documents.select("doc_id", (F.col("lang") == "aa").cast("int").alias("quality"))
    scores = quality.score_quality(documents, labels).filter("held_out and doc_id < 200").collect()
    assert len(scores) > 40 and all(r.predicted == (r.doc_id % 2 == 0) for r in scores)


def best_score(text: str, scores: dict[str, float], unknown: float) -> float:
    best = [0.0]
    for end in range(1, len(text) + 1):
        options = [(text[start:end], best[start]) for start in range(max(0, end - 50), end)]
        best.append(max(b + (scores[p] if p in scores else unknown) for p, b in options if p in scores or len(p) == 1))
    return best[-1]


def test_pieces_have_the_best_score_and_decode_to_the_text():
    from sentencepiece import SentencePieceProcessor

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    source, model = SentencePieceProcessor(model_file=path), pieces.load_model(path)
    usual = [i for i in range(source.vocab_size()) if not (source.is_byte(i) or source.is_control(i) or source.is_unknown(i))]
    scores = {source.id_to_piece(i): source.get_score(i) for i in usual}
    unknown = model.scores.min() - pieces.UNKNOWN_PENALTY
    texts = ["", None, "a", "  two  gaps ", "Été 日本 🎉🎉 ok", "x" * 3000, "\n\tend", words(5, 300, "etaoinshr")]
    for first, ids in pieces.encode(model, pa.array(texts)):
        assert pieces.decode(model, ids) == [t or "" for t in texts[first : first + len(ids)]]
        for text, own in zip(texts[first:], ids.to_pylist(), strict=False):
            spare = b"".join(model.texts[i] for i in own if source.is_byte(i)).decode()
            got = sum(model.scores[i] for i in own if not source.is_byte(i)) + unknown * len(spare)
            assert got == pytest.approx(best_score("▁" + text.replace(" ", "▁"), scores, unknown) if text else 0)


def test_fixed_patterns_equal_plain_searches_with_failing_matches_dropped():
    r = random.Random(6)
    for _ in range(200):
        text = "".join(r.choices(["AKIA", "Q7", "ab0", "f" * 9, "=", ": ", "token", "Secret", '"', " "], k=60))
        plain = [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
        plain += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
        assert [s for s in secrets.secret_spans(text) if s[1] in (1, 2)] == sorted(plain)
