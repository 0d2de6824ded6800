"""Secrets in documents: fixed patterns, and values in credential contexts that would take many guesses.

The guesses for a value come from the cheapest way to cut it into common words, dates, repeats, keyboard walks and
characters tried one by one. A value as hard to guess as a random one is a secret; `password=changeme` is not.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotlake.llm.tables import corpus_table
from ballotlake.session import ship_package

ASSIGN = re.compile(r"""(?:(?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
CONTEXT = re.compile(
    r"""(?i:pass(?:word|wd|phrase|code)?|pwd|secret|token|credentials?|auth|(?:api|access|private|secret)[_-]?key)["']?\x20*[:=]\x20*["']?([^\s"'<>,;]+)""",
    re.ASCII,
)
KINDS = ("assign", "access", "hex", "hard")
ASSIGNED_CHARS = 6
#: Guesses, as a power of two, from which a value counts as hard to guess.
HARD_BITS = 45.0

#: Words that people put into passwords and placeholders, most common first.
WORDS = (
    "password pass admin user test example changeme secret token welcome letmein qwerty dragon monkey master login hello "
    "love football baseball shadow sunshine princess summer winter spring autumn iloveyou trustno superman batman michael "
    "jordan harley hunter ranger buster soccer hockey killer george andrew charlie thomas robert daniel jessica jennifer "
    "ashley freedom whatever computer internet server root default public private access system database service account "
    "demo sample dummy null none true false value string your here name company office orange cookie pepper ginger "
    "flower purple yellow silver golden tiger eagle falcon phoenix diamond"
).split()
RANKS = {word: math.log2(rank + 1) for rank, word in enumerate(WORDS, 1)}
LONGEST = max(map(len, WORDS))
PLAIN = str.maketrans("@430!1$57", "aaeoiisst")
DATES = [
    (re.compile(r"(?=((?:19|20)\d\d))"), math.log2(130)),
    (re.compile(r"(?=((?:19|20)\d\d[-/.]?(?:0[1-9]|1[0-2])[-/.]?(?:0[1-9]|[12]\d|3[01])))"), math.log2(130 * 365)),
    (re.compile(r"(?=((?:0?[1-9]|[12]\d|3[01])[-/.]?(?:0?[1-9]|1[0-2])[-/.]?(?:19|20)\d\d))"), math.log2(130 * 365)),
]
ROWS = ("`1234567890-=", "qwertyuiop[]", "asdfghjkl;'", "zxcvbnm,./")
NEAR = {a + b for row in ROWS for x, y in zip(row, row[1:], strict=False) for a, b in ((x, y), (y, x))} | {
    a + b for up, down in zip(ROWS, ROWS[1:], strict=False) for i, x in enumerate(up) for y in down[max(0, i - 1) : i + 1] for a, b in ((x, y), (y, x))
}
#: Bits for starting another span, for one more step of a walk, and for one more repeated character.
SPAN_BITS, STEP_BITS, REPEAT_BITS, PERIODS = 1.0, 1.5, 0.3, (1, 2, 3, 4, 5, 6)
#: Values built like names and prose, by the kinds of their characters: words of three letters or more, each with digits and
#: signs behind it, or lower-case words of any length between signs; or no letters at all.
WORDLIKE = re.compile(r"s*+(?:(?:[Ul]ll++|UUU++)d*+s*+)++|s*+U?l++(?:s++l++)*+s*+|[ds]++")
#: Letters of a word that can be spoken are guessed from those before them. One with a long run of consonants is as good as random.
SPOKEN_BITS, SIGN_BITS, UNSPOKEN = 1.3, 2.0, re.compile(r"(?i)[bcdfgjklmnpqrstvwxz]{5}|q(?!u)")
#: Calls and accesses in program code, and addresses, in which only the parts between signs can be secrets.
CODE = re.compile(r"[A-Za-z_]\w*(?:(?:\.|->|::)[A-Za-z_]\w*)*[(\[].*|[A-Za-z_]\w*(?:(?:\.|->|::)[A-Za-z_]+)+", re.ASCII)
ADDRESS = re.compile(r"[A-Za-z][A-Za-z0-9+.-]*://")
WORDS_ONLY = re.compile(r"[^\W\d_]+(?:[-_./]+[^\W\d_]+)*[-_./=]*")
KIND_BITS = {"d": math.log2(10), "l": math.log2(26), "U": math.log2(26), "s": math.log2(32)}


def _kind(letter: str) -> str:
    return "d" if letter.isdigit() else "U" if letter.isupper() else "l" if letter.isalpha() else "s"


def _letter_bits(value: str) -> list[float]:
    """Bits for trying each character: of its own kind in a word-like value, else of the whole alphabet that the value uses."""
    kinds = "".join(map(_kind, value))
    if WORDLIKE.fullmatch(kinds):
        spoken = {} if UNSPOKEN.search(value) else {"l": SPOKEN_BITS, "U": SPOKEN_BITS, "s": SIGN_BITS}
        return [(KIND_BITS | spoken)[kind] for kind in kinds]
    alphabet = 94 if "s" in kinds else 62 if "d" in kinds else 52 if "U" in kinds else 26
    return [math.log2(alphabet)] * len(value)


def guess_bits(value: str) -> float:
    """Guesses that the value takes, as a power of two: the minimum over all its segmentations, in linear time.

    The first step of a walk and the first repeated character cost as much as any character, since chance makes them too.
    """
    lower, size = value.lower(), len(value)
    plain = lower.translate(PLAIN)
    dates: dict[int, list[tuple[int, float]]] = {}
    for pattern, bits in DATES:
        for m in pattern.finditer(value):
            dates.setdefault(m.end(1), []).append((m.start(1), bits))
    letters = _letter_bits(value)
    best, tried, walk, repeats = [0.0], math.inf, math.inf, dict.fromkeys(PERIODS, math.inf)
    for end in range(1, size + 1):
        before, letter = best[-1] + SPAN_BITS, value[end - 1]
        tried = min(tried, before) + letters[end - 1]
        stepped = end > 1 and value[end - 2].isupper() == letter.isupper() and (lower[end - 2 : end] in NEAR or abs(ord(lower[end - 1]) - ord(lower[end - 2])) == 1)
        walk = min(walk + STEP_BITS, before + letters[end - 1]) if stepped else math.inf
        for period in PERIODS:
            again = end > period and value[end - 1 - period] == letter
            repeats[period] = min(repeats[period] + REPEAT_BITS, before + letters[end - 1]) if again else math.inf
        costs = [tried, walk, *repeats.values()]
        costs += [best[start] + SPAN_BITS + bits for start, bits in dates.get(end, ())]
        for start in range(max(0, end - LONGEST), end - 3):
            for text, changes in ((lower, 0), (plain, 2)):
                if (bits := RANKS.get(text[start:end])) is not None:
                    costs.append(best[start] + SPAN_BITS + bits + changes + (value[start:end] != lower[start:end]))
        best.append(min(costs))
    return best[-1]


@lru_cache(maxsize=50_000)
def _short_is_hard(value: str) -> bool:
    return guess_bits(value) >= HARD_BITS


def is_hard(value: str) -> bool:
    """Whether a value takes as many guesses as a random one; of addresses and program code, whether a part of it does."""
    if ADDRESS.match(value) or CODE.fullmatch(value):
        return any(len(part) >= ASSIGNED_CHARS and not part.isalpha() and is_hard(part) for part in re.split(r"[\W_]+", value))
    return _short_is_hard(value) if len(value) <= 100 else guess_bits(value) >= HARD_BITS


def secret_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, place of the kind in KINDS, end) of all secrets in a text, sorted; they may overlap."""
    found = []
    if "=" in text or ":" in text:
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[1]) >= ASSIGNED_CHARS]
        found += [(m.start(1), 3, m.end(1)) for m in CONTEXT.finditer(text) if len(m[1]) >= ASSIGNED_CHARS and is_hard(m[1])]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(found)


def _only_words(value: str) -> bool:
    return bool(WORDS_ONLY.fullmatch(value) or ADDRESS.match(value) or CODE.fullmatch(value)) and not is_hard(value)


def redacted(text: str, mark: str = "[SECRET]") -> str:
    """The text with every secret, or run of overlapping ones, replaced by a mark.

    An assigned value that consists of words alone, as in "the secret: understanding people", stays unless it is hard to guess.
    """
    parts, at = [], 0
    for start, kind, end in secret_spans(text):
        if kind == 0 and _only_words(ASSIGN.match(text, start)[1]):
            continue
        if start >= at:
            parts += [text[at:start], mark]
        at = max(at, end)
    return "".join(parts) + text[at:] if at else text


def _found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text in batch.column(1):
            spans = secret_spans(text.as_py() or "")
            named = [(kind, f"{KINDS[kind]}:{start}:{end}") for start, kind, end in spans]
            base = ",".join(name for kind, name in named if kind < 3)
            rows.append([*(sum(kind == k for kind, _ in named) for k in range(4)), hashlib.sha256(base.encode()).hexdigest(), ",".join(n for _, n in named)])
        kinds = [pa.int64()] * 4 + [pa.string()] * 2
        columns = [pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)]
        yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["doc_id", *(f"n_{k}" for k in KINDS), "base_sha256", "spans"])


def find_secrets(documents: DataFrame) -> DataFrame:
    """(doc_id, n_assign, n_access, n_hex, n_hard, base_sha256, spans) for each row of documents (doc_id, text).

    `spans` lists kind:start:end, in code points, comma-joined; `base_sha256` is the digest of those found by fixed
    patterns. A null or empty text has none.
    """
    ship_package(documents.sparkSession)
    schema = "doc_id long, n_assign long, n_access long, n_hex long, n_hard long, base_sha256 string, spans string"
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(_found, schema)


def redact_secrets(documents: DataFrame) -> DataFrame:
    """The same rows and columns with secrets in `text` replaced; a null text stays null."""
    ship_package(documents.sparkSession)

    @F.pandas_udf("string")
    def clean(texts: pd.Series) -> pd.Series:
        return texts.map(redacted, na_action="ignore")

    return documents.withColumn("text", clean("text"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in all documents."""
    return find_secrets(corpus_table(spark, folder, "documents"))
