"""Column expressions for candidate names, district labels and text cleanup.

All of them are built from Spark's own SQL functions, so they stay inside
whole-stage code generation and never call back into Python.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode-aware white space, as ``str.strip`` and ``str.split`` understand it.
_EDGE_SPACE = r"(?U)^\s+|\s+$"
_SPACE_RUN = r"(?U)\s+"
# Courtesy titles that prefix municipal candidate headers; only one, only at the very start.
_TITLE_PREFIX = r"^(?:M\. |Mme )"


def strip_spaces(c: Column) -> Column:
    """Remove white space at both ends (``trim`` alone keeps tabs and other spaces)."""
    return F.regexp_replace(c, _EDGE_SPACE, "")


def clean_candidate_name(header: Column) -> Column:
    """Header text to a full name: drop one leading ``M. `` or ``Mme `` (case-sensitive,
    tested before trimming), then strip white space."""
    return strip_spaces(F.regexp_replace(header, _TITLE_PREFIX, ""))


def name_tokens(full_name: Column) -> Column:
    """The words of a name, split on runs of white space, empty pieces removed."""
    return F.filter(F.split(full_name, _SPACE_RUN), lambda t: t != F.lit(""))


def is_upper_token(t: Column) -> Column:
    """A word with at least one cased letter and no lower-case letter."""
    return (F.upper(t) == t) & (F.lower(t) != t)


def has_cased_letter(c: Column) -> Column:
    """True when the text holds at least one letter that has a case."""
    return F.upper(c) != F.lower(c)


def split_last_name(full_name: Column) -> Column:
    """Family name: the upper-case words of a full name, in order, joined by one space."""
    return F.array_join(F.filter(name_tokens(full_name), is_upper_token), " ")


def split_first_name(full_name: Column) -> Column:
    """Given name: the other words of a full name, in order, joined by one space."""
    return F.array_join(F.filter(name_tokens(full_name), lambda t: ~is_upper_token(t)), " ")


def parse_district_code(label: Column) -> Column:
    """District number from a label such as ``10eme circonscription``: all leading
    ASCII digits as an int, null when the label starts with no digit."""
    digits = F.regexp_extract(label, r"^([0-9]+)", 1)
    return F.when(digits != "", digits.try_cast("int"))


def contains_ignoring_case(c: Column, pattern: str) -> Column:
    """Substring test with case folded on both sides; accents still matter."""
    return F.lower(c).contains(F.lower(F.lit(pattern)))


def _accent_table() -> tuple[str, str]:
    """Pairs (accented letter, base letter) for every precomposed character of the
    Latin, Greek and Cyrillic blocks whose canonical decomposition is one base
    letter followed by combining marks."""
    accented, base = [], []
    for code in range(0x00C0, 0x2000):
        ch = chr(code)
        parts = unicodedata.normalize("NFD", ch)
        if len(parts) > 1 and all(unicodedata.combining(p) for p in parts[1:]) and not unicodedata.combining(parts[0]):
            accented.append(ch)
            base.append(parts[0])
    return "".join(accented), "".join(base)


_ACCENTED, _BASE = _accent_table()


def fold_name(c: Column) -> Column:
    """Matching key that ignores case, accents and trailing spaces.

    Lower-cases, replaces each precomposed accented letter by its base letter,
    drops any remaining combining marks, then removes trailing spaces.
    """
    unaccented = F.translate(F.lower(c), _ACCENTED, _BASE)
    return F.rtrim(F.regexp_replace(unaccented, r"\p{M}+", ""))
