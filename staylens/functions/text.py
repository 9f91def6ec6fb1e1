"""Tokenize amenity lists and review comments."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    coalesce,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    split,
    trim,
    upper,
)

_WORD = r"[\p{L}\p{M}]++(?:'[\p{L}\p{M}]++)?"
_NEGATION = r"(?:not|no|never|hardly|\p{L}++'t) "
_SENTENCE_END = r"[.!?\n。！？]+"


def amenity_list(text: Column) -> Column:
    """Parse a string like ``{Wifi,"Wood Stove"}`` into an array of distinct lowercase amenities."""
    stripped = trim(regexp_replace(coalesce(text, lit("")), '[{}"]', ""))
    return array_remove(array_distinct(split(lower(stripped), " *, *")), "")


def sentences(text: Column) -> Column:
    """Split text on sentence-ending punctuation and line breaks."""
    return split(text, _SENTENCE_END)


def words(text: Column) -> Column:
    """Extract case-folded words from text in any Unicode script."""
    return regexp_extract_all(_fold_case(text), lit(_WORD), 0)


def opinion_terms(text: Column) -> Column:
    """Tokenize like :func:`words`, but keep a negation and the next word as one term, as in ``not clean``."""
    return regexp_extract_all(_fold_case(text), lit(f"(?:{_NEGATION})?{_WORD}"), 0)


def _fold_case(text: Column) -> Column:
    """Case-fold text. Uppercasing first also normalizes variants such as ``ß`` and ``SS``."""
    return lower(upper(text))
