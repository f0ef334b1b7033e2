"""Text normalisation for the fuzzy-matching operators. Lookups never use it."""

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Spark has no built-in function for Unicode composition, so use its bundled ICU library.
_NORMALIZER = "com.ibm.icu.text.Normalizer"


def normalize_lower(text: Column) -> Column:
    """Apply NFC normalisation and locale-independent lower-casing."""
    composed = F.reflect(F.lit(_NORMALIZER), F.lit("compose"), text, F.lit(False))
    lowered = F.collate(F.lower(F.collate(composed, "UNICODE")), "UTF8_BINARY")
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, F.lower(text)).when(~is_ascii, lowered.cast("string"))


def normalize_text(text: Column) -> Column:
    """Normalise case, whitespace and Unicode composition."""
    return F.trim(F.regexp_replace(normalize_lower(text), r"\p{IsWhite_Space}+", " "))


def normalize_wording(text: Column) -> Column:
    """Return the distinct words of three or more letters, lower-cased, sorted and space-separated.

    Numbers, drawing references, punctuation and word order are discarded, so many raw names map to
    the same value.
    """
    words = F.regexp_extract_all(normalize_lower(text), F.lit(r"\p{L}{3,}"), 0)
    return F.array_join(F.sort_array(F.array_distinct(words)), " ")


def distinct_tokens(text: Column) -> Column:
    """Return the distinct alphabetic and numeric tokens, lower-cased and sorted."""
    tokens = F.regexp_extract_all(normalize_lower(text), F.lit(r"\p{L}+|\p{N}+"), 0)
    return F.sort_array(F.array_distinct(tokens))


def letter_trigrams(text: Column | str) -> Column:
    """Return the distinct character trigrams that contain only letters."""
    return F.array_distinct(F.regexp_extract_all(text, F.lit(r"(?=(\p{L}{3}))"), 1))
