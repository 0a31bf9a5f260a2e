"""Normalization of manually entered article codes."""

from pyspark.sql import Column
from pyspark.sql.functions import lower, translate

from marginbook.functions.numbers import SPACES

# Cyrillic letters and their Latin homoglyphs, matched by position.
CYRILLIC_HOMOGLYPHS = "авекмнорстх"
LATIN_HOMOGLYPHS = "abekmhopctx"


def normalize_code(code: Column | str) -> Column:
    """Remove spaces, convert to lowercase and replace Cyrillic homoglyphs with Latin letters."""
    cleaned = lower(translate(code, SPACES, ""))
    return translate(cleaned, CYRILLIC_HOMOGLYPHS, LATIN_HOMOGLYPHS)
