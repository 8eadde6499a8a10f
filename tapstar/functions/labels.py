"""Normalise labels and names whose case, padding and spelling vary between files."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maps variant spellings of a fare category to the documented spelling.
FARE_SYNONYMS = {"AUTRES TITRES": "AUTRE TITRE"}


def upper_label(text: Column | str) -> Column:
    """Trim and uppercase a label, preserving accents."""
    return F.upper(F.trim(text))


def fare_category(text: Column | str) -> Column:
    """Normalise a fare label to its documented spelling. Undocumented fares are kept, in upper case."""
    label = category = upper_label(text)
    for variant, canonical in FARE_SYNONYMS.items():
        category = F.when(label == variant, canonical).otherwise(category)
    return category
