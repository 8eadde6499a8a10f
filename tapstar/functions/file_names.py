"""Extract metadata from ridership file names. Naming has changed over time, so rules use case-insensitive keywords."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Two period formats: a code such as "2017_S2" or "2024T3", and a quarter name such as "2eme-trimestre-2025".
_PERIOD_CODE_PATTERN = r"20\d{2}_?[st][1-4]"
_QUARTER_NAME_PATTERN = r"(1er|2eme|3eme|4eme)-trimestre(?:-(\d{4}))?"


def dataset_of(name: Column) -> Column:
    """Infer the dataset: counts (``NB``) or profiles (``PROFIL``), for ``FER`` or, by default, ``SURFACE``."""
    lower_name = F.lower(name)
    return F.concat(
        F.when(lower_name.contains("profil"), "PROFIL").otherwise("NB"),
        F.when(lower_name.contains("fer"), "_FER").otherwise("_SURFACE"),
    )


def names_no_network(name: Column) -> Column:
    """Return true if the file name mentions neither network, which makes the inferred dataset unreliable."""
    return ~F.lower(name).rlike("fer|surface")


def parse_period_label(name: Column, default_year: Column) -> Column:
    """Extract the period label, such as ``2017S2``; null if the file name has none.

    A quarter name without a year falls back to ``default_year``, which may be null.
    """
    lower_name = F.lower(name)
    period_code = F.upper(
        F.replace(F.regexp_substr(lower_name, F.lit(_PERIOD_CODE_PATTERN)), F.lit("_"))
    )
    quarter_name = F.regexp_substr(lower_name, F.lit(_QUARTER_NAME_PATTERN))
    year = F.coalesce(
        F.regexp_substr(quarter_name, F.lit(r"\d{4}")), default_year.cast("string")
    )
    return F.coalesce(
        period_code, F.concat(year, F.lit("T"), F.substring(quarter_name, 1, 1))
    )
