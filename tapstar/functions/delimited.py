"""Parse delimited text where the delimiter varies between files."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SEMICOLON = "SEMICOLON"
TAB = "TAB"

# A quoted field, with embedded quotes escaped by doubling. Possessive quantifiers avoid backtracking on long fields.
_QUOTED_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"'


def delimiter_of(first_line: Column) -> Column:
    """Detect the delimiter: ``SEMICOLON`` if the line has more semicolons than tabs, else ``TAB``; null for null."""
    count_diff = F.regexp_count(first_line, F.lit(";")) - F.regexp_count(
        first_line, F.lit("\t")
    )
    return F.when(count_diff > 0, SEMICOLON).when(first_line.isNotNull(), TAB)


def split_fields(line: Column, delimiter: Column) -> Column:
    """Split a line into fields. Double-quoted fields may contain the delimiter and are unquoted."""
    separator = F.when(delimiter == SEMICOLON, ";").otherwise("\t")
    field_pattern = F.concat(
        F.lit(f"({_QUOTED_FIELD_PATTERN}|[^"), separator, F.lit("]*+)"), separator
    )
    raw_fields = F.regexp_extract_all(F.concat(line, separator), field_pattern)
    return F.when(line.contains('"'), F.transform(raw_fields, _unquote)).otherwise(
        F.split(line, separator)
    )


def split_nullable_fields(line: Column, delimiter: Column) -> Column:
    """Like :func:`split_fields`, but convert empty fields to null."""
    return F.transform(
        split_fields(line, delimiter), lambda field: F.when(field != "", field)
    )


def _unquote(field: Column) -> Column:
    inner = F.substring(field, 2, F.length(field) - 2)
    return F.when(
        field.rlike(rf"^{_QUOTED_FIELD_PATTERN}\z"),
        F.replace(inner, F.lit('""'), F.lit('"')),
    ).otherwise(field)
