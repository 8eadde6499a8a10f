"""Resolve a logical field that the publisher has delivered under several column names.

A raw table's schema is the union of all columns ever delivered, and each row populates only those of its
source file, so the first non-null alias holds the value. No lookup table of schema change dates is needed.
"""

from collections.abc import Callable, Collection
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


class MissingAliasError(ValueError):
    """Raised when a raw table has none of the alias columns for a required field."""


@dataclass(frozen=True)
class Alias:
    """A candidate source column for a field, with its parser and a label for what its values represent."""

    column: str
    read: Callable[[Column], Column] = F.trim
    meaning: str | None = None


@dataclass(frozen=True)
class Field:
    """A logical field with its aliases, in order of precedence."""

    name: str
    aliases: tuple[Alias, ...]

    @property
    def columns(self) -> tuple[str, ...]:
        """The column names of the aliases."""
        return tuple(alias.column for alias in self.aliases)

    def within(self, columns: Collection[str]) -> "Field":
        """Restrict the field to the aliases present in ``columns``; raise ``MissingAliasError`` if there are none."""
        present_aliases = tuple(
            alias for alias in self.aliases if alias.column in columns
        )
        if not present_aliases:
            raise MissingAliasError(
                f"No column supplies {self.name}: expected one of {list(self.columns)}, found {list(columns)}."
            )
        return Field(self.name, present_aliases)

    def value(self) -> Column:
        """Parse the first non-null alias. If parsing fails, there is no fallback to later aliases."""
        return self._from_supplier(lambda alias: alias.read(F.col(alias.column)))

    def meaning(self) -> Column:
        """Return the ``meaning`` label of the first non-null alias."""
        return self._from_supplier(lambda alias: F.lit(alias.meaning))

    def supplier(self) -> Column:
        """Return the column name of the first non-null alias."""
        return self._from_supplier(lambda alias: F.lit(alias.column))

    def unreadable(self) -> dict[str, Column]:
        """Map each alias to a predicate that is true when it is the source column and fails to parse."""
        source_column = self.supplier()
        return {
            alias.column: (source_column == alias.column)
            & alias.read(F.col(alias.column)).isNull()
            for alias in self.aliases
        }

    def _from_supplier(self, build_expr: Callable[[Alias], Column]) -> Column:
        first, *rest = self.aliases
        case_expr = F.when(F.col(first.column).isNotNull(), build_expr(first))
        for alias in rest:
            case_expr = case_expr.when(
                F.col(alias.column).isNotNull(), build_expr(alias)
            )
        return case_expr
