"""Escape identifiers and literals for SQL statements that do not support parameter binding."""

import re


def quoted(name: str) -> str:
    """Quote a column name as an identifier, so that dots, spaces and backticks are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: object) -> str:
    """Format a value as a SQL string literal. Braces are also escaped to prevent ``${name}`` variable substitution."""
    return "'" + re.sub(r"([\\'{])", r"\\\1", str(value)) + "'"
