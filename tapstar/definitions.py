"""Reference SQL definitions, in the DuckDB dialect, that the Spark jobs are tested against.

Each definition lives in a ``sql`` folder next to the code it specifies, and is written for clarity rather than
scale. A definition may reference the input tables and other definitions by name.
"""

import re
from collections.abc import Mapping
from graphlib import TopologicalSorter
from pathlib import Path


def load(*extra_dirs: Path) -> dict[str, str]:
    """Load the SQL definitions from this package and ``extra_dirs``, keyed by name."""
    files = (
        file
        for folder in (Path(__file__).parent, *extra_dirs)
        for file in folder.rglob("*.sql")
    )
    return {file.stem: file.read_text(encoding="utf-8") for file in files}


def statement(name: str, definitions: Mapping[str, str]) -> str:
    """Build a single SQL statement over the input tables for a definition, with its dependencies as CTEs."""
    deps, pending = {}, [name]
    while pending:
        current = pending.pop()
        deps[current] = sorted(
            set(re.findall(r"(?<!')\b\w+", definitions[current]))
            & (definitions.keys() - {current})
        )
        pending += [dep for dep in deps[current] if dep not in deps]
    ctes = ",\n".join(
        f"{dep} AS (\n{definitions[dep]})"
        for dep in TopologicalSorter(deps).static_order()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
