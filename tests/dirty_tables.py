"""Generate a copy of the input tables with synthetic, deterministic data quality issues.

The copy adds nulls, duplicate rows, duplicate keys with conflicting values, edge-case strings, a hot key
covering a third of the rows and edge-case landing files. Each table is shuffled and split into part files.
"""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tapstar.layers.register import REGISTER_TABLES
from tapstar.layers.ridership import DATASETS
from tests import odd_files
from tests.support import at

TABLES = [
    "landing_files",
    "special_days",
    *(table.input_table for table in (*DATASETS, *REGISTER_TABLES)),
]

_EDGE_CASE_NUMBERS = [
    "",
    " ",
    "1e400",
    "1d",
    "0x1p3",
    ".5",
    "5.",
    "+7",
    "-0.9",
    "Infinity",
    "1,5",
    "1_0",
    "12\n",
    "٣",
]
_EDGE_CASE_VALUES = {
    "jour": [
        "29/02/2023",
        "29/02/24",
        "1/2/2024",
        "2024-2-5",
        "05/02/2024 ",
        "05/02/2024\n",
        "31/12/1999",
        "01/01/99",
    ],
    "nb_vald": [
        *_EDGE_CASE_NUMBERS,
        "MOINS\tDE 5",
        "moins de 50",
        "9.3e18",
        "1 2\xa03",
    ],
    "ida": [
        *_EDGE_CASE_NUMBERS,
        " 1.6777217E7 ",
        "9223372036854775808",
        "9007199254740993",
    ],
    "pourc_validations": [*_EDGE_CASE_NUMBERS, "1,5E1", "1,2,3"],
    "categorie_titre": ["", " autres titres ", "\tNavigo"],
    "status": [" active", "ACTIVE", ""],
    "version": ["10", "9", "+11", "-1", "12.0", "2147483648", "\t13", " 10"],
    "xepsg2154": ["NaN", "1e400", " 100000.5 ", "-250", "1d"],
    "_period_label": ["2019S3", "unknown"],
}
_SKEWED_COLUMNS = {
    "rail_daily_raw": "id_refa_lda",
    "surface_daily_raw": "id_groupoflines",
    "operator_stops": "arrid",
    "reference_stops": "arrid",
    "transit_lines": "id_groupoflines",
}


def write_dirty_copy(source: str, target: Path, seed: int = 7) -> None:
    rng = random.Random(seed)
    for table_name in TABLES:
        original = pq.read_table(f"{source}/{table_name}.parquet")
        rows = original.to_pylist()
        if table_name == "landing_files":
            deposit_times = [at("2020-05-01"), at("2024-05-01")]
            for path, content in odd_files.EDGE_CASE_FILES.items():
                rows.append(
                    {
                        "file_path": path,
                        "deposited_at": rng.choice(deposit_times),
                        "content": content,
                    }
                )
        else:
            rows = _corrupt_rows(table_name, rows, rng)
        rng.shuffle(rows)
        folder = target / f"{table_name}.parquet"
        folder.mkdir()
        for part in range(2):
            pq.write_table(
                pa.Table.from_pylist(rows[part::2], original.schema),
                folder / f"part-{part}.parquet",
            )


def _corrupt_rows(table_name: str, rows: list[dict], rng: random.Random) -> list[dict]:
    columns = list(rows[0])
    non_nullable = {column for column in columns if column.startswith("_")}
    non_nullable |= {columns[0]} & {"artid", "arrid", "zdaid", "zdcid", "id_line"}
    corruption_rate = 0.01 if len(rows) > 1000 else 0.04

    rows += [dict(row) for row in rng.sample(rows, len(rows) // 5)]
    skewed_column = _SKEWED_COLUMNS.get(table_name)
    hot_key = skewed_column and next(
        row[skewed_column] for row in rows if row[skewed_column]
    )
    for row in rows:
        for column in columns:
            edge_cases = next(
                (
                    cases
                    for key, cases in _EDGE_CASE_VALUES.items()
                    if key in (column, column[3:])
                ),
                None,
            )
            draw = rng.random() / corruption_rate
            if draw < 1 and column not in non_nullable:
                row[column] = None
            elif 1 <= draw < 2:
                row[column] = rng.choice(rows)[column]
            elif 2 <= draw < 4 and edge_cases:
                row[column] = rng.choice(edge_cases)
        if skewed_column and rng.random() < 1 / 3:
            row[skewed_column] = hot_key
    return rows
