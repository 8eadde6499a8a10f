"""Pure-Python reference implementation of landing file parsing, used to verify the Spark readers."""

import io
import math
import re
from dataclasses import dataclass, field
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tapstar.layers.ridership import DATASETS
from tapstar.sources.records import KNOWN_COLUMNS


@dataclass
class ParsedFile:
    path: str
    name: str
    status: str = "IGNORED"
    dataset: str | None = None
    guessed: bool | None = None
    period: str | None = None
    encoding: str | None = None
    delimiter: str | None = None
    columns: list[str] | None = None
    rows: list[dict] = field(default_factory=list)

    def manifest_row(self) -> tuple:
        return (
            self.path,
            self.name,
            self.dataset,
            self.guessed,
            self.period,
            self.encoding,
            self.delimiter,
            self.status,
        )

    def scanned_rows(self) -> list[tuple]:
        def extras(row: dict) -> str | None:
            return (
                "|".join(
                    f"{name}={row[name]}"
                    for name in sorted(row)
                    if name not in KNOWN_COLUMNS
                )
                or None
            )

        return [
            (
                self.dataset,
                *map(row.get, KNOWN_COLUMNS),
                extras(row),
                self.name,
                self.period,
            )
            for row in self.rows
        ]


def read_landing_files(folder: str) -> list[ParsedFile]:
    files = pq.read_table(f"{folder}/landing_files.parquet").to_pylist()
    return [read_file(file["file_path"], file["content"]) for file in files]


def raw_rows(folder: str) -> dict[str, list[dict]]:
    return {
        dataset.name: pq.read_table(
            f"{folder}/{dataset.input_table}.parquet"
        ).to_pylist()
        for dataset in DATASETS
    }


def write_expected_tables(folder: str, target: Path, from_scratch: bool) -> str:
    """Write the input tables as expected after ingesting all new files, and return their folder."""
    target.mkdir()
    existing_rows = raw_rows(folder)
    files = read_landing_files(folder)
    for dataset in DATASETS:
        rows = [] if from_scratch else existing_rows[dataset.name]
        loaded_files = {row["_source_file"] for row in rows}
        for file in files:
            if file.dataset == dataset.name and file.name not in loaded_files:
                rows += [
                    {**row, "_source_file": file.name, "_period_label": file.period}
                    for row in file.rows
                ]
        schema = pq.read_table(f"{folder}/{dataset.input_table}.parquet").schema
        pq.write_table(
            pa.Table.from_pylist(rows, schema),
            target / f"{dataset.input_table}.parquet",
        )
    for name in ("reference_stops.parquet", "interchange_zones.parquet"):
        pq.write_table(pq.read_table(f"{folder}/{name}"), target / name)
    return str(target)


def read_file(path: str, content: bytes) -> ParsedFile:
    folder, _, name = path.rpartition("/")
    file = ParsedFile(path, name)
    lower_name = name.lower()
    is_parquet = folder == "frequentation/recent" and lower_name.endswith(".parquet")
    if not is_parquet and not (
        folder == "frequentation/historique" and lower_name.endswith((".csv", ".txt"))
    ):
        return file

    dataset_names = [["NB_SURFACE", "NB_FER"], ["PROFIL_SURFACE", "PROFIL_FER"]]
    file.dataset = dataset_names["profil" in lower_name]["fer" in lower_name]
    file.guessed = "fer" not in lower_name and "surface" not in lower_name
    periods = [
        year + part.upper()
        for year, part in re.findall(r"(20\d\d)_?([st][1-4])", lower_name)
    ]
    for ordinal, year in re.findall(
        r"(1er|2eme|3eme|4eme)-trimestre(?:-(\d{4}))?", lower_name
    )[:1]:
        periods += [f"{year or 2025}T{ordinal[0]}"] if year or is_parquet else []
    file.period = next(iter(periods), None)

    header, *records = (
        _parse_parquet_rows(content) if is_parquet else _parse_text_rows(content, file)
    )
    file.columns = header and [column.strip(" ").lower() for column in header]
    if not file.period:
        file.status = "NO_PERIOD"
    elif not header or len(set(file.columns)) < len(header):
        file.status = "UNREADABLE"
    else:
        file.status = "ACCEPTED"
        zipped_rows = (zip(file.columns, record, strict=False) for record in records)
        file.rows = [
            {column: value for column, value in row if value is not None}
            for row in zipped_rows
        ]
    return file


def _parse_text_rows(content: bytes, file: ParsedFile) -> list:
    file.encoding = "UTF-16" if content[:2] in (b"\xff\xfe", b"\xfe\xff") else "UTF-8"
    text = content.decode(
        "utf-16" if file.encoding == "UTF-16" else "utf-8-sig", "replace"
    )
    header_line, *lines = text.replace("\r\n", "\n").split("\n")
    delimiter = max("\t;", key=header_line.count)
    file.delimiter = {";": "SEMICOLON", "\t": "TAB"}[delimiter]
    records = [
        [value or None for value in split_line(line, delimiter)]
        for line in lines
        if line
    ]
    return [split_line(header_line, delimiter) if header_line else None, *records]


def split_line(line: str, delimiter: str) -> list[str]:
    """Split a line on every delimiter, then rejoin the tokens that form a quoted field."""
    tokens, fields = line.split(delimiter), []
    while tokens:
        for n_tokens in range(1, len(tokens) + 1):
            joined = delimiter.join(tokens[:n_tokens])
            if (
                len(joined) > 1
                and joined[0] == joined[-1] == '"'
                and '"' not in joined[1:-1].replace('""', "")
            ):
                fields.append(joined[1:-1].replace('""', '"'))
                del tokens[:n_tokens]
                break
        else:
            fields.append(tokens.pop(0))
    return fields


def _parse_parquet_rows(content: bytes) -> list:
    try:
        data = pq.ParquetFile(io.BytesIO(content)).read()
    except (pa.ArrowException, OSError):
        return [None]
    return [
        data.column_names,
        *zip(
            *(map(_format_value, column.to_pylist()) for column in data.columns),
            strict=True,
        ),
    ]


def _format_value(value) -> str | None:
    if not isinstance(value, float):
        return None if value is None else str(value)
    if not math.isfinite(value):
        return str(Decimal(value))
    if value and not 0.001 <= abs(value) < 10_000_000:
        mantissa, exponent = f"{Decimal(repr(value)).normalize():E}".split("E")
        return f"{mantissa if '.' in mantissa else mantissa + '.0'}E{int(exponent)}"
    return repr(value)
