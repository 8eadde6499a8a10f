"""Landing files that cover parsing edge cases. All are synthetic test data, including the corrupt ones."""

import io
from datetime import date, time

import pyarrow as pa
import pyarrow.parquet as pq

TEXT = "frequentation/historique/"
RECENT_PREFIX = "frequentation/recent/"


def parquet_bytes(columns: dict | pa.Table, **options) -> bytes:
    buffer = io.BytesIO()
    pq.write_table(pa.table(columns), buffer, **options)
    return buffer.getvalue()


def _make_corrupt_parquet() -> bytes:
    content = bytearray(
        parquet_bytes({"nb_vald": [str(n) for n in range(400)]}, row_group_size=200)
    )
    page_offset = (
        pq.ParquetFile(io.BytesIO(content))
        .metadata.row_group(1)
        .column(0)
        .data_page_offset
    )
    content[page_offset : page_offset + 20] = b"\xff" * 20
    return bytes(content)


_RAIL_HEADER = "JOUR\tLIBELLE_ARRET\tID_REFA_LDA\tNB_VALD\r\n"
_RAIL_HEADER += "01/07/2015\tCÔTE 🚇\t70001\t1\xa0200\r\n02/07/2015\tGARE\t70002\t7\r\n"
_QUOTED_CSV = (
    '"Jour" ;" Libelle_Ligne";id_groupoflines;nb_vald;Note.`x`;;a=b;a\n'
    '05/01/2016;"A;B";A01;12;n1;nameless;1;2\n'
    '06/01/2016;"say ""hi""";"";13\n'
    "\n"
    '07/01/2016;half"quoted;"open;14;;;;;surplus;more\n'
    ";;;\n"
    " 08/01/2016 ; tab\tinside ;A02\n"
)
_BLANK_LINES = "JOUR\tNB_VALD\r\n   \r\n\t\r\n\r\n01/01/2020\t1\n\n \n#\x01\x02\x03\n\x00\n\ufeff\r\r\n"
# In UTF-16, a line feed's byte sequence appears across these character boundaries, in either byte order.
_FALSE_LINE_FEED = (
    "JOUR\tLIBELLE_ARRET\n01/01/2020\t\u0100\u0a05\u0100\n02/01/2020\t\u010a\n"
)
_DOUBLES = [
    71.0,
    0.14,
    200100411.0,
    1e7,
    9999999.0,
    0.001,
    0.00099,
    -0.0,
    0.0,
    float("nan"),
    float("-inf"),
    None,
]

EDGE_CASE_FILES = {
    TEXT + "2015S2_NB_FER_le.txt": b"\xff\xfe" + _RAIL_HEADER.encode("utf-16-le"),
    TEXT + "2015S2_NB_FER_be.txt": b"\xfe\xff" + _RAIL_HEADER.encode("utf-16-be"),
    TEXT + "2015S2_NB_FER_cut.txt": b"\xff\xfe" + _RAIL_HEADER.encode("utf-16-le")[:-5],
    TEXT
    + "2015_s2_nb_fer (copie+été) 100% [x] {y} .TXT": b"\xef\xbb\xbf"
    + _RAIL_HEADER.encode(),
    **{
        f"{TEXT}2020S1_NB_FER_{name}_{charset}.txt": f"\ufeff{text}".encode(charset)
        for name, text in {
            "blank": _BLANK_LINES,
            "false": _FALSE_LINE_FEED,
            "return": "JOUR\r\nlast\r",
        }.items()
        for charset in ("utf-8", "utf-16-le", "utf-16-be")
    },
    TEXT + "2016T1_NB_BUS.Csv": _QUOTED_CSV.encode(),
    TEXT
    + "2017_S1_NB_FER_latin.csv": "nb_vald;jour;libelle_arret\n5;03/01/2017;CÔTE\rX".encode(
        "latin-1"
    ),
    TEXT
    + "2017_S1_NB_FER_repeats.txt": b"JOUR\tID_LIEU\nJOUR\tID_LIEU\n01/01/17\t9\n01/01/17\t9\n",
    TEXT + "2018_S3_NB_SURFACE_transfert.txt": b"jour\n01/01/2018\n",
    TEXT + "2019_S2_PROFIL_FER_header_only.txt": b"CAT_JOUR\tNEVER_FILLED",
    TEXT
    + "profil-surface-4EME-trimestre-2021.csv": b"cat_jour;pourc_validations\nJOHV;4,5\n",
    TEXT + "2019_S2_NB_FER_empty.txt": b"",
    TEXT + "2019_S2_NB_FER_mark_only.txt": b"\xff\xfe",
    TEXT + "2019_S2_NB_FER_blank_first_line.txt": b"\r\nJOUR\n01/07/2019\n",
    TEXT + "2019_S2_NB_FER_twice.txt": b"JOUR\t jour\n01/07/2019\t02/07/2019\n",
    TEXT + "surface-3eme-trimestre.txt": b"jour;nb_vald\n01/07/2019;5\n",
    TEXT + "notice.md": b"no data",
    TEXT + "old/2015S1_NB_FER.csv": b"jour\n01/01/2015\n",
    TEXT + "ferre-1er-trimestre-2025.parquet": parquet_bytes({"jour": ["01/01/25"]}),
    RECENT_PREFIX + "2025_T1_NB_FER.csv": b"jour\n01/01/2025\n",
    RECENT_PREFIX
    + "ferre-typed-1er-trimestre.parquet": parquet_bytes(
        {
            " JOUR ": [date(2025, 1, 2)] * 12,
            "ida": _DOUBLES,
            "nb_vald": range(12),
            "Export": ["", None] * 6,
        },
        row_group_size=5,
    ),
    RECENT_PREFIX
    + "ferre-text-2eme-trimestre-2026.PARQUET": parquet_bytes(
        {"ida": ["70001", ""], "nb_vald": ["a\nb", None]}
    ),
    RECENT_PREFIX
    + "ferre-digits-1er-trimestre.parquet": parquet_bytes(
        {"ida": [2e23, 1e23, 5e-324], "_metadata": [1, 2, 3]}
    ),
    RECENT_PREFIX
    + "ferre-clock-1er-trimestre.parquet": parquet_bytes(
        {"heure": [time(8, 30, 0, 1)]}
    ),
    RECENT_PREFIX
    + "surface-no-rows-1er-trimestre.parquet": parquet_bytes(
        {"jour": pa.array([], pa.string())}
    ),
    RECENT_PREFIX
    + "ferre-twice-1er-trimestre.parquet": parquet_bytes(
        {"jour": ["a"], "Jour ": ["b"]}
    ),
    RECENT_PREFIX
    + "ferre-cut-1er-trimestre.parquet": parquet_bytes({"jour": ["01/01/25"]})[:-9],
    RECENT_PREFIX + "ferre-damaged-1er-trimestre.parquet": _make_corrupt_parquet(),
    RECENT_PREFIX + "ferre-empty-1er-trimestre.parquet": b"",
    RECENT_PREFIX + "ferre-undated.parquet": parquet_bytes({"jour": ["01/01/25"]}),
}
