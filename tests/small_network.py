"""A synthetic two-station network, small enough to compute every expected value by hand.

North is stop 10 in area 20 and zone 30. South is stop 11 in area 21 and zone 10, so the id 10 is ambiguous.
"""

from collections.abc import Mapping, Sequence
from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.dirty_tables import TABLES
from tests.support import at


def raw(period: str, loaded: str = "2025-06-01", **values) -> dict:
    """Build a raw ridership row, using one source file per period."""
    return {
        "_period_label": period,
        "_source_file": f"{period}.csv",
        "_ingested_at": at(loaded),
        **values,
    }


def rail(period: str, day: str, stop_code: str, count: str, **values) -> dict:
    """Build a raw daily rail count row for a stop code."""
    return raw(
        period,
        jour=day,
        code_stif_trns="1",
        code_stif_res="1",
        code_stif_arret=stop_code,
        nb_vald=count,
        **values,
    )


def slot(stop_id: str, time_slot: str, percent: str) -> dict:
    """Build a raw hourly row of a reference stop's working-day profile."""
    return raw(
        "2022S1",
        id_refa_lda=stop_id,
        cat_jour="JOHV",
        trnc_horr_60=time_slot,
        pourc_validations=percent,
    )


def place(
    prefix: str,
    place_id: str,
    name: str,
    changed: str = "2020-01-01",
    **parent_keys: str,
) -> dict:
    """Build a row for one of the four stop tables."""
    attributes = {
        "id": place_id,
        "version": "1",
        "name": name,
        "town": "Ville",
        "changed": at(changed),
    }
    return (
        {prefix + column: value for column, value in attributes.items()}
        | parent_keys
        | {"_ingested_at": at("2025-06-01")}
    )


ROWS = {
    "rail_daily_raw": [
        rail("2022S1", "03/01/2022", "1", "100", id_refa_lda="10"),
        rail("2022S1", "04/01/2022", "1", "Moins de 5", id_refa_lda="10"),
        rail("2022S1", "03/01/2022", "2", "300", id_refa_lda="11"),
        rail("2022S1", "05/01/2022", "1", "7", id_refa_lda="?"),
        rail("2022S1", "05/01/2022", "2", "9", id_refa_lda="?"),
        rail("2022S1", "ND", "1", "1 000", id_refa_lda="10"),
        rail("2024T1", "01/01/24", "2", "20", id_zdc="10"),
        rail("2024T1", "01/01/24", "2", "20", id_zdc="10", loaded="2025-07-01"),
        rail("2025T1", "2025-01-04", "1", "50", ida="30.0", id_lieu="77"),
        rail("2025T1", "2025-01-04", "2", "3", id_lieu=" 88 "),
    ],
    "surface_daily_raw": [
        raw("2022S1", jour="03/01/2022", id_groupoflines="A1", nb_vald="40")
    ],
    "rail_hourly_raw": [
        slot("10", "8H-9H", "60"),
        slot("10", "17H-18H", "40"),
        slot("11", "8H-9H", "20"),
        slot("11", "17H-18H", "70,0"),
    ],
    "operator_stops": [place("art", "1", "Quai", arrid="10")],
    "reference_stops": [
        place("arr", "10", "Nord", zdaid="20"),
        place("arr", "11", "Sud", zdaid="21"),
    ],
    "stop_areas": [
        place("zda", "20", "Aire Nord", zdcid="30"),
        place("zda", "21", "Aire Sud", zdcid="10"),
    ],
    "interchange_zones": [
        place("zdc", "30", "Pôle Nord"),
        place("zdc", "10", "Pôle Sud"),
    ],
    "special_days": [{"first_day": date(2024, 1, 1), "kind": "FERIE"}],
}


def write_network(
    template_dir: str, output_dir: Path, **changed: Sequence[Mapping]
) -> str:
    """Write the network's tables using the schemas in ``template_dir``; ``changed`` overrides a table's rows."""
    output_dir.mkdir(exist_ok=True)
    for name in TABLES:
        arrow_table = pa.Table.from_pylist(
            {**ROWS, **changed}.get(name, []),
            pq.read_schema(f"{template_dir}/{name}.parquet"),
        )
        pq.write_table(arrow_table, output_dir / f"{name}.parquet")
    return str(output_dir)
