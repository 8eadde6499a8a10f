"""Unit tests for the column-level cleaning rules. The malformed inputs are synthetic."""

import itertools
from datetime import date

import pytest
from pyspark.sql import functions as F

from tapstar.functions import dates, file_names, labels, numbers
from tapstar.functions.aliases import MissingAliasError
from tapstar.functions.delimited import SEMICOLON, TAB, delimiter_of, split_fields
from tapstar.layers.ridership import PERCENT_FIELD, RAIL_DAILY, RAIL_HOURLY
from tests import by_hand
from tests.support import at, table

RULE_CASES = {
    dates.parse_day: {
        "05/02/2024": date(2024, 2, 5),
        "05/02/24": date(2024, 2, 5),
        "2024-02-05": date(2024, 2, 5),
        "31/12/99": date(2099, 12, 31),
        "29/02/24": date(2024, 2, 29),
        **dict.fromkeys(
            [
                "29/02/2023",
                "5/2/2024",
                " 05/02/2024",
                "05/02/2024\n",
                "01/01/0000",
                "2024-2-5",
                "",
                None,
            ]
        ),
    },
    numbers.validation_count: {
        "2 093": 2093,
        "2\xa0093": 2093,
        "2 093": 2093,
        "71324.0": 71324,
        "12.9": 12,
        "-12.9": -12,
        "1.2E3": 1200,
        "9007199254740993": 9007199254740992,
        "-9223372036854775808": -(2**63),
        **dict.fromkeys(
            [
                "Moins de 5",
                "1,5",
                "NaN",
                "1d",
                "0x10",
                "9223372036854775808",
                "1e400",
                "",
                None,
            ]
        ),
    },
    numbers.is_masked: {
        "Moins de 5": True,
        " MOINS\xa0DE 5": True,
        "moins": False,
        "4": False,
        "": False,
        None: None,
    },
    numbers.numeric_id: {
        "71264.0": "71264",
        " 16777217 ": "16777217",
        "2.00100411E8": "200100411",
        "007": "7",
        **dict.fromkeys(["NaN", "?", "71 264", None]),
    },
    numbers.decimal_comma: {
        "12,34": 12.34,
        "12.34": 12.34,
        " 7 ": 7.0,
        "-,5": -0.5,
        "1,5E1": 15.0,
        **dict.fromkeys(["1,2,3", "NaN", "Infinity", "1e400", "", None]),
    },
    numbers.strict_int: {
        " +10 ": 10,
        "-1": -1,
        **dict.fromkeys(["12.0", "r3", "2147483648", "\t1", None]),
    },
    labels.fare_category: {
        " Autres titres ": "AUTRE TITRE",
        "Améthyste": "AMÉTHYSTE",
        " ": "",
        None: None,
    },
    file_names.dataset_of: {
        "2015S1_NB_FER.csv": "NB_FER",
        "2018_T1_nb_surface.txt": "NB_SURFACE",
        "reseau-ferre-profils-horaires.parquet": "PROFIL_FER",
        "PROFIL_BUS.txt": "PROFIL_SURFACE",
    },
    file_names.names_no_network: {
        "unrelated.csv": True,
        "Surface.csv": False,
        "transfert.csv": False,
    },
    delimiter_of: {"a;b;c\td": SEMICOLON, "a;b\tc": TAB, "": TAB, None: None},
}


def apply_rule(spark, rule, values, data_type="string"):
    return [
        result
        for (result,) in table(spark, f"value {data_type}", zip(values))
        .select(rule(F.col("value")))
        .collect()
    ]


@pytest.mark.parametrize("rule", RULE_CASES, ids=lambda rule: rule.__name__)
def test_cleaning_rule(spark, rule):
    assert (
        dict(
            zip(
                RULE_CASES[rule], apply_rule(spark, rule, RULE_CASES[rule]), strict=True
            )
        )
        == RULE_CASES[rule]
    )


def test_parse_period_label_uses_file_name_with_default_year_fallback(spark):
    names = [
        "2023_s1_NB_FER .txt",
        "2024T3-1er-trimestre",
        "x-2EME-trimestre-2026",
        "x-1er-trimestre",
        "2015_NB.csv",
    ]

    def parse_periods(default_year):
        return apply_rule(
            spark,
            lambda name: file_names.parse_period_label(name, F.lit(default_year)),
            names,
        )

    assert parse_periods(2025) == ["2023S1", "2024T3", "2026T2", "2025T1", None]
    assert parse_periods(None) == ["2023S1", "2024T3", "2026T2", None, None]


def test_period_bounds(spark):
    bounds = apply_rule(
        spark,
        lambda label: F.struct(*dates.period_bounds(label)),
        ["2019S2", "2024T1", "2019S3", "x"],
    )
    half_year = (date(2019, 7, 1), date(2019, 12, 31))
    quarter = (date(2024, 1, 1), date(2024, 3, 31))
    assert bounds == [half_year, quarter, (None, None), (None, None)]


def test_timestamps_floor_and_ceil_to_utc_dates(spark):
    timestamps = [
        at("2024-03-01"),
        at("2024-03-01T00:00:00.000001"),
        at("1969-12-31T23:59:59.5"),
    ]
    utc_dates = apply_rule(
        spark,
        lambda ts: F.struct(dates.to_utc_date(ts), dates.ceil_to_utc_date(ts)),
        timestamps,
        "timestamp",
    )
    march_1 = date(2024, 3, 1)
    assert utc_dates == [
        (march_1, march_1),
        (march_1, date(2024, 3, 2)),
        (date(1969, 12, 31), date(1970, 1, 1)),
    ]


def test_split_fields_matches_reference_implementation(spark):
    lines = [
        "".join(chars)
        for length in range(1, 9)
        for chars in itertools.product('a;"', repeat=length)
    ]
    lines += ['"' + 'long "" $1 \\ ;' * 20_000 + '";\tx']
    fields = apply_rule(spark, lambda line: split_fields(line, F.lit(SEMICOLON)), lines)
    assert fields == [by_hand.split_line(line, ";") for line in lines]


def test_first_non_null_alias_determines_key_value_and_type(spark):
    rows = [
        {"id_refa_lda": " 1 ", "id_zdc": "2"},
        {"lda": "", "ida": "4.0"},
        {"id_zdc": "2", "ida": "4.0"},
        {"ida": "4.0"},
        {"ida": "NaN"},
        {},
    ]
    key = RAIL_HOURLY.key
    raw_df = table(
        spark, "id_refa_lda string, lda string, id_zdc string, ida string", rows
    )
    assert raw_df.select(key.value(), key.meaning(), key.supplier()).collect() == [
        ("1", "ARRET", "id_refa_lda"),
        ("", "ARRET", "lda"),
        ("2", "ZDC_A_CONFIRMER", "id_zdc"),
        ("4", "INCONNU_2025", "ida"),
        (None, "INCONNU_2025", "ida"),
        (None, None, None),
    ]


def test_clean_requires_only_one_alias_column_per_field(spark, given_tables):
    raw_df = spark.read.parquet(f"{given_tables}/rail_hourly_raw.parquet")
    recent_df = raw_df.dropna(subset=["ida", "pourcentage_validations"])
    single_alias_rows = RAIL_HOURLY.clean(
        recent_df.drop("id_refa_lda", "lda", "id_zdc", "pourc_validations")
    ).collect()
    assert (
        single_alias_rows
        and single_alias_rows == RAIL_HOURLY.clean(recent_df).collect()
    )


@pytest.mark.parametrize(
    "dataset, field", [(RAIL_DAILY, RAIL_DAILY.key), (RAIL_HOURLY, PERCENT_FIELD)]
)
def test_clean_raises_when_all_alias_columns_are_missing(
    spark, given_tables, dataset, field
):
    raw_df = spark.read.parquet(f"{given_tables}/{dataset.input_table}.parquet")
    with pytest.raises(MissingAliasError, match=field.name):
        dataset.clean(raw_df.drop(*field.columns))
