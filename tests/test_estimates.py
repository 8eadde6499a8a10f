"""Check that approximate aggregates stay within their documented error bounds."""

from bisect import bisect_left, bisect_right

import pyarrow.parquet as pq
import pytest

from tapstar.indicators.queries import approx_active_points, approx_count_quantiles
from tests.support import data_folder, query_definitions


@pytest.fixture(params=["sf0.01", "dirty"])
def folder(request, dirty_tables):
    return dirty_tables if request.param == "dirty" else data_folder(request.param)


def approx_count(count):
    return pytest.approx(count, rel=0.05, abs=2 if count else 0)


def test_approx_active_points_within_tolerance(spark, folder):
    exact_pdf = query_definitions(
        """SELECT level, start, mode_reseau, count(*), count(DISTINCT point)
           FROM (SELECT mode_reseau, coalesce(id_point, id_groupe_lignes) AS point,
                        unnest(['MONTH', 'YEAR', 'TOTAL']) AS level,
                        unnest([strftime(jour, '%Y-%m-01'), strftime(jour, '%Y-01-01'), 'None']) AS start
                 FROM fact_daily WHERE jour IS NOT NULL AND point IS NOT NULL)
           GROUP BY ALL""",
        folder,
    )
    actual = {
        (row[0], str(row[1]), row[2]): row[3:]
        for row in approx_active_points(spark, folder).collect()
    }
    assert actual == {
        tuple(key): (n_rows, approx_count(n_points))
        for *key, n_rows, n_points in exact_pdf.values
    }


def test_approx_count_quantiles_within_rank_error(spark, folder):
    exact_pdf = query_definitions(
        """SELECT year(jour), mode_reseau, categorie_titre, list(nb_validations ORDER BY nb_validations)
           FROM fact_daily WHERE jour IS NOT NULL AND nb_validations IS NOT NULL GROUP BY ALL""",
        folder,
    )
    counts_by_group = {tuple(key): values for *key, values in exact_pdf.values}
    actual = {row[:3]: row for row in approx_count_quantiles(spark, folder).collect()}
    assert actual.keys() == counts_by_group.keys()
    for key, values in counts_by_group.items():
        n, row = len(values), actual[key]
        assert row.n_rows == n and row.p50 <= row.p90 <= row.p99
        for quantile, estimate in {0.5: row.p50, 0.9: row.p90, 0.99: row.p99}.items():
            ranks = range(
                bisect_left(values, estimate) + 1, bisect_right(values, estimate) + 1
            )
            assert min(abs(rank - quantile * n) for rank in ranks) <= 0.005 * n + 1
