"""Approximate reports stay within their error bounds of the exact answers."""

from __future__ import annotations

import math
import os

import duckdb
import pytest

from panelprep.plans import panel_reports, sales_reports


def _exact(tables_dir: str, sql: str):
    con = duckdb.connect()
    for t in ("case_reports", "property_sales"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(tables_dir, t + '.parquet')}')")
    return con.execute(sql).fetchall()


def _close(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= 1 if exact < 20 else abs(estimate - exact) <= 0.05 * exact


def _rank_ok(value, sorted_values, q: float) -> bool:
    n = len(sorted_values)
    target = math.ceil(q * n)
    slack = max(1, int(0.01 * n))
    positions = [i + 1 for i, v in enumerate(sorted_values) if v == value]
    return bool(positions) and any(abs(p - target) <= slack for p in positions)


@pytest.fixture(params=["sf0.01", "sf0.1"])
def scale_dir(request, data_root):
    return os.path.join(data_root, request.param)


def test_distinct_locations_daily(spark, scale_dir):
    exact = dict(_exact(scale_dir, f"""WITH {panel_reports.CURRENT_CASES_SQL}
        SELECT date, count(DISTINCT location) FILTER (WHERE new_cases > 0) FROM current_cases GROUP BY date"""))
    got = {r.date: r.active_locations for r in panel_reports.approx_distinct_locations_daily(spark, scale_dir).collect()}
    assert got.keys() == exact.keys()
    assert all(_close(got[d], exact[d]) for d in exact)


def test_distinct_parcels_by_city(spark, scale_dir):
    city = sales_reports._city_sql("property_address")
    exact = {c: (s, p) for c, s, p in _exact(scale_dir, f"""SELECT city, count(*), count(DISTINCT parcel_id) FROM (
        SELECT {city} AS city, parcel_id FROM property_sales) WHERE city IS NOT NULL GROUP BY city""")}
    got = {r.city: (r.sales, r.parcels) for r in sales_reports.approx_distinct_parcels_by_city(spark, scale_dir).collect()}
    assert got.keys() == exact.keys()
    for c, (sales, parcels) in exact.items():
        assert got[c][0] == sales and _close(got[c][1], parcels)


def test_city_price_quantiles(spark, scale_dir):
    city = sales_reports._city_sql("property_address")
    values = {}
    for c, price in _exact(scale_dir, f"""SELECT city, sale_price FROM (
            SELECT {city} AS city, sale_price FROM property_sales) WHERE city IS NOT NULL AND sale_price IS NOT NULL"""):
        values.setdefault(c, []).append(price)
    got = sales_reports.approx_city_price_quantiles(spark, scale_dir).collect()
    assert {r.city for r in got} == values.keys()
    for r in got:
        vs = sorted(values[r.city])
        assert r.n == len(vs)
        for q, v in ((0.25, r.p25), (0.5, r.p50), (0.9, r.p90)):
            assert _rank_ok(v, vs, q), (r.city, q, v)


def test_fatality_quantiles(spark, scale_dir):
    values = {}
    for c, pct in _exact(scale_dir, f"""WITH {panel_reports.CURRENT_CASES_SQL}
            SELECT continent, CAST(total_deaths AS DOUBLE) / NULLIF(total_cases, 0) * 100 FROM current_cases
            WHERE continent IS NOT NULL"""):
        if pct is not None:
            values.setdefault(c, []).append(pct)
    got = panel_reports.approx_fatality_quantiles(spark, scale_dir).collect()
    assert {r.continent for r in got} == values.keys()
    for r in got:
        vs = sorted(values[r.continent])
        assert r.n == len(vs)
        assert _rank_ok(r.p50, vs, 0.5) and _rank_ok(r.p90, vs, 0.9)
