"""Column names and types of the reports that have no SQL counterpart."""

from __future__ import annotations

import pytest

from panelprep.plans import panel_reports, sales_models, sales_reports

EXPECTED = [
    (panel_reports.approx_distinct_locations_daily, "date:date, active_locations:bigint"),
    (panel_reports.approx_fatality_quantiles, "continent:string, n:bigint, p50:double, p90:double"),
    (sales_reports.approx_city_price_quantiles, "city:string, n:bigint, p25:bigint, p50:bigint, p90:bigint"),
    (sales_reports.approx_distinct_parcels_by_city, "city:string, sales:bigint, parcels:bigint"),
    (sales_models.sale_price_model, "unique_id:bigint, predicted_price:double"),
    (sales_models.vacant_land_classifier, "unique_id:bigint, p_vacant:double, predicted_vacant:boolean"),
]


@pytest.mark.parametrize("job,schema", EXPECTED, ids=[j.__name__ for j, _ in EXPECTED])
def test_output_schema(spark, small_tables_dir, job, schema):
    df = job(spark, small_tables_dir)
    got = ", ".join(f"{f.name}:{f.dataType.simpleString()}" for f in df.schema.fields)
    assert got == schema
