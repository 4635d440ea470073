"""Property sales, road accidents and bike-share stations on hand-built rows."""

from __future__ import annotations

import datetime as dt
from strata.plans import sales as s
from strata.plans.tables import  PROPERTY_SALES


def _sale(i, price, area, kind="Maison", day=1):
    return (f"m{i}", dt.date(2023, 3, day), "000001", "Vente", price, 1, "RUE", "01000", "01001", "Ville", "01",
            f"p{i}", kind, area, 3, None, None, None)


def test_clean_sales_price_bounds_and_copies(spark):
    rows = [
        _sale(1, 99900.0, 100.0),     # 999 per m2: out
        _sale(2, 100000.0, 100.0),    # 1000: in
        _sale(3, 5000000.0, 100.0),   # 50000: in
        _sale(4, 5000100.0, 100.0),   # 50001: out
        _sale(5, 200000.0, 0.0),      # zero area: out
        _sale(6, 200000.0, 100.0, "Dépendance"),
        _sale(7, 200000.0, 100.0), _sale(7, 200000.0, 100.0),  # exact copies collapse
        _sale(8, None, 100.0), _sale(9, float("nan"), 100.0),
    ]
    got = sorted((r.id_mutation, r.price_m2, r.sale_month) for r in s.clean_property_sales(spark.createDataFrame(rows, PROPERTY_SALES)).collect())
    assert got == [("m2", 1000.0, 3), ("m3", 50000.0, 3), ("m7", 2000.0, 3)]
