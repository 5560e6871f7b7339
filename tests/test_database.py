"""Parts of the database connector that need no database."""

from __future__ import annotations

import datetime as dt

from stocksmith.sources.database import as_stored, range_predicates
from stocksmith.sources.schemas import STOCK_ENTRIES


def _covers_once(preds, values):
    def holds(pred, v):
        if pred.endswith("IS NULL"):
            return v is None
        if v is None:
            return False
        if pred.endswith("IS NOT NULL"):
            return True
        ok = True
        for part in pred.split(" AND "):
            col, op, num = part.split(" ")
            ok &= v < int(num) if op == "<" else v >= int(num)
        return ok

    return all(sum(holds(p, v) for p in preds) == 1 for v in values)


def test_ranges_cover_every_id_once():
    values = [None, -5, 0, 1, 9, 10, 11, 10**12, 2**62]
    assert _covers_once(range_predicates("id", [10, 1, 10**9, 10]), values)
    assert _covers_once(range_predicates("id", []), values)


def test_dates_leave_as_iso_text(spark):
    df = spark.createDataFrame([(1, 2, -3, "Sale", dt.date(2025, 7, 4))], "entry_id long, product_id long, change_quantity int, change_type string, entry_date date")
    row = as_stored(df, "stock_entries").first()
    assert row.entry_date == "2025-07-04"
    assert as_stored(df, "stock_entries").columns == STOCK_ENTRIES.fieldNames()
