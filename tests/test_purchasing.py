"""Stock age, reorder points, overdue deliveries, similar suppliers and table changes on made-up rows."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random
from collections import Counter
from shutil import copyfile

import pytest
from pyarrow import parquet

from stocksmith.operators import bundles, changes, demand, duplicates, replenishment
from stocksmith.plans import batch
from stocksmith.sources import read_inventory, typed
from stocksmith.sources.schemas import PRODUCTS, SHIPMENTS, TABLES
from stocksmith.sources.store import read_version_table
from stocksmith.sources.tables import AppliedTables
from stocksmith.streaming import alerts, jobs
from tests.helpers import assert_same_rows

DAY = dt.date(2025, 1, 1)


def _day(number: int) -> dt.date:
    return DAY + dt.timedelta(days=number)


def test_stock_on_hand_is_what_came_last(spark):
    products = [(1, "a", None, 1.0, 12, 0, 1), (1, "a", None, 1.0, 4, 0, 1), (2, "b", None, 1.0, 5, 0, 1), (3, "c", None, 1.0, -1, 0, 1), (None, "d", None, 1.0, 9, 0, 1)]
    received = [(1, 5, "2025-01-03"), (1, 3, "2025-01-09"), (1, 1, "2025-01-09"), (1, 90, "n/a"), (1, -7, "2025-01-20"), (1, 2, "2024-12-01"), (4, 8, "2025-01-01")]
    shipments = spark.createDataFrame([(i, product, 1, quantity, day) for i, (product, quantity, day) in enumerate(received)], SHIPMENTS)
    found = replenishment.stock_age(spark.createDataFrame(products, PRODUCTS), typed(shipments, "shipments"), "2025-01-10").collect()
    assert Counter(map(tuple, found)) == Counter(
        [
            (1, dt.date(2025, 1, 9), 4, 1), (1, dt.date(2025, 1, 3), 5, 7), (1, dt.date(2024, 12, 1), 2, 40), (1, None, 1, None),
            (1, dt.date(2025, 1, 9), 4, 1), (2, None, 5, None),
        ]
    )


def test_reorder_points_equal_a_count_of_all_runs(spark):
    source = random.Random(2)
    entries, leads, expected = [], [], {}
    for product in range(1, 25):
        lead = [source.randrange(0, 12) for _ in range(source.randrange(1, 4))]
        leads += [(product, x) for x in lead] + [(product, None)]
        first = source.randrange(60)
        units = Counter({first: 0})
        entries.append((product, 50, "Restock", _day(first)))
        for _ in range(source.randrange(0, 30)):
            day, quantity = source.randrange(first, 61), source.randrange(1, 9)
            units[day] += quantity
            entries.append((product, -quantity, source.choice(["Sale", "SALE"]), _day(day)))
        days = min(max(-(-sum(lead) // len(lead)), 1), 61 - first)
        runs = sorted(sum(units[x] for x in range(begin, begin + days)) for begin in range(first, 62 - days))
        expected[product] = next(x for x in runs if 100 * sum(y <= x for y in runs) >= 95 * len(runs))
    entries += [(99, 1, "Restock", _day(60)), (1, None, "Sale", _day(60)), (1, -500, "Sale", None), (None, -1, "Sale", _day(3))]
    leads += [(50, 3), (77, 3)]  # 50 never moved, 77 isn't a product
    ledger = spark.createDataFrame(entries, "product_id long, change_quantity int, change_type string, entry_date date")
    products = spark.createDataFrame([(i, i) for i in [*range(1, 25), 24, 50, 60]], "product_id long, reorder_level int")
    points = replenishment.reorder_points(products, ledger, spark.createDataFrame(leads, "product_id long, lead_days int"))
    assert {r.product_id: r.reorder_point for r in points.collect()} == expected | {50: 0}
    levels = replenishment.with_reorder_points(products, points).collect()
    assert Counter(map(tuple, levels)) == Counter([*expected.items(), (24, expected[24]), (50, 0), (60, 60)])


def test_similar_names_equal_all_distances(spark):
    source, names = random.Random(4), set()
    for _ in range(25):
        name = "".join(source.choices("ab ç", k=source.randrange(1, 50)))
        for _ in range(9):
            at = source.randrange(len(name) + 1)
            name = name[:at] + source.choice(["a", "x", ""]) + name[at + source.randrange(2) :]
            names.add(name)
    names = sorted(names - {""})

    def distance(one, other):
        row = list(range(len(other) + 1))
        for i, a in enumerate(one, 1):
            before, row[0] = row[0], i
            for j, b in enumerate(other, 1):
                before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (a != b))
        return row[-1]

    pairs = [(a, b, distance(a, b)) for i, a in enumerate(names) for b in names[i:] if 7 * abs(len(a) - len(b)) <= max(len(a), len(b))]
    found = duplicates.similar_names(spark.createDataFrame([(x,) for x in names], "name string")).collect()
    assert sorted((min(r[:2]), max(r[:2]), r[2]) for r in found) == [x for x in pairs if 7 * x[2] <= max(len(x[0]), len(x[1]))]


def test_a_common_ending_brings_no_names_together(spark):
    source = random.Random(5)
    names = {"".join(source.choices("abcdefghijklmnopqrstuvwxyz", k=9)) + " trading" for _ in range(300)}
    compared = duplicates.names_to_compare(spark.createDataFrame([(x,) for x in [*names, "stafenbel trading", "stafenpel trading"]], "name string"))
    assert {frozenset(r[:2]) for r in compared.collect()} == {frozenset(("stafenbel trading", "stafenpel trading"))}


def test_similar_suppliers_ignore_case_accents_and_blanks(spark):
    names = [(1, "Émile Trading"), (2, " emile trading"), (2, "Emile Tradingg"), (3, "emile treding "), (4, "Other"), (4, "Other"), (5, " "), (6, None), (None, "Other"), (7, "othe")]
    suppliers = spark.createDataFrame(names, "supplier_id long, supplier_name string")
    found = {(r.supplier_id, r.duplicate_id): r.distance for r in duplicates.similar_suppliers(suppliers).collect()}
    assert found == {(1, 2): 0, (1, 3): 1, (2, 3): 1}
    assert duplicates.similar_suppliers(suppliers.limit(0)).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_changes_bring_a_copy_up_to_date(spark, data_root, out_dir, folder):
    tables = f"{data_root}/{folder}"
    counts = batch.table_changes(spark, tables, out_dir=out_dir).collect()
    old, new = read_inventory(spark, tables), batch.applied_inventory(spark, tables, f"{out_dir}/batches").typed()
    for name in TABLES:
        removed, added = (read_version_table(spark, out_dir, f"{name}_{kind}") for kind in ("removed", "added"))
        before, after = (Counter(map(tuple, inv.table(name).collect())) for inv in (old, new))
        assert Counter(map(tuple, changes.apply_changes(old.table(name), removed, added).collect())) == after
        expected = Counter()
        for row, times in (before - after).items():
            expected[row[0], "removed"] += times
        for row, times in (after - before).items():
            expected[row[0], "added"] += times
        assert expected == +Counter({(r.id, kind): r[kind] for r in counts if r.table_name == name for kind in ("removed", "added")})
    assert batch.table_changes(spark, tables, out_dir=out_dir).count() == len(counts)


def test_late_rows_raise_and_withdraw_alerts(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(alerts, "COMPACT_EVERY", 3)
    tables, out = str(tmp_path / "tables"), str(tmp_path / "out")

    def arrive(name, *rows):
        kind = "reorder_id long, product_id long, reorder_quantity int, reorder_date string, status string"
        if name == "shipments":
            kind = "shipment_id long, product_id long, supplier_id long, quantity_received int, shipment_date string"
        spark.createDataFrame(list(rows), kind).coalesce(1).write.mode("append").parquet(f"{tables}/{name}.parquet")

    def alerted():
        return sorted(r.reorder_id for r in jobs.late_delivery_alerts(spark, tables, out_dir=out, max_files_per_trigger=1).collect())

    arrive("reorders", (1, 7, 5, "2025-03-01", "Pending"), (2, 7, 5, "2025-03-20", "ORDERED"), (3, 8, 5, "2025-03-01", "Received"), (4, 9, 1, "2025-12-20", "Pending"))
    arrive("shipments", (1, 7, 1, 5, "2025-02-28"), (2, 8, 1, 5, "n/a"), (3, None, 1, 5, "2025-03-02"))
    assert alerted() == [1, 2]
    arrive("shipments", (4, 7, 1, 5, "2025-03-31"))
    assert alerted() == []
    arrive("reorders", (5, 7, 5, "2025-03-31", "Pending"), (6, 7, 5, "2025-04-01", "Pending"), (6, 7, 5, "2025-04-01", "Pending"))
    assert alerted() == [6, 6]
    arrive("shipments", (5, 7, 1, 5, "2025-05-02"))
    assert alerted() == [6, 6]
    arrive("shipments", (6, 7, 1, 5, "2025-05-01"))
    assert alerted() == []


def test_a_rewritten_file_is_noticed(spark, data_root, tmp_path):
    tables, out = tmp_path / "tables", str(tmp_path / "out")
    tables.mkdir()
    copyfile(f"{data_root}/sf0.001/stock_entries.parquet", tables / "stock_entries.parquet")
    first = jobs.selling_periods(spark, str(tables), out_dir=out).collect()
    assert_same_rows(jobs.selling_periods(spark, str(tables), out_dir=out).collect(), first)
    parquet.write_table(parquet.read_table(tables / "stock_entries.parquet").slice(0, 100), tables / "stock_entries.parquet")
    with pytest.raises(ValueError, match="rewritten"):
        jobs.selling_periods(spark, str(tables), out_dir=out)
    assert sum(r.entries for r in jobs.selling_periods(spark, str(tables)).collect()) <= 100


def _splits(months):
    """All ways to cut so many months into runs of three or more, as places where runs begin."""
    yield ()
    for first in range(3, months - 2):
        for rest in _splits(months - first):
            yield (first, *(first + x for x in rest))


def test_demand_shifts_equal_the_best_of_all_splits(spark):
    source, entries, expected = random.Random(9), [(99, 1, "Restock", dt.date(2025, 12, 5))], []
    for product in range(40):
        months = source.randrange(1, 15)
        level = source.choice([0, 5, 40])
        units = []
        for month in range(months):
            level = source.choice([0, 9, 80]) if source.random() < 0.2 else level
            units.append(level + source.randrange(0, source.choice([1, 4])))
        units[0] += 1
        for month, sold in enumerate(units):
            place = 2025 * 12 + 12 - months + month
            day = dt.date(place // 12, place % 12 + 1, 3)
            entries += [(product, -sold, "Sale", day)] if sold else []
        noise = sum((a - b) ** 2 for a, b in zip(units, units[1:])) / max(months - 1, 1) / 2

        def cost(borders):
            runs = [units[a:b] for a, b in zip((0, *borders), (*borders, months))]
            return round(sum(sum((x - sum(run) / len(run)) ** 2 for x in run) for run in runs) + 4 * noise * math.log(months) * len(borders), 6)

        best = min(_splits(months), key=lambda borders: (cost(borders), len(borders), borders))
        for before, place, after in zip((0, *best), best, (*best[1:], months)):
            number = 2025 * 12 + 12 - months + place
            expected.append((product, dt.date(number // 12, number % 12 + 1, 1), sum(units[before:place]) / (place - before), sum(units[place:after]) / (after - place)))
    ledger = spark.createDataFrame(entries, "product_id long, change_quantity int, change_type string, entry_date date")
    assert len(expected) > 10
    assert_same_rows(demand.demand_shifts(ledger).collect(), expected)
    assert demand.demand_shifts(ledger.limit(0)).count() == 0


def test_a_corrected_ledger_needs_no_correction(spark, data_root, out_dir):
    tables = f"{data_root}/odd"
    posted = batch.correct_ledger(spark, tables, out_dir=out_dir)
    after = AppliedTables(tables, (out_dir,))
    assert posted.count() > 0
    assert batch.correct_ledger(spark, after, out_dir=f"{out_dir}-again").count() == 0
    assert batch.correct_ledger(spark, tables, out_dir=out_dir).count() == posted.count()


def _largest_common_sets(deliveries, least):
    """Every set of products held by ``least`` deliveries that isn't part of another, from all intersections."""
    closed = {frozenset.intersection(*chosen) for chosen in itertools.combinations(deliveries, least)}
    closed = {x for x in closed if len(x) > 1}
    return {(tuple(sorted(x)), sum(x <= y for y in deliveries)) for x in closed if not any(x < y for y in closed)}


def test_products_delivered_together_equal_all_intersections(spark):
    source = random.Random(5)
    rows, expected = [(1, None, _day(0)), (None, 1, _day(0)), (1, 1, None)], set()
    for supplier in range(1, 9):
        deliveries = [frozenset(source.sample(range(10), source.randrange(1, 9))) for _ in range(12)]
        rows += [(supplier, product, _day(day)) for day, held in enumerate(deliveries) for product in held for _ in range(source.randrange(1, 3))]
        expected |= {(supplier, *x) for x in _largest_common_sets(deliveries, 5)}
    rows += [(20, product, _day(day)) for day in range(7) for product in range(40) if day or product % 2]  # one large bundle
    expected.add((20, tuple(range(40)), 6))
    shipments = spark.createDataFrame(rows, "supplier_id long, product_id long, shipment_date date")
    found = bundles.delivered_together(shipments).collect()
    assert len(found) == len(expected) and {(r.supplier_id, tuple(r.products), r.deliveries) for r in found} == expected
    assert bundles.delivered_together(shipments.limit(0)).count() == 0
