"""Delivered files against a line-by-line parse in plain Python, and the snapshot merge."""

from __future__ import annotations

import re
from collections import Counter
from decimal import Decimal, InvalidOperation

import pytest

from helpers import norm, rows_of
from parcelflow.functions.codes import declared_type
from parcelflow.plans import hedonics as h
from parcelflow.plans import ingest
from parcelflow.sources import delimited as d
from parcelflow.sources.tables import read_table

FILES = {
    ("assessor", "Main.txt"): ("assessor", "main"),
    ("assessor", "Building.txt"): ("assessor", "building"),
    ("assessor", "BuildingAreas.txt"): ("assessor", "building_areas"),
    ("transaction", "PropertyInfo.txt"): ("transaction", "property_info"),
    ("transaction", "Main.txt"): ("transaction", "main"),
}


def _cast(value, kind):
    if value is None or kind == "string":
        return value, True
    if kind in ("int", "bigint"):
        if not re.fullmatch(r"[+-]?[0-9]+", value):
            return None, False
        n = int(value)
        limit = 2**31 if kind == "int" else 2**63
        return (n, True) if -limit <= n < limit else (None, False)
    if kind == "double":
        if not re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?", value):
            return None, False
        return float(value), True
    try:
        q = Decimal(value)
    except InvalidOperation:
        return None, False
    if not re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", value) or abs(q) >= Decimal(10) ** 15:
        return None, False
    return q.quantize(Decimal("0.0001")), True


def _brute_force(raw_rows, layout_rows, dataset, table):
    names = [r.field_name for r in sorted((r for r in layout_rows if (r.dataset, r.table_name) == (dataset, table)), key=lambda r: r.ordinal)]
    out = []
    for r in raw_rows:
        state, folder, name = r.path.split("/")
        if FILES.get((folder, name)) != (dataset, table):
            continue
        text = r.line.replace("\x00", "")
        if text.endswith("\r"):
            text = text[:-1]
        if text == "":
            continue
        fields = [None if f in ("", "NA") else f for f in text.split("|")]
        if len(fields) != len(names):
            continue
        typed = [_cast(v, declared_type(n)) for v, n in zip(fields, names)]
        if all(ok for _, ok in typed):
            out.append((state, r.line_no, *[v for v, _ in typed]))
    return out


@pytest.fixture(scope="module")
def raw(spark, small):
    return read_table(spark, small, "raw_lines"), read_table(spark, small, "file_layout")


def test_building_scan_matches_python_parse(raw):
    lines, layout = raw
    want = _brute_force(lines.collect(), layout.collect(), "assessor", "building")
    got = d.scan_with_layout(lines, layout, "assessor", "building")
    assert rows_of(got) == Counter(tuple(norm(v) for v in row) for row in want)


def test_ingest_writes_every_table_and_quarantine(spark, raw, tmp_path):
    lines, layout = raw
    out = ingest.ingest_raw_files(lines, layout, str(tmp_path / "ingest"))
    raw_rows, layout_rows = lines.collect(), layout.collect()
    for (dataset, table), name in {
        ("assessor", "main"): "assessor_main",
        ("assessor", "building_areas"): "assessor_area",
        ("transaction", "property_info"): "transfer_property",
        ("transaction", "main"): "transfer_main",
    }.items():
        want = Counter(tuple(norm(v) for v in row) for row in _brute_force(raw_rows, layout_rows, dataset, table))
        assert rows_of(out[name]) == want, name
    parsed = sum(out[n].count() for n in ("assessor_main", "assessor_building", "assessor_area", "transfer_property", "transfer_main"))
    non_empty = d.scan_delimited(lines).count()
    assert parsed + out["quarantine"].count() == non_empty


def test_upsert_equals_latest(spark, odd, tmp_path):
    main = read_table(spark, odd, "assessor_main")
    merged = ingest.current_parcel_upsert(main, 1500, str(tmp_path / "upsert"))
    assert rows_of(merged) == rows_of(h.latest_parcel({"assessor_main": main}).select(*merged.columns))


def test_hedonics_from_raw_files_matches_python_parse(spark, small, raw):
    """The text-file hedonics equal the hedonics job over tables parsed line by line in Python."""
    from parcelflow import queries

    lines, layout = raw
    raw_rows, layout_rows = lines.collect(), layout.collect()
    tables = {}
    for (dataset, table), name in {
        ("assessor", "main"): "assessor_main",
        ("assessor", "building"): "assessor_building",
        ("assessor", "building_areas"): "assessor_area",
        ("transaction", "property_info"): "transfer_property",
        ("transaction", "main"): "transfer_main",
    }.items():
        names = [r.field_name for r in sorted((r for r in layout_rows if (r.dataset, r.table_name) == (dataset, table)), key=lambda r: r.ordinal)]
        schema = ", ".join(["state_fips string", "line_no bigint"] + [f"{n} {declared_type(n)}" for n in names])
        tables[name] = spark.createDataFrame(_brute_force(raw_rows, layout_rows, dataset, table), schema)
    want = rows_of(h.hedonics(tables))
    got = rows_of(queries.hedonics_from_raw_files(spark, small))
    assert got == want and sum(want.values()) > 0
