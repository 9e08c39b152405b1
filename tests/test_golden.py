"""Hand-made tables with hand-worked hedonics rows.

The rows are made up for the test. They pin: the latest version wins and ties
go to the later line; a null version loses; unlisted land uses and area kinds
drop out; the area maximum skips nulls; a newer link wins from an earlier
line; load 10 beats 9 as a number; classes M, H and F stay; any sequence
number above 1 drops its transaction; the class filter follows the version
choice; a null parcel matches nothing unless joins are null-safe; the same
ids in another state do not interact.
"""

from __future__ import annotations

from decimal import Decimal

import pytest

from helpers import norm
from parcelflow.functions.codes import DELIVERED_FILES, TYPED_TABLE_OF
from parcelflow.plans import hedonics as h
from parcelflow.plans import ingest
from parcelflow.sources.delimited import layout_fields
from parcelflow.sources.staging import read_by_state
from parcelflow.sources.tables import read_table

MAIN = [  # state, row_id, parcel, load, zip
    ("01", "r1", 100, 1, "01000"), ("01", "r2", 100, 2, "01001"), ("01", "r3", 200, 5, "01000"),
    ("01", "r4", 200, 5, "01002"), ("01", "r5", 300, 1, "01003"), ("01", "r6", 300, None, "01000"),
    ("01", "r7", 400, 1, "01004"), ("01", "r8", None, 1, "01005"), ("46", "r1", 100, 9, "57001"),
]
BUILDING = [  # state, row_id, number, land use
    ("01", "r1", 1, "RR101"), ("01", "r2", 1, "RR101"), ("01", "r2", 2, "RR999"), ("01", "r3", 1, "RR104"),
    ("01", "r4", 1, "RR106"), ("01", "r5", 1, "RR120"), ("01", "r6", 1, "RR101"), ("01", "r7", 1, "RR102"),
    ("01", "r8", 1, "RR101"), ("46", "r1", 1, "RR101"),
]
AREA = [  # state, row_id, number, kind, square feet
    ("01", "r2", 1, "BAL", 1500.0), ("01", "r2", 1, "BAT", 1800.0), ("01", "r2", 1, "BAG", None),
    ("01", "r2", 1, "XXX", 9999.0), ("01", "r4", 1, "BAL", None), ("01", "r5", 1, "BLF", 900.0),
    ("01", "r8", 1, "BAL", 700.0), ("46", "r1", 1, "BAL", 2200.0),
]
LINKS = [  # state, trans, sequence, load, parcel
    ("01", 1, 1, 2, 100), ("01", 1, 1, 1, 200), ("01", 2, 1, 1, 100), ("01", 3, 1, 1, 200), ("01", 4, 1, 1, 200),
    ("01", 4, 2, 1, 300), ("01", 5, 2, 1, 300), ("01", 6, 1, 1, 300), ("01", 7, None, 1, 300),
    ("01", 8, 1, 1, None), ("01", 9, 1, 1, 400), ("46", 4, 1, 1, 100),
]
TRANSACTIONS = [  # state, trans, load, class, price
    ("01", 1, 9, "D", 100000), ("01", 1, 10, "D", 110000), ("01", 2, 1, "M", None), ("01", 3, 1, "H", 250000),
    ("01", 4, 1, "D", 900000), ("01", 5, 1, "D", 50000), ("01", 6, 1, "D", 60000), ("01", 6, 2, "X", 60000),
    ("01", 7, 1, "F", 70000), ("01", 8, 1, "D", 80000), ("01", 9, 1, "D", 90000), ("46", 4, 1, "D", 10000000),
]
EXPECTED = {  # state, parcel, trans, row_id, number, zip, price, square feet
    ("01", 100, 1, "r2", 1, "01001", 110000.0, 1800.0),
    ("01", 100, 1, "r2", 2, "01001", 110000.0, None),
    ("01", 100, 2, "r2", 1, "01001", None, 1800.0),
    ("01", 100, 2, "r2", 2, "01001", None, None),
    ("01", 200, 3, "r4", 1, "01002", 250000.0, None),
    ("01", 300, 7, "r5", 1, "01003", 70000.0, 900.0),
    ("46", 100, 4, "r1", 1, "57001", 10000000.0, 2200.0),
}
NULL_SAFE_EXTRA = ("01", None, 8, "r8", 1, "01005", 80000.0, 700.0)


def _frame(spark, like, names, rows):
    """Rows given for ``names``, every other stored column null, line_no = position."""
    schema = like.schema
    full = []
    for i, r in enumerate(rows, start=1):
        values = dict(zip(names, r))
        values.setdefault("line_no", i)
        full.append(tuple(values.get(f.name) for f in schema.fields))
    fixed = [
        tuple(Decimal(v) if v is not None and f.dataType.typeName() == "decimal" else v for v, f in zip(row, schema.fields))
        for row in full
    ]
    return spark.createDataFrame(fixed, schema)


@pytest.fixture(scope="module")
def tables(spark, small):
    names = ("assessor_main", "assessor_building", "assessor_area", "transfer_property", "transfer_main")
    like = {n: read_table(spark, small, n) for n in names}
    return {
        "assessor_main": _frame(spark, like["assessor_main"], ["state_fips", "row_id", "import_parcel_id", "load_id", "property_zip"], MAIN),
        "assessor_building": _frame(spark, like["assessor_building"], ["state_fips", "row_id", "building_or_improvement_number", "property_land_use_stnd_code"], BUILDING),
        "assessor_area": _frame(spark, like["assessor_area"], ["state_fips", "row_id", "building_or_improvement_number", "building_area_stnd_code", "building_area_sq_ft"], AREA),
        "transfer_property": _frame(spark, like["transfer_property"], ["state_fips", "trans_id", "property_sequence_number", "load_id", "import_parcel_id"], LINKS),
        "transfer_main": _frame(spark, like["transfer_main"], ["state_fips", "trans_id", "load_id", "data_class_stnd_code", "sales_price_amount"], TRANSACTIONS),
    }


def _rows(df):
    cols = ["state_fips", "import_parcel_id", "trans_id", "row_id", "building_or_improvement_number", "property_zip", "sales_price_amount", "sqfeet"]
    return {tuple(norm(v) for v in r) for r in df.select(*cols).collect()}


def test_golden_hedonics(tables):
    out = h.hedonics(tables)
    assert out.count() == len(EXPECTED)
    assert _rows(out) == EXPECTED


def test_golden_hedonics_null_safe(tables):
    out = h.hedonics(tables, null_safe=True)
    assert _rows(out) == EXPECTED | {NULL_SAFE_EXTRA}


def _deliver(tables, layout, root):
    """The golden tables as delivered text files, a folder for each state."""
    fields = layout_fields(layout)
    for (folder, file), kind in DELIVERED_FILES.items():
        for row in tables[TYPED_TABLE_OF[kind]].collect():
            values = [row[name] if name in row else None for name in fields[kind]]
            target = root / row["state_fips"] / folder / file
            target.parent.mkdir(parents=True, exist_ok=True)
            with target.open("a", newline="") as out:
                out.write("|".join("" if v is None else str(v) for v in values) + "\n")


def test_golden_rows_from_text_files_by_state(spark, small, tables, tmp_path):
    """All states are stored; one is delivered anew without sales and refreshed alone; one has no files."""
    layout, stored = read_table(spark, small, "file_layout"), str(tmp_path / "stored")
    _deliver(tables, layout, tmp_path / "first")
    missing = ingest.refresh_states(spark, str(tmp_path / "first"), layout, ["01", "46", "72"], str(tmp_path / "work"), stored)
    assert missing == ["72"] and _rows(read_by_state(spark, stored)) == EXPECTED
    empty = {**tables, "transfer_main": tables["transfer_main"].where("state_fips != '46'")}
    _deliver(empty, layout, tmp_path / "second")
    ingest.refresh_states(spark, str(tmp_path / "second"), layout, ["46"], str(tmp_path / "again"), stored)
    assert _rows(read_by_state(spark, stored)) == {row for row in EXPECTED if row[0] == "01"}
