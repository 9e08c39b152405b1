"""Parcels found again under new numbers. All addresses are made up."""

from __future__ import annotations

from parcelflow.plans.renumbering import COMPARED, matched_parcels

SCHEMA = "state_fips string, import_parcel_id long, " + ", ".join(f"{c} {'double' if c.endswith('itude') else 'string'}" for c in COMPARED)


def home(number, house, street="Elm", lat=40.1, zip_code="12345", unit=None, state="01"):
    known = {
        "fips": "01001", "property_house_number": house, "property_street_name": street, "property_address_latitude": lat,
        "property_address_longitude": None if lat is None else -80.0, "property_zip": zip_code, "property_address_unit_number": unit,
    }
    return (state, number, *(known.get(c) for c in COMPARED))


def test_pairs(spark):
    old = [home(k, str(k)) for k in range(1, 7)] + [home(7, "7", state="02"), home(8, None, None, None), home(None, "99")]
    old += [home(20, "20", unit="A"), home(21, "20", unit="B"), home(30, "30"), home(31, "30"), home(40, "40", "oak  street ")]
    new = [
        home(101, "1"), home(102, "2", lat=None), home(103, None), home(104, "4", None), home(105, "5", zip_code=None),
        home(106, "66"), home(107, "7"), home(108, None, None, None), home(120, "20", unit="A"), home(121, "20", unit="B"),
        home(130, "30"), home(131, "30"), home(140, "40", "Oak Street", lat=40.1001),
    ]
    found = matched_parcels(spark.createDataFrame(old, SCHEMA), spark.createDataFrame(new, SCHEMA))
    pairs = {(r.state_fips, r.old_parcel_id, r.new_parcel_id) for r in found.collect()}
    certain = {("01", a, b) for a, b in ((1, 101), (2, 102), (4, 104), (5, 105), (20, 120), (21, 121), (40, 140))}
    assert certain <= pairs and found.count() == len(pairs)
    # A house without a number is one of several in the street; 6 and 66 differ; 30 and 31 cannot be told apart.
    assert not {a for _, a, _ in pairs} & {7, 8, 30, 31} and not {b for _, _, b in pairs} & {106, 107, 108, 130, 131}


def test_no_parcels(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert matched_parcels(none, none).count() == 0
