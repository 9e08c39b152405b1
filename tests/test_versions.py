"""Version choice on hand-built rows: ties, unknown versions, null keys, states."""

from __future__ import annotations

from parcelflow.operators.versions import latest
from parcelflow.plans import hedonics as h

SCHEMA = "state_fips string, import_parcel_id bigint, load_id bigint, line_no bigint, tag string"
ROWS = [
    ("06", 1, 10, 1, "old"),
    ("06", 1, 12, 2, "new"),
    ("06", 1, 12, 3, "new-later-line"),  # tie on load_id: the later line wins
    ("06", 2, None, 9, "unknown"),  # a null version loses to any number
    ("06", 2, 1, 1, "known"),
    ("06", None, 5, 1, "null-a"),  # null ids form one group per state
    ("06", None, 7, 2, "null-b"),
    ("07", 1, 1, 1, "other-state"),  # same id in another state is another parcel
    ("07", 3, None, 4, "only-unknown"),
    ("07", 3, None, 8, "only-unknown-later"),
]


def test_latest_rules(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    got = {(r.state_fips, r.import_parcel_id): r.tag for r in latest(df, ["import_parcel_id"]).collect()}
    assert got == {
        ("06", 1): "new-later-line",
        ("06", 2): "known",
        ("06", None): "null-b",
        ("07", 1): "other-state",
        ("07", 3): "only-unknown-later",
    }


def test_latest_is_idempotent_and_order_free(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    once = latest(df, ["import_parcel_id"])
    twice = latest(once, ["import_parcel_id"])
    shuffled = latest(df.repartition(5).orderBy("tag"), ["import_parcel_id"])
    def tags(df):
        return sorted(r.tag for r in df.collect())

    assert tags(once) == tags(twice) == tags(shuffled)


def test_filter_follows_version_choice(spark):
    """A newer record of another class removes a transaction rather than reviving an older one."""
    links = spark.createDataFrame(
        [("06", 100, 1, 1, 5, 1), ("06", 200, 1, 1, 6, 2)],
        "state_fips string, trans_id bigint, property_sequence_number int, load_id bigint, import_parcel_id bigint, line_no bigint",
    )
    cols = (
        "state_fips string, trans_id bigint, load_id bigint, line_no bigint, data_class_stnd_code string, "
        "recording_date string, document_date string, signature_date string, effective_date string, "
        "sales_price_amount decimal(19,4), loan_amount decimal(19,4), sales_price_amount_stnd_code string, "
        "loan_amount_stnd_code string, document_type_stnd_code string, partial_interest_transfer_stnd_code string, "
        "intra_family_transfer_flag string, transfer_tax_exempt_flag string, property_use_stnd_code string, "
        "assessment_land_use_stnd_code string, occupancy_status_stnd_code string"
    )
    blank = (None,) * 15
    main = spark.createDataFrame(
        [("06", 100, 1, 1, "D") + blank, ("06", 100, 2, 2, "X") + blank, ("06", 200, 1, 3, "D") + blank], cols
    )
    clean = h.clean_transactions({"transfer_property": links, "transfer_main": main})
    assert [r.trans_id for r in clean.collect()] == [200]


def test_single_parcel_links_rules(spark):
    schema = "state_fips string, trans_id bigint, property_sequence_number int, load_id bigint, import_parcel_id bigint, line_no bigint"
    rows = [
        ("06", 1, 1, 1, 10, 1),
        ("06", 1, 2, 1, 11, 2),  # two parcels: the transaction goes
        ("06", 2, 2, 1, 12, 3),  # a lone number 2 goes too
        ("06", 3, None, 1, 13, 4),  # numbers 1 and null stay
        ("06", 3, 1, 1, 13, 5),
        ("07", 1, 1, 1, 20, 6),  # same id in another state is untouched
    ]
    out = h.single_parcel_links({"transfer_property": spark.createDataFrame(rows, schema)})
    got = {(r.state_fips, r.trans_id, r.property_sequence_number) for r in out.collect()}
    assert got == {("06", 3, None), ("06", 3, 1), ("07", 1, 1)}
