"""The delivery dialect on hand-built lines.

The lines below are made up for the test: NUL characters, carriage returns,
quotes, ``NA`` and ragged lines stand in for damaged deliveries.
"""

from __future__ import annotations

from parcelflow.plans import ingest
from parcelflow.sources import delimited as d

LAYOUT = [
    ("assessor", "building_areas", "row_id", 1, "text"),
    ("assessor", "building_areas", "building_or_improvement_number", 2, "numeric"),
    ("assessor", "building_areas", "building_area_stnd_code", 3, "text"),
    ("assessor", "building_areas", "building_area_sq_ft", 4, "numeric"),
]
LAYOUT_SCHEMA = "dataset string, table_name string, field_name string, ordinal int, field_type string"
RAW_SCHEMA = "path string, line_no bigint, line string"
P = "44/assessor/BuildingAreas.txt"


def _raw(spark, lines):
    return spark.createDataFrame([(P, i + 1, s) for i, s in enumerate(lines)], RAW_SCHEMA)


def test_split_rules(spark):
    raw = _raw(spark, ['a|"b"|#c\\|', "x\x00y|NA||z\r", "", "\r", "na|NA |NA"])
    got = {r.line_no: r.fields for r in d.scan_delimited(raw).collect()}
    assert got == {
        1: ["a", '"b"', "#c\\", None],
        2: ["xy", None, None, "z"],
        5: ["na", "NA ", None],
    }


def test_bind_types_and_quarantine(spark, tmp_path):
    layout = spark.createDataFrame(LAYOUT, LAYOUT_SCHEMA)
    raw = _raw(spark, ["r1|1|BAL|1200.5", "r2|2|BAT", "r3|x|BAL|10", "r4|1|BAL|10|extra", "r5||NA|"])
    bound = d.scan_with_layout(raw, layout, "assessor", "building_areas")
    got = {r.line_no: (r.row_id, r.building_or_improvement_number, r.building_area_sq_ft) for r in bound.collect()}
    assert got == {1: ("r1", 1, 1200.5), 5: ("r5", None, None)}
    bad = {(r.line_no, r.n_fields, r.n_expected) for r in ingest.quarantine_raw_lines(raw, layout, str(tmp_path / "out")).collect()}
    assert bad == {(2, 3, 4), (4, 5, 4)}


def test_inferred_types(spark):
    layout = spark.createDataFrame(LAYOUT, LAYOUT_SCHEMA)
    raw = _raw(spark, ["007|1|BAL|12", "8|2|BAT|1e3", "9||NA|"])
    got = {r.field_name: r.inferred_type for r in d.scan_inferred(raw, layout).collect()}
    assert got == {
        "row_id": "bigint",
        "building_or_improvement_number": "bigint",
        "building_area_stnd_code": "string",
        "building_area_sq_ft": "double",
    }
    read = d.read_with_inferred_types(raw, layout, "assessor", "building_areas")
    assert [t for _, t in read.dtypes[2:]] == ["bigint", "bigint", "string", "double"]
    assert sorted(tuple(r)[1:] for r in read.collect()) == [(1, 7, 1, "BAL", 12.0), (2, 8, 2, "BAT", 1000.0), (3, 9, None, None, None)]


def test_number_with_a_second_carriage_return_is_none(spark, tmp_path):
    """One carriage return ends a line; another one before it is part of the last field."""
    layout = spark.createDataFrame(LAYOUT, LAYOUT_SCHEMA)
    raw = _raw(spark, ["r1|1|BAL|12\r\r", "r2|2|BAL|12\r"])
    assert [r.row_id for r in d.scan_with_layout(raw, layout, "assessor", "building_areas").collect()] == ["r2"]
    types = {r.field_name: r.inferred_type for r in d.scan_inferred(raw, layout).collect()}
    assert types["building_area_sq_ft"] == "string"
    bad = ingest.ingest_raw_files(raw, layout, str(tmp_path / "out"))["quarantine"].collect()
    assert [(r.line_no, r.reason, r.line) for r in bad] == [(1, "unparsable value", "r1|1|BAL|12\r\r")]


def test_limit_rows_per_file(spark):
    rows = [(P, i, f"l{i}") for i in range(1, 8)] + [("44/assessor/Main.txt", i, "m") for i in range(1, 3)]
    raw = spark.createDataFrame(rows, RAW_SCHEMA).repartition(3)
    got = sorted((r.path, r.line_no) for r in d.limit_rows(raw, 3).collect())
    assert got == sorted([(P, 1), (P, 2), (P, 3), ("44/assessor/Main.txt", 1), ("44/assessor/Main.txt", 2)])
    assert d.limit_rows(raw, -1).count() == 9


def test_text_files_round_trip_with_line_numbers(spark, small, tmp_path):
    """Delivered lines written as files and read back in many small splits keep their numbers."""
    from collections import defaultdict

    from parcelflow.sources.tables import read_table

    raw = read_table(spark, small, "raw_lines")
    by_file = defaultdict(dict)
    for r in raw.collect():
        by_file[r.path][r.line_no] = r.line
    for path, lines in by_file.items():
        assert sorted(lines) == list(range(1, len(lines) + 1))
        target = tmp_path / path
        target.parent.mkdir(parents=True, exist_ok=True)
        target.write_bytes(("\n".join(lines[i] for i in sorted(lines)) + "\n").encode("utf-8"))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2048")
    try:
        back = d.lines_from_text(spark, str(tmp_path))
        got = sorted((r.path, r.line_no, r.line) for r in back.collect())
        assert back.rdd.getNumPartitions() > 4
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    want = sorted((p, i, s) for p, lines in by_file.items() for i, s in lines.items())
    assert got == want


def test_dialect_from_a_delivered_file(spark, tmp_path):
    """Bytes as a delivery writes them (made up for the test), read from disk and bound to a layout."""
    folder = tmp_path / "44" / "assessor"
    folder.mkdir(parents=True)
    body = b'1|"q|#r\n#4|O\'N|\\\n1|\x00x|a\x00b\n1||NA\r\n2| x |\n\n2|a\n3|a|b|c\n'
    (folder / "BuildingAreas.txt").write_bytes(body)
    layout = spark.createDataFrame(
        [("assessor", "building_areas", name, i + 1, "text") for i, name in enumerate(["row_id", "building_area_stnd_code", "county"])],
        LAYOUT_SCHEMA,
    )
    raw = d.lines_from_text(spark, str(tmp_path))
    bound = d.scan_with_layout(raw, layout, "assessor", "building_areas")
    got = {r.line_no: (r.row_id, r.building_area_stnd_code, r.county) for r in bound.collect()}
    assert got == {
        1: ("1", '"q', "#r"),
        2: ("#4", "O'N", "\\"),
        3: ("1", "x", "ab"),
        4: ("1", None, None),
        5: ("2", " x ", None),
    }
    bad = {(r.line_no, r.n_fields) for r in ingest.quarantine_raw_lines(raw, layout, str(tmp_path / "out")).collect()}
    assert bad == {(7, 2), (8, 4)}
