"""Rules among columns against a plain count of every rule."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from parcelflow.plans import rules
from parcelflow.sources.tables import load_tables


def plainly(rows, columns):
    """``{(determinant, dependent): (rows, exceptions)}`` of the rules that hold."""
    found = {}
    for sides in [*combinations(sorted(columns), 1), *combinations(sorted(columns), 2)]:
        for dependent in columns:
            if dependent in sides or any((side, dependent) in found for side in sides):
                continue
            groups = defaultdict(Counter)
            for row in rows:
                key = tuple(row[side] for side in sides)
                if None not in key and row[dependent] is not None:
                    groups[key][row[dependent]] += 1
            groups = [g for g in groups.values() if g.total() > 1]
            n, exceptions = sum(g.total() for g in groups), sum(g.total() - max(g.values()) for g in groups)
            if n and 10 * n >= len(rows) and 100 * exceptions <= n:
                found[",".join(sides), dependent] = n, exceptions
    return found


def told(found):
    return {(r.determinant, r.dependent): (r.n_rows, r.n_exceptions) for r in found.collect()}


def test_planted_rules_and_their_exceptions(spark):
    """A code names its town; town and street together give the ward; some rows break this. Made up for the test."""
    draw = random.Random(4)
    rows = []
    for k in range(3000):
        code, street = draw.randrange(40), draw.randrange(12)
        town = "" if code == 3 else f"town {code // 2}"
        ward = f"{(code // 2 * 31 + street * 17) % 23}"
        rows.append([k, str(code), town, str(street), ward, draw.choice([None, "x"])])
    for k in (5, 600, 2000):
        rows[k][2] = "TOWN 1 "
    names = ["id", "code", "town", "street", "ward", "rare"]
    found, exceptions = rules.column_rules(spark.createDataFrame(rows, "id long, code string, town string, street string, ward string, rare string"), names)
    wanted = plainly([dict(zip(names, row, strict=True)) for row in rows], names)
    assert told(found) == wanted and ("code", "town") in wanted and ("code,street", "ward") in wanted
    broken = exceptions.where("determinant = 'code' and dependent = 'town'").select("record.id").collect()
    assert sorted(r.id for r in broken) == [5, 600, 2000]
    assert Counter((r.determinant, r.dependent) for r in exceptions.collect()) == {k: e for k, (_, e) in wanted.items() if e}


def test_parcel_records(spark, small):
    tables = load_tables(spark, small)
    columns = rules.parcel_rule_columns(tables["assessor_main"])
    assert told(rules.parcel_column_rules(tables)[0]) == plainly([r.asDict() for r in tables["assessor_main"].collect()], columns)


@pytest.mark.parametrize("rows", [[], [(None, None)] * 3, [("a", "b")]])
def test_nothing_to_tell(spark, rows):
    found, exceptions = rules.column_rules(spark.createDataFrame(rows, "a string, b string"), ["a", "b"])
    assert found.count() == exceptions.count() == 0


def test_pairs_with_a_nearly_unique_column_are_not_counted(spark, monkeypatch):
    asked, count = [], rules.judged
    monkeypatch.setattr(rules, "judged", lambda rows, some, *more: asked.extend(some) or count(rows, some, *more))
    rows = [(str(k), str(k % 5), str(k % 7)) for k in range(100)]
    found, _ = rules.column_rules(spark.createDataFrame(rows, "a string, b string, c string"), ["a", "b", "c"])
    assert found.count() == 0
    assert {rule[:2] for rule in asked} == {(0, 0), (1, 1), (2, 2), (1, 2)}
