"""Rules that delivered columns obey: which of them determine others, and the records that break the rule.

All determinants are judged together, in passes over one hash per value. The
first counts the rows whose determinant values repeat, which are all that a rule
can speak of. Two columns repeat together on no more rows than either alone, so
pairs with a nearly unique column are not even counted. The next passes look at a
small part of the determinant values, then at a larger one: a rule that shows too
many exceptions there has too many altogether, so only the few that may still
hold are counted in full. Two different values pass for one if their 64-bit
hashes are equal.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from parcelflow.sources.staging import stage_shared

#: A rule: the places of its one (given twice) or two determinant columns, and of the dependent one.
Rule = tuple[int, int, int]
#: The two places of a determinant.
Side = tuple[int, int]

#: Least share of all rows that a rule must speak of, and greatest share of those that may break it, in percent.
LEAST_ROWS, MOST_EXCEPTIONS = 10, 1
#: One in so many determinant values is looked at before the others, in turn.
LOOKS = (64, 16, 4)


def value_of(place: Column) -> Column:
    return F.get("hashes", place)


def judged(rows: DataFrame, rules: Sequence[Rule], one_in: int = 1) -> DataFrame:
    """``rows`` once for each of ``rules`` whose columns they fill, with the hashes ``key`` and ``value`` of its two sides."""
    dependents: dict[tuple[int, int], list[int]] = {}
    for a, b, c in rules:
        dependents.setdefault((a, b), []).append(c)
    sides = F.array(*(F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"), F.lit(c).alias("all_c")) for (a, b), c in dependents.items()))
    out = rows.withColumn("_side", F.explode(sides)).select("*", "_side.*")
    out = out.where(value_of(F.col("a")).isNotNull() & value_of(F.col("b")).isNotNull())
    out = out.withColumn("key", F.xxhash64(value_of(F.col("a")), value_of(F.col("b")))).where(F.pmod("key", F.lit(one_in)) == 0)
    out = out.withColumn("c", F.explode("all_c")).withColumn("value", value_of(F.col("c")))
    return out.where("value is not null").drop("_side", "all_c")


def by_key(rows: DataFrame, rules: Sequence[Rule], one_in: int = 1) -> DataFrame:
    """For each rule and determinant value on two rows or more: the rows, those with the commonest value, and that value."""
    counts = judged(rows, rules, one_in).groupBy("a", "b", "c", "key", "value").agg(F.count(F.lit(1)).alias("n"))
    most = F.max(F.struct("n", "value")).alias("most")
    return counts.groupBy("a", "b", "c", "key").agg(F.sum("n").alias("n"), most).where("n > 1")


def rule_counts(rows: DataFrame, rules: Sequence[Rule], one_in: int = 1) -> dict[Rule, tuple[int, int]]:
    """Rows and exceptions of each rule that any row speaks of; there are never more than rules."""
    if not rules:
        return {}
    sums = by_key(rows, rules, one_in).groupBy("a", "b", "c").agg(F.sum("n").alias("n"), F.sum(F.col("n") - F.col("most.n")).alias("exceptions"))
    return {(r.a, r.b, r.c): (r.n, r.exceptions) for r in sums.collect()}


def repeated(rows: DataFrame, sides: Sequence[Side], total: int) -> dict[Side, int]:
    """Those of ``sides`` whose values repeat on enough rows for a rule, with the number of these rows."""
    if not sides:
        return {}
    counts = judged(rows, [(a, b, a) for a, b in sides]).groupBy("a", "b", "key").agg(F.count(F.lit(1)).alias("n"))
    sums = counts.where("n > 1").groupBy("a", "b").agg(F.sum("n").alias("n")).collect()
    return {(r.a, r.b): r.n for r in sums if 100 * r.n >= LEAST_ROWS * total}


def holding(rows: DataFrame, rules: Sequence[Rule], sides: Mapping[Side, int], total: int) -> dict[Rule, tuple[int, int]]:
    """Those of ``rules`` that hold, with their rows and exceptions; ``sides`` are the ``repeated`` ones."""
    rules = [rule for rule in rules if rule[:2] in sides]
    for one_in in LOOKS:
        seen = rule_counts(rows, rules, one_in)
        rules = [rule for rule in rules if 100 * seen.get(rule, (0, 0))[1] <= MOST_EXCEPTIONS * sides[rule[:2]]]
    counts = rule_counts(rows, rules)
    return {rule: (n, e) for rule, (n, e) in counts.items() if 100 * n >= LEAST_ROWS * total and 100 * e <= MOST_EXCEPTIONS * n}


def column_rules(records: DataFrame, columns: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """The rules among ``columns`` of ``records``, and the records that break them.

    A rule says that rows equal in its one or two determinant columns are equal
    in the dependent one. It is judged on rows without nulls in these columns
    whose determinant values occur twice or more. Two columns are no determinant
    of what one of them determines alone. Exceptions are the fewest rows whose
    removal makes the rule hold everywhere; of equally common values the one with
    the greatest hash counts as right.
    """
    columns = sorted(columns)
    hashes = F.array(*(F.when(F.col(name).isNotNull(), F.xxhash64(name)) for name in columns))
    hashed = stage_shared(records.select(F.struct("*").alias("record"), hashes.alias("hashes")), "hashed_columns", None)
    rows, total, places = hashed.select("hashes"), hashed.count(), range(len(columns))

    alone = repeated(rows, [(a, a) for a in places], total)
    found = holding(rows, [(a, a, c) for a in places for c in places if a != c], alone, total)
    pairs = [(a, b) for a, b in combinations(places, 2) if (a, a) in alone and (b, b) in alone]
    wide = [(a, b, c) for a, b in pairs for c in places if c not in (a, b) and (a, a, c) not in found and (b, b, c) not in found]
    found |= holding(rows, wide, repeated(rows, list(dict.fromkeys(rule[:2] for rule in wide)), total), total)

    def names(a: int, b: int) -> str:
        return ",".join(dict.fromkeys((columns[a], columns[b])))

    spark = records.sparkSession
    told = [(a, b, c, names(a, b), columns[c], *counts) for (a, b, c), counts in found.items()]
    rules = spark.createDataFrame(told, "a int, b int, c int, determinant string, dependent string, n_rows long, n_exceptions long")
    broken = [rule for rule, (_, exceptions) in found.items() if exceptions]
    if not broken:
        none = records.limit(0).select(F.lit("").alias("determinant"), F.lit("").alias("dependent"), F.struct("*").alias("record"))
        return rules.drop("a", "b", "c"), none
    right = by_key(rows, broken).where("n > most.n").select("a", "b", "c", "key", F.col("most.value").alias("right"))
    exceptions = judged(hashed, broken).join(right, ["a", "b", "c", "key"]).where("value != right")
    exceptions = exceptions.join(rules, ["a", "b", "c"]).select("determinant", "dependent", "record")
    return rules.drop("a", "b", "c"), exceptions


def parcel_rule_columns(parcels: DataFrame) -> list[str]:
    """The parcel id and every text column of the assessor's records but the row's own id."""
    texts = [field.name for field in parcels.schema if isinstance(field.dataType, StringType) and field.name != "row_id"]
    return ["import_parcel_id", *texts]


def parcel_column_rules(tables: Mapping[str, DataFrame]) -> tuple[DataFrame, DataFrame]:
    """``column_rules`` of the assessor's parcel records."""
    parcels = tables["assessor_main"]
    return column_rules(parcels, parcel_rule_columns(parcels))
