"""Reading delivered pipe-delimited text files.

The dialect: one record per line, no header, ``|`` between fields, no quotes
or escapes (quotes, ``#`` and backslashes are data), NUL characters to be
deleted, an optional trailing carriage return, empty or ``NA`` fields missing.
Spark's CSV reader keeps NULs and can skip the field-count check once columns
are pruned, so lines are read as text and split with built-in expressions.

The input is a DataFrame of ``path, line_no, line`` (``raw_lines``), with
``path = <state_fips>/<assessor|transaction>/<File>.txt``; ``lines_from_text``
builds one from text files. A file layout table (``dataset, table_name,
field_name, ordinal, field_type``) names the fields; it is schema, not data,
so it is read to the Spark driver (with a size check) to build typed projections.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelflow.functions.codes import DELIVERED_FILES, STATE, declared_type

# A layout larger than this is not a file layout.
MAX_LAYOUT_ROWS = 10_000

INT_PATTERN = r"^[+-]?[0-9]+\z"
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
FLOAT_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def clean_line(line: Column) -> Column:
    """Delete NUL characters, then one trailing carriage return."""
    return F.regexp_replace(F.regexp_replace(line, "\\x00", ""), "\\r\\z", "")


def split_fields(text: Column) -> Column:
    """Split on ``|`` keeping trailing empty fields; empty and ``NA`` become null."""
    parts = F.split(text, "\\|", -1)
    return F.transform(parts, lambda x: F.when((x == "") | (x == "NA"), F.lit(None)).otherwise(x))


def file_columns(path: Column) -> list[Column]:
    """``state_fips``, ``dataset`` and ``table_name`` of a delivered path."""
    seg = F.split(path, "/")
    folder, name = seg.getItem(1), seg.getItem(2)
    dataset = F.lit(None).cast("string")
    table = F.lit(None).cast("string")
    for (f, n), (d, t) in DELIVERED_FILES.items():
        hit = (folder == f) & (name == n)
        dataset = F.when(hit, F.lit(d)).otherwise(dataset)
        table = F.when(hit, F.lit(t)).otherwise(table)
    return [seg.getItem(0).alias(STATE), dataset.alias("dataset"), table.alias("table_name")]


def scan_delimited(raw_lines: DataFrame) -> DataFrame:
    """One row per non-empty delivered line: ``path, line_no, fields``."""
    text = clean_line(F.col("line"))
    out = raw_lines.select("path", "line_no", text.alias("_text")).where(F.col("_text") != "")
    return out.select("path", "line_no", split_fields(F.col("_text")).alias("fields"))


def layout_fields(layout: DataFrame) -> dict[tuple[str, str], list[str]]:
    """Field names of each (dataset, table) in ordinal order, read to the Spark driver."""
    rows = layout.select("dataset", "table_name", "field_name", "ordinal").limit(MAX_LAYOUT_ROWS + 1).collect()
    if len(rows) > MAX_LAYOUT_ROWS:
        raise ValueError("file layout has more rows than any delivered file has fields")
    out: dict[tuple[str, str], dict[int, str]] = {}
    for r in rows:
        out.setdefault((r["dataset"], r["table_name"]), {})[r["ordinal"]] = r["field_name"]
    return {k: [v[i] for i in sorted(v)] for k, v in out.items()}


def parse_lines(raw_lines: DataFrame, layout: DataFrame) -> DataFrame:
    """Every non-empty line with its file, fields, field count and expected count."""
    text = clean_line(F.col("line"))
    lines = raw_lines.select("path", "line_no", "line", text.alias("_text")).where(F.col("_text") != "")
    lines = lines.select(
        "path", "line_no", "line", *file_columns(F.col("path")), split_fields(F.col("_text")).alias("fields")
    ).withColumn("n_fields", F.size("fields"))
    expected = F.lit(None).cast("int")
    for (dataset, table), fields in layout_fields(layout).items():
        expected = F.when((F.col("dataset") == dataset) & (F.col("table_name") == table), len(fields)).otherwise(expected)
    return lines.withColumn("n_expected", expected)


def typed_field(value: Column, spark_type: str) -> tuple[Column, Column]:
    """The field cast to ``spark_type`` and whether a present value failed to parse."""
    if spark_type == "string":
        return value, F.lit(False)
    if spark_type in ("int", "bigint"):
        cast = F.when(value.rlike(INT_PATTERN), value.try_cast(spark_type))
    elif spark_type == "double":
        cast = F.when(value.rlike(FLOAT_PATTERN), value.try_cast("double"))
    else:
        cast = F.when(value.rlike(DECIMAL_PATTERN), value.try_cast(spark_type))
    return cast, value.isNotNull() & cast.isNull()


def bind_table(parsed: DataFrame, dataset: str, table: str, fields: Sequence[str]) -> DataFrame:
    """Lines of one file kind as named, typed columns plus a ``_bad`` flag.

    Only lines with the layout's field count are bound; ``_bad`` marks a line
    where a present value does not parse as its declared type.
    """
    rows = parsed.where(
        (F.col("dataset") == dataset) & (F.col("table_name") == table) & (F.col("n_fields") == len(fields))
    )
    cols, bad = [], F.lit(False)
    for i, name in enumerate(fields):
        value, failed = typed_field(F.get(F.col("fields"), i), declared_type(name))
        cols.append(value.alias(name))
        bad = bad | failed
    return rows.select(STATE, "line_no", *cols, bad.alias("_bad"), "path", "line")


def scan_with_layout(raw_lines: DataFrame, layout: DataFrame, dataset: str, table: str) -> DataFrame:
    """Well-formed lines of one file kind as named, typed columns with state and line number."""
    fields = layout_fields(layout)[(dataset, table)]
    bound = bind_table(parse_lines(raw_lines, layout), dataset, table, fields)
    return bound.where(~F.col("_bad")).select(STATE, "line_no", *fields)


def scan_states(raw_lines: DataFrame, layout: DataFrame, states: DataFrame) -> DataFrame:
    """Per delivered file of the requested states: non-empty, parsed and rejected lines.

    ``states`` holds the requested ``state_fips`` values; a requested state
    with no files simply has no rows.
    """
    parsed = parse_lines(raw_lines, layout).join(states.select(STATE).distinct(), STATE, "left_semi")
    ok = F.col("n_fields") == F.col("n_expected")
    out = parsed.groupBy(STATE, "dataset", "table_name").agg(
        F.count(F.lit(1)).alias("n_lines"), F.count_if(ok).alias("n_parsed")
    )
    return out.withColumn("n_rejected", F.col("n_lines") - F.col("n_parsed"))


def scan_inferred(raw_lines: DataFrame, layout: DataFrame) -> DataFrame:
    """Infer bigint, double or string for every layout field from its values.

    One aggregate pass over the well-formed lines: per file kind and field
    position it counts present values, integer-looking ones within the 64-bit
    range and decimal-looking ones. No explode, so the intermediate data is a
    few rows however many lines there are.
    """
    fields = layout_fields(layout)
    width = max(len(v) for v in fields.values())
    parsed = parse_lines(raw_lines, layout).where(F.col("n_fields") == F.col("n_expected"))
    aggs = []
    for i in range(width):
        v = F.get(F.col("fields"), i)
        is_int = v.rlike(INT_PATTERN) & v.try_cast("bigint").isNotNull()
        aggs += [
            F.count(v).alias(f"p{i}"),
            F.count_if(is_int).alias(f"i{i}"),
            F.count_if(v.rlike(FLOAT_PATTERN)).alias(f"d{i}"),
        ]
    wide = parsed.groupBy("dataset", "table_name").agg(*aggs)
    stack = ", ".join(f"{i + 1}, p{i}, i{i}, d{i}" for i in range(width))
    long = wide.selectExpr("dataset", "table_name", f"stack({width}, {stack}) as (ordinal, n_present, n_int, n_dec)")
    joined = layout.select("dataset", "table_name", "field_name", "ordinal").join(
        long, ["dataset", "table_name", "ordinal"], "left"
    )
    present = F.coalesce(F.col("n_present"), F.lit(0))
    inferred = (
        F.when(present == 0, "string")
        .when(F.col("n_int") == present, "bigint")
        .when(F.col("n_dec") == present, "double")
        .otherwise("string")
    )
    return joined.select("dataset", "table_name", "field_name", F.col("ordinal").cast("int"), inferred.alias("inferred_type"))


def read_with_inferred_types(raw_lines: DataFrame, layout: DataFrame, dataset: str, table: str) -> DataFrame:
    """Well-formed lines of one file kind as named columns, each of the type that all its values have."""
    fields = layout_fields(layout)[(dataset, table)]
    kind = (F.col("dataset") == dataset) & (F.col("table_name") == table)
    types = {row.field_name: row.inferred_type for row in scan_inferred(raw_lines, layout).where(kind).collect()}
    lines = parse_lines(raw_lines, layout).where(kind & (F.col("n_fields") == len(fields)))
    columns = [typed_field(F.get("fields", F.lit(i)), types[name])[0].alias(name) for i, name in enumerate(fields)]
    return lines.select(STATE, "line_no", *columns)


def limit_rows(raw_lines: DataFrame, n: int) -> DataFrame:
    """The first ``n`` lines of every delivered file (``n = -1`` keeps all).

    ``row_number() <= n`` is planned with a partial group limit, so each map
    task forwards at most ``n`` lines per file to the shuffle.
    """
    if n < 0:
        return raw_lines
    w = Window.partitionBy("path").orderBy("line_no")
    return raw_lines.withColumn("_n", F.row_number().over(w)).where(F.col("_n") <= n).drop("_n")


def delivered_folders(spark: SparkSession, root: str) -> list[str]:
    """Names of the folders under ``root``, one for each delivered state."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root)
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [entry.getPath().getName() for entry in files.listStatus(folder) if entry.isDirectory()]


def lines_from_text(spark: SparkSession, root: str, states: Sequence[str] = ()) -> DataFrame:
    """Delivered text files under ``root`` as ``path, line_no, line``; those of all states if none are named.

    ``path`` is relative to ``root``. Files are read with the splittable line
    reader, so a large file spreads over many tasks. Lines end at ``\\n`` only;
    carriage returns and NUL characters stay in place for ``clean_line``.

    The line reader gives no row index, so ``line_no`` is rebuilt from the
    splits: within a split, rows come in file order and carry consecutive
    ``monotonically_increasing_id`` values; a small aggregate counts each
    split's lines, and a window over the splits of a file (one row per split,
    a few per gigabyte) turns the counts into offsets.
    """
    files = spark.read.option("lineSep", "\n").text([f"{root.rstrip('/')}/{state}/*/*.txt" for state in states or ("*",)])
    rel = F.regexp_extract(F.col("_metadata.file_path"), r"([^/]+/[^/]+/[^/]+\.txt)$", 1)
    lines = files.select(
        rel.alias("path"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_id"),
        F.col("value").alias("line"),
    )
    splits = lines.groupBy("path", "_block").agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    numbered = lines.join(splits.select("path", "_block", "_first", "_offset"), ["path", "_block"], "inner")
    line_no = F.col("_offset") + (F.col("_id") - F.col("_first")) + 1
    return numbered.select("path", line_no.cast("long").alias("line_no"), "line")
