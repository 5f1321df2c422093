"""Column expressions shared by the corpus operators; all run inside the JVM."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feewise.session import job_folder

# A word is a maximal run of characters other than space, tab, line feed, vertical
# tab, form feed and carriage return.
WORD = r"[^\x20\x09-\x0D]+"

SPAN = "array<struct<kind:string,start:bigint,end:bigint,value:string>>"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row.

    Inside a lambda a plain reference to a projected column can be replaced by the
    expression behind it and then runs once per array element; a lambda variable can't.
    """
    return F.get(F.transform(F.array(value), body), F.lit(0))


def running_starts(lengths: Column) -> Column:
    """Start offset of every element: the sum of the lengths before it.

    Works on blocks of about the square root of the array's size, since appending to an
    array copies it.
    """

    def prefix(parts: Column) -> Column:
        start = F.struct(F.lit(0).cast("bigint").alias("total"), F.array().cast("array<bigint>").alias("starts"))
        return F.aggregate(
            parts, start,
            lambda a, n: F.struct((a["total"] + n).alias("total"), F.concat(a["starts"], F.array(a["total"])).alias("starts")),
            lambda a: a["starts"])

    def blocks(values: Column) -> Column:
        size = F.ceil(F.sqrt(F.size(values))).cast("int")
        return let(
            F.transform(F.sequence(F.lit(0), F.floor((F.size(values) - 1) / size).cast("int")),
                        lambda b: F.slice(values, b * size + 1, size)),
            lambda parts: let(
                prefix(F.transform(parts, lambda p: F.aggregate(p, F.lit(0).cast("bigint"), lambda a, n: a + n))),
                lambda offsets: F.flatten(F.transform(
                    parts, lambda p, b: F.transform(prefix(p), lambda s: s + F.get(offsets, b))))))

    return let(F.transform(lengths, lambda n: n.cast("bigint")),
               lambda v: F.when(F.size(v) == 0, F.array().cast("array<bigint>")).otherwise(blocks(v)))


def regex_spans(text: Column, pattern: str, kind: str, maybe: Column | None = None) -> Column:
    """Leftmost non-overlapping matches of ``pattern`` with code-point offsets, end exclusive.

    ``maybe`` is a cheap test that holds for every text with a match; other texts skip
    the regular expression. The pattern must not match the empty string.
    """
    none = F.array().cast(SPAN)

    def located(found: Column) -> Column:
        gaps = F.split(text, pattern, -1)
        return let(
            running_starts(F.transform(F.arrays_zip(gaps.alias("gap"), found.alias("hit")),
                                       lambda z: F.length(z["gap"]) + F.coalesce(F.length(z["hit"]), F.lit(0)))),
            # A gap comes before its match, so the match ends where the next gap starts.
            lambda starts: F.transform(found, lambda hit, i: F.struct(
                F.lit(kind).alias("kind"), (F.get(starts, i + 1) - F.length(hit)).alias("start"),
                F.get(starts, i + 1).alias("end"), hit.alias("value"))))

    spans = let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
                lambda found: F.when(F.size(found) == 0, none).otherwise(located(found)))
    if maybe is not None:
        spans = F.when(maybe, spans).otherwise(none)
    return F.coalesce(spans, none)


def span_text(spans: Column, kinds: list[str]) -> Column:
    """Spans as ``kind:start:end``, comma-joined, by start and then by place in ``kinds``."""
    rank = F.array(*[F.lit(k) for k in kinds])
    keyed = F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), F.array_position(rank, s["kind"]).alias("rank"), s["end"].alias("end"), s["kind"].alias("kind")))
    return F.array_join(
        F.transform(F.array_sort(keyed), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def masked(text: Column, spans: Column, mask: str) -> Column:
    """``text`` with every stretch covered by ``spans`` replaced by ``mask``."""
    start = F.struct(F.lit(0).cast("bigint").alias("end"), F.array().cast("array<struct<a:bigint,b:bigint>>").alias("gaps"))
    ordered = F.sort_array(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"))))
    # Texts between the covered stretches; a span that starts inside an earlier one only lengthens it.
    gaps = F.aggregate(ordered, start, lambda a, s: F.struct(
        F.greatest(a["end"], s["end"]).alias("end"),
        F.when((s["start"] < a["end"]) & (F.size(a["gaps"]) > 0), a["gaps"]).otherwise(
            F.concat(a["gaps"], F.array(F.struct(a["end"].alias("a"), s["start"].alias("b"))))).alias("gaps")))

    def piece(g: Column) -> Column:
        return F.substring(text, (g["a"] + 1).cast("int"), (g["b"] - g["a"]).cast("int"))

    rest = let(gaps, lambda g: F.concat(
        F.array_join(F.transform(g["gaps"], piece), mask), F.lit(mask),
        F.substring(text, (g["end"] + 1).cast("int"), F.length(text))))
    return F.when(F.size(spans) == 0, text).otherwise(rest)


def count_kind(spans: Column, kind: str) -> Column:
    """Number of spans of one kind."""
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("bigint")


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores in front until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """One corpus table of ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{table}.parquet")


def settled(df: DataFrame) -> DataFrame:
    """``df`` written as a table to the shared checkpoint folder and read back.

    Later jobs then survive lost executors without computing ``df`` again. The folder lies
    under the session's ``spark.checkpoint.dir``; only where that is unset a local session
    gets a fresh temporary one.
    """
    path = job_folder(df.sparkSession, "step")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _with_source(df: DataFrame, columns: Callable[[Column], dict[str, Column]]) -> DataFrame:
    """``df`` with columns made from each row's file and place there; a table not read from files is written first."""

    def placed(rows: DataFrame) -> DataFrame:
        return rows.withColumns(columns(rows.metadataColumn("_metadata")))

    try:
        return placed(df)
    except AnalysisException:
        return placed(settled(df))


def with_row_keys(df: DataFrame, name: str) -> DataFrame:
    """``df`` with a text column that names every row alike whenever it is read: its file and place there.

    A table that doesn't come from files is written first.
    """
    return _with_source(df, lambda source: {name: F.concat_ws("-", F.hex(F.xxhash64(source["file_path"])), source["row_index"])})


def with_bitmap_places(df: DataFrame, block: str, bit: str) -> DataFrame:
    """``df`` with each row's place in a set of bitmaps: a block of neighbouring rows of one file, and a bit there."""
    return _with_source(df, lambda source: {
        block: F.struct(F.xxhash64(source["file_path"]).alias("file"), F.bitmap_bucket_number(source["row_index"] + 1).alias("part")),
        bit: F.bitmap_bit_position(source["row_index"] + 1)})


def has_bit(bitmap: Column, bit: Column) -> Column:
    """Whether ``bit`` is set in a bitmap made by ``bitmap_construct_agg``; false for a null bitmap."""
    byte = F.conv(F.hex(F.substring(bitmap, (F.floor(bit / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    return F.coalesce(F.getbit(byte, (bit % 8).cast("int")) == 1, F.lit(False))
