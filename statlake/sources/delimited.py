"""Comma-separated records held as raw text lines, one row per line.

Files are parsed with their own header (line 1), so files whose columns
come in a different order or in upper case still map by name.  Parsing is
done with Spark SQL string functions: a field pattern with possessive
quantifiers (no backtracking, safe on very long values) extracts the
fields, and a record whose fields do not rebuild the whole line is
malformed.  Nothing leaves the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from statlake.functions.columns import stage
from statlake.functions.text import to_number

# One field followed by its comma: a quoted field (doubled quotes inside)
# or a run of characters that are neither comma nor quote.
FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^,"]*+),'


def split_fields(line: Column) -> tuple[Column, Column]:
    """(fields, well_formed) for one CSV line without its line break."""
    closed = F.concat(line, F.lit(","))
    raw = F.regexp_extract_all(closed, F.lit(FIELD_PATTERN), 0)
    well_formed = F.array_join(raw, "") == closed

    def unquote(f):
        body = F.substring(f, 1, F.length(f) - 1)
        quoted = F.regexp_replace(F.substring(body, 2, F.length(body) - 2), '""', '"')
        return F.when(F.startswith(body, F.lit('"')), quoted).otherwise(body)

    return F.transform(raw, unquote), well_formed


def _null_marker(v: Column) -> Column:
    return F.when((v == "") | (v == "?"), F.lit(None)).otherwise(v)


def parse_with_headers(lines: DataFrame, schema: T.StructType,
                       file_col: str = "file_name", line_no_col: str = "line_no",
                       line_col: str = "line", key: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Parse raw lines into ``schema`` columns by each file's header.

    Returns ``(records, quarantine)``: records carry the schema columns plus
    the file name and line number; quarantine rows carry file name, line
    number, reason and the raw line.  Empty and ``?`` fields are null;
    text columns keep their value verbatim.  A record without a value for
    ``key`` is quarantined.
    """
    base = lines.select(F.col(file_col).alias("file_name"), F.col(line_no_col).alias("line_no"),
                        F.col(line_col).alias("line"))
    keys = ["file_name", "line_no", "line"]
    text = stage(base, keys, __text=F.regexp_replace(F.col("line"), "\r$", ""))
    fields, well_formed = split_fields(F.col("__text"))
    parsed = stage(text, [*keys, "__text"], __fields=fields, __ok=well_formed)
    headers = parsed.where(F.col("line_no") == 1).select(
        "file_name", F.transform("__fields", lambda h: F.lower(F.trim(h))).alias("__header"))
    body = parsed.where(F.col("line_no") > 1).join(headers, on="file_name", how="left")

    # Raw text of every schema column, looked up by header name, in one array.
    names = F.array(*[F.lit(f.name) for f in schema.fields])
    raw = F.transform(names, lambda name: _null_marker(F.when(
        F.array_position("__header", name) > 0,
        F.try_element_at(F.col("__fields"), F.array_position("__header", name).cast("int")))))
    shape = (F.when(F.trim(F.col("__text")) == "", F.lit("blank line"))
             .when(F.col("__header").isNull(), F.lit("file has no header"))
             .when(~F.col("__ok"), F.lit("malformed quoting"))
             .when(F.size("__fields") != F.size("__header"), F.lit("wrong field count")))
    raw_rows = stage(body, keys, __shape=shape, __raw=raw)

    typed = {}
    bad_type = F.lit(False)
    for i, field in enumerate(schema.fields):
        value = F.col("__raw").getItem(i)
        if not isinstance(field.dataType, T.StringType):
            cast = (to_number(F.trim(value), field.dataType.simpleString())
                    if isinstance(field.dataType, T.NumericType) else F.trim(value).try_cast(field.dataType))
            bad_type = bad_type | (value.isNotNull() & cast.isNull())
            value = cast
        typed[field.name] = value
    no_key = typed[key].isNull() if key else F.lit(False)
    reason = F.coalesce(F.col("__shape"), F.when(
        bad_type, F.lit("value does not parse as its column type")).when(no_key, F.lit(f"record has no {key}")))
    checked = stage(raw_rows, keys, reason=reason, **typed)
    records = checked.where(F.col("reason").isNull()).select(
        "file_name", "line_no", *[F.col(f.name).cast(f.dataType) for f in schema.fields])
    quarantine = checked.where(F.col("reason").isNotNull()).select(
        "file_name", "line_no", "reason", "line")
    return records, quarantine


def upsert_latest(base: DataFrame, records: DataFrame, key: str) -> DataFrame:
    """Merge ``records`` into ``base`` by ``key``: per key the record with the
    greatest (file_name, line_no) wins over every other record and over the
    base row, replacing the whole row.  One aggregation with ``max_by``, so
    a key repeated in many files is reduced map-side."""
    cols = base.columns
    ranked_base = base.select(*cols, F.struct(F.lit(0).alias("src"), F.lit("").alias("f"),
                                              F.lit(0).alias("l")).alias("__rank"))
    ranked_rec = records.select(*cols, F.struct(F.lit(1).alias("src"),
                                                F.col("file_name").alias("f"),
                                                F.col("line_no").alias("l")).alias("__rank"))
    both = ranked_base.unionByName(ranked_rec)
    merged = both.groupBy(key).agg(
        F.max_by(F.struct(*[F.col(c) for c in cols]), F.col("__rank")).alias("__row"))
    return merged.select(*[F.col(f"__row.{c}").alias(c) for c in cols])


def infer_column_types(lines: DataFrame, file_col: str = "file_name",
                       line_no_col: str = "line_no", line_col: str = "line") -> DataFrame:
    """Infer a type for every header-named column from all delivered values.

    One aggregation over (column, value) pairs of well-formed records:
    a column is ``bigint`` when every present value parses as a whole
    number, else ``double`` when every present value parses as a number,
    else ``string``.  Empty and ``?`` fields count as missing.  Returns one
    row per column name: column_name, inferred_type, present, missing.
    """
    base = lines.select(F.col(file_col).alias("file_name"), F.col(line_no_col).alias("line_no"),
                        F.col(line_col).alias("line"))
    text = stage(base, ["file_name", "line_no"],
                 __text=F.regexp_replace(F.col("line"), "\r$", ""))
    fields, well_formed = split_fields(F.col("__text"))
    parsed = stage(text, ["file_name", "line_no", "__text"], __fields=fields, __ok=well_formed)
    headers = parsed.where(F.col("line_no") == 1).select(
        "file_name", F.transform("__fields", lambda h: F.lower(F.trim(h))).alias("__header"))
    body = parsed.where((F.col("line_no") > 1) & F.col("__ok")
                        & (F.trim(F.col("__text")) != "")).join(headers, on="file_name")
    pairs = body.where(F.size("__fields") == F.size("__header")).select(
        F.inline(F.arrays_zip(F.col("__header").alias("column_name"),
                              F.col("__fields").alias("raw"))))
    value = _null_marker(F.col("raw"))
    present = value.isNotNull()
    stats = pairs.groupBy("column_name").agg(
        F.count(F.when(present, 1)).alias("present"),
        F.count(F.when(~present, 1)).alias("missing"),
        F.count(F.when(present & to_number(F.trim(value), "bigint").isNull(), 1)).alias("not_int"),
        F.count(F.when(present & to_number(F.trim(value)).isNull(), 1))
        .alias("not_num"))
    kind = F.when(F.col("present") == 0, F.lit("string")) \
            .when(F.col("not_int") == 0, F.lit("bigint")) \
            .when(F.col("not_num") == 0, F.lit("double")).otherwise(F.lit("string"))
    return stats.select("column_name", kind.alias("inferred_type"),
                        F.col("present").cast("long"), F.col("missing").cast("long"))
