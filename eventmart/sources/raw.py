"""Scans of the raw landing folder.

Producers drop files under ``<root>/raw/events/source=<system>/<y>/<m>/<d>/``
as JSON lines, CSV with a header line, or Parquet.  The scans list the folder
recursively (``recursiveFileLookup``), so the ``source=`` folders are not
mistaken for table partitions, and they pack small files into read tasks of
``spark.sql.files.maxPartitionBytes``.  Every row carries ``_source_file``,
the file's path relative to the root, taken from the scan's ``_metadata``.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventmart.functions.schema import RAW_JSON_SCHEMA, RAW_PARQUET_SCHEMA
from eventmart.functions.values import parse_event_time
from eventmart.operators.conform import DEFAULT_OVERRIDES, convert
from eventmart.session import qualify

# Raw columns every record is conformed to before parsing.
RECORD_COLUMNS = ["event_id", "event_time", "event_type", "user_id", "amount",
                  "currency"]


def _strip_root(spark: SparkSession, root: str, path: Column) -> Column:
    """``path`` relative to ``root`` (both as fully qualified URIs)."""
    prefix = qualify(spark, root) + "/"
    path = F.regexp_replace(path, "^file:///", "file:/")
    return F.when(path.startswith(prefix),
                  F.substring(path, len(prefix) + 1, 1 << 20)).otherwise(path)


def _relative_path(spark: SparkSession, root: str) -> Column:
    return _strip_root(spark, root, F.col("_metadata.file_path"))


def _reader(spark: SparkSession, ext: str, files: Sequence[str] | None):
    reader = spark.read.option("pathGlobFilter", f"*.{ext}")
    if files is None:
        reader = reader.option("recursiveFileLookup", True)
    return reader


def _targets(root: str, files: Sequence[str] | None) -> list[str] | str:
    if files is None:
        return root
    return [f"{root.rstrip('/')}/{f}" for f in files]


def read_json_files(spark: SparkSession, root: str,
                    schema: T.StructType | None = RAW_JSON_SCHEMA,
                    files: Sequence[str] | None = None,
                    sampling_ratio: float = 1.0,
                    known: T.StructType = RAW_JSON_SCHEMA) -> DataFrame:
    """JSON-lines files under ``root`` (or just ``files``, relative to it).

    With ``schema=None`` the columns are inferred (schema on read) as the
    union of keys, with every scalar kept as the text written in the file;
    the ``known`` event columns are always present, null where no file has
    them, so downstream code sees a stable schema.
    Lines that are not one JSON object, such as those with text behind it,
    land whole in ``_corrupt_record`` and add no columns; empty lines give no
    row.  A key that holds plain values in some lines and objects or lists in
    others is text; numbers inside the latter then stand in quotes.
    """
    lines = (_reader(spark, "json", files).text(_targets(root, files))
             .select(F.col("value").alias("line"),
                     _relative_path(spark, root).alias("_source_file"))
             .where(F.col("line") != ""))
    if schema is None:
        sample = lines if sampling_ratio >= 1 else lines.sample(sampling_ratio)
        schema = _with_known_columns(json_line_schema(sample), known)
    fields = [f for f in schema.fields if f.name != "_corrupt_record"]
    ok = is_json_object(F.col("line"))

    def value(field: T.StructField) -> Column:
        text = (quoted_numbers(F.col("line")) if _all_text(field.dataType)
                else F.col("line"))
        return F.from_json(text, T.StructType(fields))[field.name]

    return lines.select(
        *[F.when(ok, value(f)).alias(f.name) for f in fields],
        F.when(~ok, F.col("line")).alias("_corrupt_record"), "_source_file")


# From the end of the last match: strings and other text without digits, then
# a bare number.
BARE_NUMBER = (r'\G((?:"[^"\\]*+(?:\\.[^"\\]*+)*+"|[^"0-9-])*+)'
               r'(-?[0-9][0-9.eE+-]*+)')


def quoted_numbers(line: Column) -> Column:
    """A line of JSON with its bare numbers in quotes, so that reading them as
    text keeps 12.50 as it is written."""
    return F.regexp_replace(line, F.lit(BARE_NUMBER), F.lit('$1"$2"'))


def _all_text(kind: T.DataType) -> bool:
    if isinstance(kind, T.StructType):
        return all(_all_text(f.dataType) for f in kind.fields)
    if isinstance(kind, T.ArrayType):
        return _all_text(kind.elementType)
    return isinstance(kind, T.StringType)


def json_line_schema(lines: DataFrame) -> T.StructType:
    """The union of the keys of all JSON objects in ``line``, with scalars as
    text.  One aggregation, whatever the number of files."""
    found = (lines.where(is_json_object(F.col("line")))
             .agg(F.schema_of_variant_agg(
                 F.try_parse_json(quoted_numbers(F.col("line"))))).first()[0])
    if not found.startswith("OBJECT<"):
        return T.StructType()
    # Names in backquotes stay; types that are not text, lists or objects
    # become text.
    names_or_types = (r"`(?:[^`]|``)*`|\bOBJECT(?=<)"
                      r"|\b(?:VARIANT|VOID|BOOLEAN)\b(?!:)")
    ddl = re.sub(names_or_types,
                 lambda m: m[0] if m[0][0] == "`"
                 else "STRUCT" if m[0] == "OBJECT" else "STRING", found)
    return T.StructType.fromDDL(f"line {ddl}")["line"].dataType


def _with_known_columns(inferred: T.StructType,
                        known: T.StructType) -> T.StructType:
    """``known`` fields first (inferred types win for shared names), then
    any other inferred field, then ``_corrupt_record``."""
    got = {f.name: f for f in inferred.fields}
    fields = [got.get(f.name, f) for f in known.fields
              if f.name != "_corrupt_record"]
    fields += [f for f in inferred.fields
               if f.name not in {k.name for k in known.fields}
               and f.name != "_corrupt_record"]
    fields.append(T.StructField("_corrupt_record", T.StringType()))
    return T.StructType(fields)


def read_parquet_files(spark: SparkSession, root: str,
                       files: Sequence[str] | None = None,
                       schema: T.StructType | None = None) -> DataFrame:
    """Parquet files under ``root`` with nested columns kept as written.

    Schemas of all files are merged, so a column added by later producers is
    not lost.
    """
    reader = _reader(spark, "parquet", files).option("mergeSchema", True)
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(*([_targets(root, files)] if files is None
                          else _targets(root, files)))
    return df.withColumn("_source_file", _relative_path(spark, root))


def read_csv_files(spark: SparkSession, root: str,
                   files: Sequence[str] | None = None) -> DataFrame:
    """CSV files under ``root``, each starting with its own header line.

    Columns are matched by header name, not position, so files whose headers
    differ (a column added later, or reordered) read into one table whose
    columns are the union of all headers; a file without a column gives null
    there.  Values stay text: an empty cell is null, quotes are removed, a
    doubled quote becomes one, and commas and edge spaces inside quotes are
    kept.  Only the distinct header names reach the driver.
    """
    names = csv_header_names(spark, root, files)
    lines = numbered_lines(spark, root, "csv", files)
    return parse_csv_lines(lines, names).drop("_source_pos")


def infer_raw_schemas(spark: SparkSession, root: str,
                      sampling_ratio: float = 1.0) -> DataFrame:
    """Inferred column names and types of the raw files, per format.

    JSON uses Spark's JSON inference (mixed types widen to string), Parquet
    the merged file footers.  CSV columns are matched by header name over all
    files and get the narrowest type that holds every cell.  Returns one row per (fmt, column_name) with the Spark type.
    """
    found = []
    json_schema = (_reader(spark, "json", None)
                   .option("samplingRatio", sampling_ratio)
                   .option("columnNameOfCorruptRecord", "_corrupt_record")
                   .json(root).schema)
    found += [("json", i, f.name, f.dataType.simpleString())
              for i, f in enumerate(json_schema.fields)]
    cells = read_csv_files(spark, root).drop("_source_file")
    found += [("csv", i, name, kind)
              for i, (name, kind) in enumerate(text_types(cells).items())]
    parquet_schema = (_reader(spark, "parquet", None)
                      .option("mergeSchema", True).parquet(root).schema)
    found += [("parquet", i, f.name, f.dataType.simpleString())
              for i, f in enumerate(parquet_schema.fields)]
    return spark.createDataFrame(
        found, "fmt string, position int, column_name string, data_type string")


# Types tried for a column of text, narrowest first.
TEXT_TYPES = ("int", "bigint", "double", "date", "timestamp", "boolean")


def text_types(df: DataFrame) -> dict[str, str]:
    """For each column of text, the first of ``TEXT_TYPES`` that every value
    converts to, else string.  One aggregation over ``df``."""
    def fits(name: str, kind: str) -> Column:
        value = F.col(name)
        return F.count_if(value.isNotNull() & value.try_cast(kind).isNull()) == 0

    checks = [F.struct(F.count(name).alias("filled"),
                       *[fits(name, kind).alias(kind) for kind in TEXT_TYPES])
              .alias(str(i)) for i, name in enumerate(df.columns)]
    row = df.agg(*checks).first() if checks else ()
    return {name: next((k for k in TEXT_TYPES if row[i]["filled"] and row[i][k]),
                       "string")
            for i, name in enumerate(df.columns)}


def event_columns(df: DataFrame, further: T.StructType = T.StructType(),
                  types: Mapping[str, str] = DEFAULT_OVERRIDES) -> DataFrame:
    """Records of any format as the raw event columns, then ``further``.

    Columns named in ``types`` are converted; a column the records lack is
    null.  ``event_time`` stays text, as ``event_time_text``.
    """
    declared = {name: "string" for name in RECORD_COLUMNS}
    declared |= {f.name: f.dataType.simpleString() for f in further.fields}

    def column(name: str) -> Column:
        kind = types.get(name, declared[name])
        if name not in df.columns:
            return F.lit(None).cast(kind)
        value = F.col(name)
        if name not in types or df.schema[name].dataType.simpleString() == kind:
            return value.cast(kind)
        return convert(value, kind)

    corrupt = (F.col("_corrupt_record") if "_corrupt_record" in df.columns
               else F.lit(None).cast("string"))
    return df.select(
        *[column(name).alias("event_time_text" if name == "event_time"
                             else name) for name in RECORD_COLUMNS],
        corrupt.alias("_corrupt_record"), "_source_file", "_source_pos",
        *[column(f.name).alias(f.name) for f in further.fields])


def _with_fields(schema: T.StructType, further: T.StructType
                 ) -> T.StructType:
    """``schema`` with the ``further`` fields, which win for shared names."""
    names = set(further.names)
    return T.StructType([f for f in schema.fields if f.name not in names]
                        + further.fields)


def parse_json_lines(lines: DataFrame,
                     schema: T.StructType = RAW_JSON_SCHEMA) -> DataFrame:
    """Parse non-empty JSON lines (``line`` with ``_source_file`` and
    ``line_no``).  A line that is not one JSON object keeps null data
    columns and lands whole in ``_corrupt_record``; a valid object never
    does, whatever its values."""
    fields = [f for f in schema.fields if f.name != "_corrupt_record"]
    ok = is_json_object(F.col("line"))
    # The record is a column of its own, so that each line is parsed once and
    # not once for every field.
    parsed = lines.where(F.col("line") != "").select(
        F.when(ok, F.from_json(F.col("line"), T.StructType(fields)))
        .alias("_record"), F.when(~ok, F.col("line")).alias("_corrupt_record"),
        "_source_file", F.col("line_no").alias("_source_pos"))
    return parsed.select(
        *[F.col("_record")[f.name].alias(f.name) for f in fields],
        "_corrupt_record", "_source_file", "_source_pos")


# One CSV cell after its separating comma: a quoted cell (doubled quotes
# inside), or anything up to the next comma.
CSV_CELL = r',("(?:[^"]|"")*+"|[^,]*)'


def csv_cells(line: Column) -> Column:
    """The cells of one CSV line as an array of text: quotes removed, a
    doubled quote made one, commas and edge spaces inside quotes kept, and
    empty cells null.  A single regular-expression pass per line."""
    raw_cells = F.regexp_extract_all(F.concat(F.lit(","), line),
                                     F.lit(CSV_CELL), 1)
    unquoted = F.transform(
        raw_cells,
        lambda c: F.when(
            c.startswith('"') & c.endswith('"') & (F.length(c) >= 2),
            F.regexp_replace(F.substring(c, 2, 1 << 30)
                             .substr(F.lit(1), F.length(c) - 2), '""', '"'))
        .otherwise(c))
    return F.transform(unquoted, lambda c: F.nullif(c, F.lit("")))


def with_csv_cells(df: DataFrame, line: str, out: str) -> DataFrame:
    """Add ``out``, the cells of CSV text column ``line``."""
    return df.withColumn(out, csv_cells(F.col(line)))


def parse_csv_lines(lines: DataFrame, names: Sequence[str]) -> DataFrame:
    """Parse CSV lines whose line 0 is the file's header, matching cells to
    columns by header name.  ``names`` are the columns to produce (a file
    without one gives null there).  The headers, one row per file, are
    broadcast, so that the cells are neither shuffled nor sorted."""
    cells = with_csv_cells(lines, "line", "_cells")
    headers = cells.where(F.col("line_no") == 0).select(
        "_source_file", F.col("_cells").alias("_header"))
    data = cells.where(F.col("line_no") > 0).join(
        F.broadcast(headers), "_source_file")

    def cell(name: str) -> Column:
        pos = F.array_position(F.col("_header"), F.lit(name)).cast("int")
        return F.when(pos > 0, F.element_at(F.col("_cells"), pos))

    return data.select(*[cell(n).alias(n) for n in names], "_source_file",
                       F.col("line_no").alias("_source_pos"))


def csv_header_names(spark: SparkSession, root: str,
                     files: Sequence[str] | None = None) -> list[str]:
    """Distinct header names across CSV files (small metadata), in the
    event-column order first."""
    names = [r[0] for r in (csv_headers(spark, root, files)
                            .select(F.explode("header").alias("n"))
                            .distinct().collect())]
    return ([n for n in RECORD_COLUMNS if n in names]
            + sorted(n for n in names if n not in RECORD_COLUMNS))


def raw_records(spark: SparkSession, root: str,
                files: Sequence[str] | None = None,
                formats: Sequence[str] = ("parquet", "json", "csv"),
                parquet_schema: T.StructType | None = RAW_PARQUET_SCHEMA,
                further: T.StructType = T.StructType(),
                overrides: Mapping[str, str] | None = None) -> DataFrame:
    """Every raw record under ``root``, conformed to the event columns.

    One row per Parquet row, per non-empty JSON line and per CSV data line,
    with ``_source_pos``, its Parquet row index or line number.
    ``event_time_text`` keeps the raw text; ``user_id`` and ``amount``
    accept numbers or numeric text.  A JSON file's ``ts`` key is not the
    event time.  With ``files`` only those paths (relative to ``root``) are
    read.  Parquet files are read with the declared ``parquet_schema`` (a
    column a file lacks reads as null), so no schema-merging pass runs over
    their footers; pass None to merge the files' own schemas instead.
    ``further`` declares more columns to keep, by name, wherever a format has
    them, and ``overrides`` gives columns other types than the usual ones of
    ``user_id`` and ``amount``; a value that does not fit is null.
    """
    types = DEFAULT_OVERRIDES | dict(overrides or {})
    csv_names = RECORD_COLUMNS + [f.name for f in further.fields
                                  if f.dataType == T.StringType()]

    def subset(ext: str) -> list[str] | None:
        if files is None:
            return None
        return [f for f in files if f.endswith(f".{ext}")]

    parts = []
    for fmt in formats:
        chosen = subset(fmt)
        if chosen is not None and not chosen:
            continue
        if fmt == "parquet":
            pq = read_parquet_files(
                spark, root, chosen,
                schema=parquet_schema and _with_fields(parquet_schema, further)
            ).withColumn("_source_pos", F.col("_metadata.row_index"))
            parts.append(event_columns(pq, further, types))
        elif fmt == "json":
            parts.append(event_columns(parse_json_lines(
                numbered_lines(spark, root, "json", chosen),
                _with_fields(RAW_JSON_SCHEMA, further)), further, types))
        elif fmt == "csv":
            parts.append(event_columns(parse_csv_lines(
                numbered_lines(spark, root, "csv", chosen), csv_names),
                further, types))
    if not parts:
        nothing = spark.createDataFrame([], _with_fields(RECORD_SCHEMA, further))
        return nothing.select(*[
            F.col(c).cast(types[c]) if c in types else c
            for c in nothing.columns])
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


RECORD_SCHEMA = T.StructType([
    T.StructField("event_id", T.StringType()),
    T.StructField("event_time_text", T.StringType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("amount", T.DecimalType(18, 2)),
    T.StructField("currency", T.StringType()),
    T.StructField("_corrupt_record", T.StringType()),
    T.StructField("_source_file", T.StringType()),
    T.StructField("_source_pos", T.LongType()),
])


def parse_records(records: DataFrame) -> DataFrame:
    """Raw records with ``event_time`` parsed and ``date`` derived."""
    ts = parse_event_time(F.col("event_time_text"))
    return (records.withColumn("event_time", ts)
            .withColumn("date", F.to_date("event_time")))


def numbered_lines(spark: SparkSession, root: str, ext: str = "json",
                   files: Sequence[str] | None = None) -> DataFrame:
    """Every text line of the ``ext`` files with its 0-based line number.

    Spark's text scan keeps each file split's lines in order, so within a
    split the row id grows by one per line.  A line's number is its offset
    in its split plus the line count of the file's earlier splits, computed
    from a small per-split aggregate.  Nothing depends on a file fitting in
    one task.  The aggregate is broadcast, being no larger than the listing of
    the files, so that the text itself is neither shuffled nor sorted.
    """
    lines = (_reader(spark, ext, files).text(_targets(root, files))
             .select(_relative_path(spark, root).alias("_source_file"),
                     F.col("_metadata.file_block_start").alias("_block"),
                     F.monotonically_increasing_id().alias("_row"),
                     F.col("value").alias("line")))
    from pyspark.sql.window import Window
    splits = (lines.groupBy("_source_file", "_block")
              .agg(F.min("_row").alias("_first"),
                   F.count(F.lit(1)).alias("_n")))
    earlier = Window.partitionBy("_source_file").orderBy("_block") \
        .rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn(
        "_offset", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    return (lines.join(F.broadcast(splits), ["_source_file", "_block"])
            .select("_source_file",
                    (F.col("_offset") + F.col("_row") - F.col("_first"))
                    .cast("int").alias("line_no"),
                    "line"))


def is_json_object(line: Column) -> Column:
    """True when the text is one JSON object and nothing else.

    The line is read as a member of an outer object, so text behind the
    object, a second one or a cut one leaves the outer object broken.
    """
    outer = F.concat(F.lit('{"line":'), line, F.lit(',"end":0}'))
    return (F.ltrim(line).startswith("{") & F.coalesce(
        F.json_object_keys(outer) == F.array(F.lit("line"), F.lit("end")),
        F.lit(False)))


def csv_headers(spark: SparkSession, root: str,
                files: Sequence[str] | None = None) -> DataFrame:
    """Header names of each CSV file: (_source_file, header array)."""
    lines = numbered_lines(spark, root, "csv", files)
    first = with_csv_cells(lines.where(F.col("line_no") == 0), "line",
                           "_cells")
    return first.select(
        "_source_file",
        F.filter(F.col("_cells"), lambda x: x.isNotNull()).alias("header"))
