"""Raw CSV files held as lines: (file_name, line_no, line).

Each file's first line is its header, naming columns in any order.  A data line is
split into cells at commas outside double quotes; a quoted cell may hold commas and
doubled quotes.  Cells equal to a missing-value token are NULL, the key and the measures
are typed strictly, and every other cell stays text unchanged.

A line is rejected, with a reason, when its quoting is malformed, its cell count differs
from the header's, or a typed cell does not parse.  Blank lines and repeats of the
header are skipped.  Everything is built-in Spark SQL: the cell splitter is one regular
expression with possessive quantifiers (safe on cells of many kilobytes), and each
file's header reaches its lines through a lookup join keyed by file name.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from apiary.config import NULL_TOKENS, READING_COLUMNS
from apiary.operators.stats import lookup_join

# One cell: its leading comma, then a quoted cell or a run of non-comma text.  The line
# gets a comma in front, so every match consumes at least one character and an empty
# first cell is never skipped.
CELL_PATTERN = r',("(?:[^"]++|"")*+"|[^,]*+)'
QUOTED_CELL = r'^"(?:[^"]++|"")*+"$'
# One record of a whole file: up to a line break outside quotes, or to the end of the file
# if a quote is never closed.  Blank lines are no records.
RECORD_PATTERN = r'(?:[^"\n]++|"[^"]*+(?:"|\z))++'
INTEGER_TEXT = r"^\s*[+-]?[0-9]+\s*$"
DECIMAL_TEXT = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
BOOLEAN_TEXT = r"^\s*(?i:true|false)\s*$"

# Target types of the reading columns; others stay text.
READING_TYPES = {
    "sensor_id": "bigint",
    "temperature_sensor": "double",
    "ihs_to_gw_transmission_strength": "double",
    "temperature_gateway": "double",
}

LINES_SCHEMA = "line_id bigint, file_name string, line_no int, line string"


def strip_cr(line: Column) -> Column:
    """The line without one trailing carriage return."""
    return F.regexp_replace(line, r"\r\z", "")


def raw_cells(text: Column) -> Column:
    return F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(CELL_PATTERN), 1)


def well_formed(text: Column, raw: Column) -> Column:
    """Cells rebuild the line exactly, and any cell holding a quote is a proper quoted cell."""
    return (F.array_join(raw, ",") == text) & F.forall(
        raw, lambda c: ~c.contains('"') | c.rlike(QUOTED_CELL)
    )


def unquote(raw: Column) -> Column:
    return F.transform(
        raw,
        lambda c: F.when(
            c.rlike(QUOTED_CELL), F.replace(F.substring(c, F.lit(2), F.length(c) - 2), F.lit('""'), F.lit('"'))
        ).otherwise(c),
    )


def null_tokens(cells: Column) -> Column:
    tokens = F.array(*[F.lit(t) for t in NULL_TOKENS])
    return F.transform(cells, lambda c: F.when(~F.array_contains(tokens, c), c))


def header_lines(lines: DataFrame) -> DataFrame:
    """(file_name, header, header_cells): line 1 of each file.

    The ``line_no = 1`` filter reaches the Parquet scan, so finding headers reads only
    the row groups that can hold them.
    """
    return lines.where(F.col("line_no") == 1).select(
        "file_name", strip_cr(F.col("line")).alias("header")
    ).withColumn("header_cells", unquote(raw_cells(F.col("header"))))


def with_headers(lines: DataFrame) -> DataFrame:
    """Lines with ``text`` (CR stripped), their file's ``header`` text and ``header_cells``.

    The header table has one row per file; it is broadcast when its checked size is
    small, otherwise joined by file name (AQE splits a file holding many lines).  Lines
    of a file without a header line get NULL header columns and are rejected later.
    """
    text = lines.select("file_name", "line_no", strip_cr(F.col("line")).alias("text"), F.col("line"))
    return lookup_join(text, header_lines(lines), "file_name", "left")


def file_headers(files: DataFrame) -> DataFrame:
    """(file_name, header_cells): the first record of whole CSV files; NULL for a file without any."""
    header = strip_cr(F.regexp_extract("content", r"\A(?:\r?\n)*+(" + RECORD_PATTERN + ")", 1))
    return files.select("file_name", F.when(header != "", unquote(raw_cells(header))).alias("header_cells"))


def file_records(files: DataFrame) -> DataFrame:
    """The records of whole CSV files (file_name, content), in the columns of :func:`with_headers`.

    Quoted cells may hold line breaks.  ``line_no`` numbers a file's records, the header
    being 0.  Files are expected to fit in a task's memory; none is shuffled.
    """
    found = F.transform(F.regexp_extract_all("content", F.lit(RECORD_PATTERN), F.lit(0)), strip_cr)
    records = files.select("file_name", F.filter(found, lambda r: r != "").alias("records"))
    records = records.withColumn("header", F.get("records", F.lit(0))).withColumn("header_cells", unquote(raw_cells(F.col("header"))))
    rows = records.select("file_name", F.posexplode("records").alias("line_no", "text"), "header", "header_cells")
    return rows.where("line_no > 0").withColumn("line", F.col("text"))


def data_lines(lines: DataFrame) -> DataFrame:
    """Lines other than the header, repeated headers and blank lines, with split cells."""
    return split_cells(with_headers(lines))


def split_cells(h: DataFrame) -> DataFrame:
    """:func:`data_lines` for lines or records that know their header."""
    h = h.where((F.col("text") != "") & ~F.col("text").eqNullSafe(F.col("header")))
    raw = raw_cells(F.col("text"))
    return h.select(
        "file_name",
        "line_no",
        "line",
        "header_cells",
        well_formed(F.col("text"), raw).alias("well_formed"),
        null_tokens(unquote(raw)).alias("cells"),
    )


def _typed(cell: Column, kind: str | None) -> tuple[Column, Column]:
    """(typed value, parse failed) for one cell."""
    if kind == "bigint":
        ok = cell.rlike(INTEGER_TEXT)
        v = F.when(ok, F.trim(cell).try_cast("bigint"))
    elif kind == "double":
        ok = cell.rlike(DECIMAL_TEXT)
        v = F.when(ok, F.trim(cell).try_cast("double"))
    else:
        return cell, F.lit(False)
    return v, cell.isNotNull() & v.isNull()


def parse_lines(lines: DataFrame, columns=READING_COLUMNS, types=None) -> DataFrame:
    """Every data line with ``accepted``, ``reason`` and the typed columns (NULL if rejected)."""
    return type_cells(data_lines(lines), columns, types)


def parse_files(files: DataFrame, columns=READING_COLUMNS, types=None) -> DataFrame:
    """:func:`parse_lines` for whole files (file_name, content) with line breaks in quoted cells."""
    return type_cells(split_cells(file_records(files)), columns, types)


def type_cells(d: DataFrame, columns=READING_COLUMNS, types=None) -> DataFrame:
    """Type the cells of :func:`split_cells` output and say why a line is rejected."""
    types = READING_TYPES if types is None else types
    n_cells = F.size("cells")
    n_header = F.size("header_cells")
    typed = {}
    failures = []
    for c in columns:
        pos = F.array_position(F.col("header_cells"), F.lit(c))
        cell = F.when(pos > 0, F.element_at(F.col("cells"), pos.cast("int")))
        v, bad = _typed(cell, types.get(c))
        typed[c] = v
        if c in types:
            failures.append(F.when(bad, F.concat(F.lit(f"{c} does not parse as {types[c]}: "), cell)))
    reason = F.coalesce(
        F.when(F.col("header_cells").isNull(), F.lit("file has no header line")),
        F.when(~F.col("well_formed"), F.lit("malformed quoting")),
        F.when(n_cells != n_header, F.format_string("expected %d cells, found %d", n_header, n_cells)),
        *failures,
    )
    out = d.select("file_name", "line_no", "line", reason.alias("reason"), *[typed[c].alias(c) for c in columns])
    ok = F.col("reason").isNull()
    return out.select(
        "file_name",
        "line_no",
        "line",
        ok.alias("accepted"),
        "reason",
        *[F.when(ok, F.col(c)).alias(c) for c in columns],
    )


def split_parsed(parsed: DataFrame, columns=READING_COLUMNS) -> tuple[DataFrame, DataFrame]:
    """(typed readings, quarantine) from :func:`parse_lines` output."""
    accepted = parsed.where("accepted").select("file_name", "line_no", *columns)
    rejected = parsed.where(~F.col("accepted")).select("file_name", "line_no", "reason", "line")
    return accepted, rejected


def write_parsed(parsed: DataFrame, out_dir: str, columns=READING_COLUMNS) -> tuple[str, str]:
    """Write accepted and rejected lines as two tables and return their paths."""
    # Parsed once and kept for both outputs; a lost executor recomputes its part.
    parsed = parsed.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        accepted, rejected = split_parsed(parsed, columns)
        readings_path, quarantine_path = f"{out_dir}/readings", f"{out_dir}/quarantine"
        accepted.write.parquet(readings_path)
        rejected.write.parquet(quarantine_path)
    finally:
        parsed.unpersist()
    return readings_path, quarantine_path


def logical_name(file_name: Column) -> Column:
    """The file name without one leading ``backup_``."""
    return F.regexp_replace(file_name, r"^backup_", "")


def choose_sources(lines: DataFrame, requested: list[str] | None = None) -> DataFrame:
    """(logical_file, source_file): the file itself if present, else its ``backup_`` copy.

    Raises ``FileNotFoundError`` when a requested logical file exists under neither name.
    """
    files = lines.select("file_name").distinct().withColumn("logical_file", logical_name(F.col("file_name")))
    choice = files.groupBy("logical_file").agg(
        F.max((F.col("file_name") == F.col("logical_file")).cast("int")).alias("has_own")
    )
    choice = choice.select(
        "logical_file",
        F.when(F.col("has_own") == 1, F.col("logical_file"))
        .otherwise(F.concat(F.lit("backup_"), F.col("logical_file")))
        .alias("source_file"),
    )
    if requested:
        found = {r[0] for r in choice.where(F.col("logical_file").isin(list(requested))).select("logical_file").collect()}
        absent = [r for r in requested if r not in found]
        if absent:
            raise FileNotFoundError(f"neither the file nor its backup exists: {', '.join(absent)}")
    return choice


def scan_with_fallback(lines: DataFrame, requested: list[str] | None = None, columns=READING_COLUMNS):
    """Parse each logical file from its own lines, or its backup's when it has none.

    Returns (typed readings with logical_file and source_file, quarantine).
    """
    choice = choose_sources(lines, requested).withColumnRenamed("source_file", "file_name")
    chosen = lines.join(choice, on="file_name", how="left_semi")
    parsed = parse_lines(chosen, columns)
    accepted, rejected = split_parsed(parsed, columns)
    accepted = accepted.join(choice, on="file_name", how="inner").select(
        "logical_file", F.col("file_name").alias("source_file"), "line_no", *columns
    )
    return accepted, rejected


def quality_by_file(lines: DataFrame, parsed: DataFrame, columns=READING_COLUMNS, rules=()) -> DataFrame:
    """Per file of ``lines``: data, accepted and rejected lines, null cells and range violations.

    ``parsed`` is :func:`parse_lines` output; nulls and violations count accepted lines only.
    A file without data lines has zeros.
    """
    from apiary.functions.columns import outside

    acc = F.col("accepted")
    nulls = sum((F.col(c).isNull().cast("long") for c in columns), F.lit(0).cast("long"))
    viol = sum((outside(F.col(c), lo, hi).cast("long") for c, lo, hi in rules if c in columns), F.lit(0).cast("long"))
    counts = parsed.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("data_lines"),
        F.count_if(acc).alias("accepted_lines"),
        F.count_if(~acc).alias("rejected_lines"),
        F.coalesce(F.sum(F.when(acc, nulls)), F.lit(0)).cast("long").alias("null_cells"),
        F.coalesce(F.sum(F.when(acc, viol)), F.lit(0)).cast("long").alias("range_violations"),
    )
    return lines.select("file_name").distinct().join(counts, "file_name", "left").fillna(0)


def infer_types(lines: DataFrame) -> DataFrame:
    """(file_name, column_name, inferred_type, non_null_cells) per file and header column.

    Over lines with the header's cell count: BIGINT if every non-null cell is a 64-bit
    integer, else DOUBLE if every one is a decimal or exponent number, else BOOLEAN if
    every one is true/false in any case, else STRING; no non-null cell gives DOUBLE.
    Cells are exploded and aggregated per (file, position), partially before the shuffle.
    """
    d = data_lines(lines).where(
        F.col("header_cells").isNotNull() & F.col("well_formed") & (F.size("cells") == F.size("header_cells"))
    )
    cells = d.select("file_name", F.posexplode("cells").alias("pos", "cell"))
    agg = cells.groupBy("file_name", "pos").agg(
        F.count("cell").alias("non_null_cells"),
        F.bool_and(F.when(F.col("cell").isNotNull(), F.col("cell").rlike(INTEGER_TEXT) & F.trim("cell").try_cast("bigint").isNotNull())).alias("all_int"),
        F.bool_and(F.when(F.col("cell").isNotNull(), F.col("cell").rlike(DECIMAL_TEXT))).alias("all_num"),
        F.bool_and(F.when(F.col("cell").isNotNull(), F.col("cell").rlike(BOOLEAN_TEXT))).alias("all_bool"),
    )
    kind = (
        F.when(F.coalesce(F.col("non_null_cells"), F.lit(0)) == 0, F.lit("DOUBLE"))
        .when(F.col("all_int"), F.lit("BIGINT"))
        .when(F.col("all_num"), F.lit("DOUBLE"))
        .when(F.col("all_bool"), F.lit("BOOLEAN"))
        .otherwise(F.lit("STRING"))
    )
    header_cols = header_lines(lines).select("file_name", F.posexplode("header_cells").alias("pos", "column_name"))
    return header_cols.join(agg.drop("header_cells"), on=["file_name", "pos"], how="left").select(
        "file_name",
        "column_name",
        kind.alias("inferred_type"),
        F.coalesce(F.col("non_null_cells"), F.lit(0)).cast("long").alias("non_null_cells"),
    )
