"""Landing files (CSV with a header row, or JSON lines) to bronze rows.

Input is one row per file as a binary-file listing gives it: ``path``, ``modification_time``,
``length``, ``content``. In production that is ``spark.readStream.format("binaryFile")``
on the landing folder, which picks every new file up once and records it in the query
checkpoint. Files are parsed where they are read: splitting into lines, mapping CSV cells
by header name and typing them are row-local expressions, so no shuffle is needed and a
large landing backlog parallelises by file.

CSV cells map to the sample fields by header name, exactly: older firmware heading the key
column ``drone_id`` yields a NULL flight key, extra columns are ignored, and a short line
gives NULL for its missing cells. A cell that is not a value of its field's type is NULL.
Each CSV row is also kept as JSON text (``raw``) that the sample parser reads back to the
same values, so bronze rows from every source carry their message in one form.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytrace.schema import SAMPLE_FIELDS
from skytrace.functions.columns import epoch_ms_to_timestamp
from skytrace.sources.payloads import decode_text, parse_sample, to_bronze

# a comma and one CSV cell: a double-quoted field (quotes doubled inside) or a run of non-commas;
# the possessive repeats keep the matcher from recursing into long cells
_CSV_CELL = r',("[^"]*+(?:""[^"]*+)*+"|[^,]*)'


def _unquote(cell: Column) -> Column:
    inner = F.regexp_replace(F.substring(cell, 2, F.length(cell) - 2), '""', '"')
    return F.when(cell.rlike(r'^".*"$'), inner).otherwise(cell)


def _csv_cells(line: Column) -> Column:
    """One CSV line as an array of its cell texts, RFC 4180 quotes removed.

    Lines without a quote character are split on commas directly; quoted lines are cut
    into cells by one regular-expression scan, so a quoted cell may hold commas.
    """
    quoted = F.transform(F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_CSV_CELL), 1), _unquote)
    return F.when(F.instr(line, '"') == 0, F.split(line, ",")).otherwise(quoted)


def file_format(path: Column | str = "path") -> Column:
    """``'csv'`` or ``'json'`` from the file extension, NULL otherwise."""
    p = F.lower(F.col(path) if isinstance(path, str) else path)
    return F.when(p.endswith(".csv"), F.lit("csv")).when(p.endswith(".json"), F.lit("json"))


def nonblank_lines(files: DataFrame) -> DataFrame:
    """Add ``_lines``: the file's non-blank lines without line ends (LF or CRLF), a leading
    byte-order mark removed from the first line."""
    text = F.regexp_replace(decode_text("content"), "^\ufeff", "")
    lines = F.split(text, "\r?\n")
    return files.withColumn("_lines", F.filter(lines, lambda l: ~l.rlike(r"^\s*$")))


def header_positions(header: Column) -> Column:
    """Per file: the 1-based header position of each of the 20 sample fields, 0 if absent."""
    return F.array(*[F.array_position(header, F.lit(f)).cast("int") for f in SAMPLE_FIELDS])


def _typed_fields(cells: Column, positions: Column) -> list[Column]:
    """Sample fields of one CSV row from its cells and the file's header positions.

    Absent or empty cells are NULL; a cell that is not a value of its field's type is
    NULL; ``NaN`` is NaN. Plain element access keeps the row path inside generated code.
    """
    out = []
    for i, field in enumerate(SAMPLE_FIELDS):
        p = positions.getItem(i)
        cell = F.nullif(F.when(p > 0, F.try_element_at(cells, F.greatest(p, F.lit(1)))), F.lit(""))
        if field in ("timestamp", "seq"):
            cell = cell.try_cast("bigint")
        elif field != "flight_id":
            # a cast also takes Java's number suffixes, hexadecimal floats and infinities
            cell = F.when(~cell.rlike("[dDfFpPxX]"), cell).try_cast("double")
        out.append(cell.alias(field))
    return out


def csv_lines(files: DataFrame) -> DataFrame:
    """One row per non-blank CSV data line: the file's columns but its content, ``_line_no``, ``_cells``,
    the file's ``_header`` names and ``_positions`` of the sample fields in it."""
    about = [c for c in files.columns if c != "content"]
    f = nonblank_lines(files.filter(file_format() == "csv"))
    f = f.withColumn("_header", _csv_cells(F.get("_lines", F.lit(0))))
    f = f.withColumn("_positions", header_positions(F.col("_header")))
    rows = f.select(
        *about,
        "_header",
        "_positions",
        F.posexplode(F.slice("_lines", 2, F.greatest(F.size("_lines") - 1, F.lit(0)))).alias("_line_no", "_line"),
    )
    return rows.withColumn("_cells", _csv_cells(F.col("_line"))).drop("_line")


def typed_sample(lines: DataFrame) -> list[Column]:
    """The 20 sample fields of rows that ``csv_lines`` returns."""
    return _typed_fields(lines["_cells"], lines["_positions"])


def csv_rows(files: DataFrame) -> DataFrame:
    """One row per non-blank CSV data line: ``path``, ``_line_no``, ``raw`` (JSON text of
    the typed fields) and the typed sample fields themselves."""
    lines = csv_lines(files)
    typed = lines.select("path", "_line_no", *typed_sample(lines))
    raw = F.to_json(F.struct(*SAMPLE_FIELDS), {"ignoreNullFields": "true"})
    return typed.select("path", "_line_no", raw.alias("raw"), *SAMPLE_FIELDS)


def json_rows(files: DataFrame) -> DataFrame:
    """One row per non-blank line of a JSON-lines file: the file's columns but its content, and ``raw``, the
    line text."""
    about = [c for c in files.columns if c != "content"]
    f = nonblank_lines(files.filter(file_format() == "json"))
    return f.select(*about, F.posexplode("_lines").alias("_line_no", "raw"))


def csv_to_bronze(files: DataFrame, ingest_ts: Column | None = None) -> DataFrame:
    """Bronze rows from landing CSV files.

    The fields come straight from the typed cells; ``raw`` is their JSON text, which the
    sample parser reads back to exactly these values, so it is not parsed a second time.
    """
    stamp = F.current_timestamp() if ingest_ts is None else ingest_ts
    return csv_rows(files).select(
        "raw", *SAMPLE_FIELDS, stamp.alias("ingest_ts"), epoch_ms_to_timestamp("timestamp").alias("event_ts")
    )


def json_to_bronze(files: DataFrame, ingest_ts: Column | None = None) -> DataFrame:
    """Bronze rows from landing JSON-lines files."""
    return to_bronze(json_rows(files).select("raw"), ingest_ts)


def header_complete(header: Column) -> Column:
    """True when the header holds every one of the 20 sample field names exactly."""
    wanted = F.array(*[F.lit(f) for f in SAMPLE_FIELDS])
    return F.size(F.array_except(wanted, F.coalesce(header, F.array().cast("array<string>")))) == 0


def file_audit(files: DataFrame) -> DataFrame:
    """Per landing file: format, data rows, rows missing a key field, header check (CSV).

    Computed per file with array functions over its lines, so it needs no shuffle.
    """
    f = nonblank_lines(files).withColumn("format", file_format())
    is_csv = F.col("format") == "csv"
    header = F.when(is_csv, _csv_cells(F.get("_lines", F.lit(0))))
    data = F.when(is_csv, F.slice("_lines", 2, F.greatest(F.size("_lines") - 1, F.lit(0)))).otherwise(F.col("_lines"))
    f = f.withColumn("_header", header).withColumn("_data", data)

    positions = header_positions(F.col("_header"))

    def csv_key_missing(line: Column) -> Column:
        keys = _typed_fields(_csv_cells(line), positions)[:3]
        return keys[0].isNull() | keys[1].isNull() | keys[2].isNull()

    def json_key_missing(line: Column) -> Column:
        js = parse_sample(line)
        return js.getField("timestamp").isNull() | js.getField("seq").isNull() | js.getField("flight_id").isNull()

    missing = F.when(is_csv, F.size(F.filter("_data", csv_key_missing))).otherwise(
        F.size(F.filter("_data", json_key_missing))
    )
    return f.select(
        "path",
        "format",
        F.coalesce(F.size("_data"), F.lit(0)).cast("bigint").alias("data_rows"),
        F.coalesce(missing, F.lit(0)).cast("bigint").alias("missing_key_rows"),
        F.when(is_csv, header_complete(F.col("_header"))).alias("header_ok"),
    )

