"""Ingest of delivered snapshot CSV files held as lines ``(file_name, line_no, line)``.

Parsing runs entirely in JVM expressions.  Each line is checked against the
grammar of a CSV record (fields separated by commas; a quoted field encloses
its text in double quotes and doubles any inner quote), split into fields,
and bound to columns by the file's own header, matched by name after trimming
and ignoring case.  Lines that are empty are skipped; every other line that
breaks the grammar, has a field count different from its header, or carries
a numeric field that does not parse is set aside with a reason.

Each file's header is resolved once into the field position of every output
column, so a data line costs one record check, one split and a lookup by
position per column, all in generated code.  The only shuffle joins each data
line to its file's positions (one small row per file); adaptive execution
broadcasts that table when it is small and splits a skewed file otherwise.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loyalist import schema as S
from loyalist.sources.tables import workspace, write_version

# A well-formed CSV record: quoted fields ("" inside) or unquoted fields without quotes.
_FIELD = r'"(?:[^"]++|"")*+"|[^,"]*+'
RECORD_PATTERN = rf"^(?:{_FIELD})(?:,(?:{_FIELD}))*+\z"
# One field preceded by its comma; applied to the line with a comma in front.
FIELD_PATTERN = rf",({_FIELD})"

INTEGER_PATTERN = r"^\s*[+-]?\d+\s*$"
DECIMAL_PATTERN = r"^\s*[+-]?(?:\d+(?:\.\d*)?|\.\d+)\s*$"

# Header names (trimmed, lower case) to output columns.
HEADER_COLUMNS = {
    **{k.lower(): v for k, v in S.SOURCE_HEADERS.items()},
    **{k.lower(): v for k, v in S.EXTRA_HEADERS.items()},
}

OUTPUT_COLUMNS = [
    "file_name", "line_no", *S.SNAPSHOT_COLUMNS, "store_note", "channel",
]
INTEGER_COLUMNS = {"customer_id": "bigint", "age": "int", "previous_purchases": "int"}
DECIMAL_COLUMNS = ["purchase_amount", "review_rating"]


def strip_carriage_return(line: Column) -> Column:
    return F.regexp_replace(line, r"\r\z", "")


def unquote(field: Column) -> Column:
    """A field's text: a quoted field loses its quotes and has inner quotes undoubled."""
    return F.when(
        field.startswith('"'),
        F.replace(F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')),
    ).otherwise(field)


def raw_fields(line: Column) -> Column:
    """The fields of a well-formed record as written, quotes still in place."""
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(FIELD_PATTERN), 1)


def split_record(line: Column) -> Column:
    """The fields of a well-formed record, quotes removed and inner quotes undoubled."""
    return F.transform(raw_fields(line), unquote)


def _header_columns(fields: Column) -> Column:
    """Map each header field to its output column name (null for unknown names)."""
    pairs = []
    for k, v in HEADER_COLUMNS.items():
        pairs += [F.lit(k), F.lit(v)]
    names = F.create_map(*pairs)
    return F.transform(
        fields, lambda h: F.try_element_at(names, F.lower(F.regexp_replace(h, r"(?U)^\s+|\s+$", "")))
    )


VALUE_COLUMNS = [*S.SNAPSHOT_COLUMNS, "store_note", "channel"]


def header_positions(lines: DataFrame) -> DataFrame:
    """Per file: its field count and the 1-based field position of every output column (0 if absent).

    Binding is resolved once per file here, so each data line only picks its
    fields by position.
    """
    names = _header_columns(split_record(strip_carriage_return(F.col("line"))))
    return lines.where(F.col("line_no") == 1).select(
        "file_name", names.alias("_names")
    ).select(
        "file_name",
        F.size("_names").alias("_n_header"),
        *[
            F.coalesce(F.array_position(F.col("_names"), F.lit(c)), F.lit(0)).cast("int").alias(f"_p_{c}")
            for c in VALUE_COLUMNS
        ],
    )


def spread_lines(lines: DataFrame) -> DataFrame:
    """Spread the lines over at least as many tasks as the session has cores.

    Parsing costs far more per line than reading it, so a delivery read as a
    few large splits would leave cores idle.  Large inputs already arrive in
    many splits and are passed through without a shuffle.
    """
    cores = lines.sparkSession.sparkContext.defaultParallelism
    if lines.rdd.getNumPartitions() >= cores:
        return lines
    return lines.repartition(cores)


def parse_lines(lines: DataFrame) -> DataFrame:
    """Every non-empty data line with its typed fields and, when rejected, a reason."""
    headers = header_positions(lines)
    data = lines.select(
        "file_name", "line_no", "line", strip_carriage_return(F.col("line")).alias("_text")
    ).where((F.col("line_no") > 1) & (F.col("_text") != ""))
    joined = data.join(headers, "file_name", "left")
    # The split comes out of a generator so that later expressions on the
    # fields are not rewritten into repeated splits of the same line.
    joined = joined.select(
        "file_name", "line_no", "line", "_n_header", *[f"_p_{c}" for c in VALUE_COLUMNS],
        F.inline(F.array(F.struct(
            F.col("_text").rlike(RECORD_PATTERN).alias("_ok"),
            raw_fields(F.col("_text")).alias("_fields"),
        ))),
    )

    def value(col: str) -> Column:
        pos = F.col(f"_p_{col}")
        v = unquote(F.when(pos > 0, F.try_element_at(F.col("_fields"), pos)))
        return F.when(v != "", v)

    # Bound values also come out of a generator, so the checks below read
    # plain columns instead of re-extracting every field for every check.
    typed = joined.select(
        "file_name", "line_no", "line",
        F.inline(F.array(F.struct(
            F.col("_ok").alias("_ok"),
            F.col("_n_header").isNull().alias("_no_header"),
            (F.size("_fields") != F.col("_n_header")).alias("_bad_count"),
            *[value(c).alias(f"_raw_{c}") for c in VALUE_COLUMNS],
        ))),
    )
    checks = []
    for c in INTEGER_COLUMNS:
        raw = F.col(f"_raw_{c}")
        parsed = F.expr(f"try_cast(_raw_{c} AS {INTEGER_COLUMNS[c]})")
        checks.append((c, raw.isNotNull() & (~raw.rlike(INTEGER_PATTERN) | parsed.isNull())))
    for c in DECIMAL_COLUMNS:
        raw = F.col(f"_raw_{c}")
        allowed_nan = (F.lit(c == "review_rating") & (raw == "NaN"))
        checks.append((c, raw.isNotNull() & ~allowed_nan & ~raw.rlike(DECIMAL_PATTERN)))
    reason = F.when(F.col("_no_header"), F.lit("missing header")).when(
        ~F.col("_ok"), F.lit("malformed quoting")
    ).when(F.col("_bad_count"), F.lit("field count"))
    for c, bad in checks:
        reason = reason.when(bad, F.lit(f"bad number: {c}"))
    out_values = {}
    for c in VALUE_COLUMNS:
        raw = F.col(f"_raw_{c}")
        if c in INTEGER_COLUMNS:
            out_values[c] = F.expr(f"try_cast(_raw_{c} AS {INTEGER_COLUMNS[c]})")
        elif c in DECIMAL_COLUMNS:
            out_values[c] = F.when(raw != "NaN", F.expr(f"try_cast(_raw_{c} AS double)"))
        else:
            out_values[c] = raw
    return typed.select(
        "file_name", F.col("line_no").cast("int").alias("line_no"), "line",
        reason.alias("reason"),
        *[v.alias(c) for c, v in out_values.items()],
    )


def accepted_rows(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNull()).select(*OUTPUT_COLUMNS)


def rejected_lines(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")


def ingest_snapshot_files(lines: DataFrame) -> DataFrame:
    """Typed customer rows of every accepted data line."""
    return accepted_rows(parse_lines(lines))


@dataclass(frozen=True)
class IngestTables:
    snapshot_path: str
    quarantine_path: str


def write_ingest(spark: SparkSession, lines: DataFrame, base: str | None = None) -> IngestTables:
    """Write the typed snapshot and the quarantine of rejected lines as two tables."""
    base = base or workspace(spark)
    # Both tables come from one parse of the lines; lost blocks are re-parsed.
    parsed = parse_lines(spread_lines(lines)).persist(StorageLevel.MEMORY_AND_DISK)
    typed = write_version(accepted_rows(parsed), base, "ingested_snapshot")
    quarantine = write_version(rejected_lines(parsed), base, "ingest_quarantine")
    parsed.unpersist()
    return IngestTables(typed, quarantine)


# ---------------------------------------------------------------- reference SQL

def _statements() -> dict[str, str]:
    re_field = r'"(?:[^"]|"")*"|[^,"]*'
    record = rf"(?:{re_field})(?:,(?:{re_field}))*"
    pairs = ", ".join(f"'{k}': '{v}'" for k, v in HEADER_COLUMNS.items())

    def split(expr: str) -> str:
        return (
            f"list_transform(regexp_extract_all(',' || {expr}, ',({re_field})', 1), "
            f"lambda x: CASE WHEN starts_with(x, '\"') THEN replace(x[2:-2], '\"\"', '\"') ELSE x END)"
        )

    def pos(c: str) -> str:
        return f"list_position(header, '{c}')"

    def raw(c: str) -> str:
        return f"nullif(CASE WHEN {pos(c)} > 0 THEN fields[{pos(c)}] END, '')"

    cols = [*S.SNAPSHOT_COLUMNS, "store_note", "channel"]
    raws = ", ".join(f"{raw(c)} AS r_{c}" for c in cols)
    int_re = r"^\s*[+-]?\d+\s*$"
    dec_re = r"^\s*[+-]?(?:\d+(?:\.\d*)?|\.\d+)\s*$"
    bad = []
    for c, t in INTEGER_COLUMNS.items():
        dt = "BIGINT" if t == "bigint" else "INTEGER"
        bad.append(f"(r_{c} IS NOT NULL AND (NOT regexp_matches(r_{c}, '{int_re}') OR TRY_CAST(trim(r_{c}) AS {dt}) IS NULL))")
    bad.append(f"(r_purchase_amount IS NOT NULL AND NOT regexp_matches(r_purchase_amount, '{dec_re}'))")
    bad.append(f"(r_review_rating IS NOT NULL AND r_review_rating <> 'NaN' AND NOT regexp_matches(r_review_rating, '{dec_re}'))")

    def out(c: str) -> str:
        if c in INTEGER_COLUMNS:
            dt = "BIGINT" if INTEGER_COLUMNS[c] == "bigint" else "INTEGER"
            return f"TRY_CAST(trim(r_{c}) AS {dt}) AS {c}"
        if c in DECIMAL_COLUMNS:
            return f"CASE WHEN r_{c} <> 'NaN' THEN TRY_CAST(trim(r_{c}) AS DOUBLE) END AS {c}"
        return f"r_{c} AS {c}"

    return {
        "ingest_snapshot_files": f"""
WITH clean AS (SELECT file_name, line_no, regexp_replace(line, '\\r$', '') AS text FROM snapshot_lines),
headers AS (
  SELECT file_name, list_transform({split('text')},
           lambda h: MAP {{{pairs}}}[lower(regexp_replace(h, '^[\\s\\p{{Z}}]+|[\\s\\p{{Z}}]+$', '', 'g'))]) AS header
  FROM clean WHERE line_no = 1),
data AS (
  SELECT c.file_name, c.line_no, h.header,
         CASE WHEN regexp_full_match(c.text, '{record}') THEN {split('c.text')} END AS fields
  FROM clean c LEFT JOIN headers h USING (file_name) WHERE c.line_no > 1 AND c.text <> ''),
valued AS (SELECT file_name, line_no, header, fields, {raws} FROM data)
SELECT file_name, CAST(line_no AS INTEGER) AS line_no, {', '.join(out(c) for c in cols)}
FROM valued
WHERE header IS NOT NULL AND fields IS NOT NULL AND len(fields) = len(header)
  AND NOT ({' OR '.join(bad)})""",
    }


SNAPSHOT_FILES_SQL = _statements()
