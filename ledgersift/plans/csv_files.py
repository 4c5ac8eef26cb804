"""Jobs that ingest and audit the archive of source CSV files."""

from pyspark.sql import DataFrame, SparkSession

from ledgersift.operators import csv_audit
from ledgersift.plans import sql_parts as sql
from ledgersift.schema import TRANSACTION_TYPES
from ledgersift.sources import csv_feed, sinks, tables
from ledgersift.sources.folders import resolve_output_folder

_FIELDS = [
    (f"fields[{i}]", *column) for i, column in enumerate(TRANSACTION_TYPES.items(), 1)
]


def csv_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpack the archived files and read them as typed rows; unparsable values become null.

    Logs the row and column counts and any columns missing from the header.
    """
    csv_dir = csv_feed.unpack_archive(tables.read_csv_lines(spark, data_dir))
    return csv_feed.extract(spark, csv_dir, csv_feed.STANDARD_LAYOUT).rows


PARSED_FILES_SQL = rf"""
SELECT * REPLACE (
    CASE WHEN regexp_full_match(transaction_time, '\d?\d:\d\d')
            THEN lpad(transaction_time || ':00', 8, '0')
        WHEN regexp_full_match(transaction_time, '\d:\d\d:\d\d') THEN '0' || transaction_time
        ELSE transaction_time END AS transaction_time)
FROM (
    SELECT {", ".join(f"{sql.parse_csv_field(field, dtype)} AS {name}" for field, name, dtype in _FIELDS)},
        file_id
    FROM {sql.CSV_RECORDS}
)
"""

CSV_EXTRACT_SQL = f"SELECT * EXCLUDE (file_id) FROM ({PARSED_FILES_SQL})"


def csv_malformed_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write lines that would lose values during parsing to ``csv_rejects``, with the reasons."""
    rejects_df = csv_audit.find_malformed_lines(tables.read_csv_lines(spark, data_dir))
    return sinks.write_parquet(
        rejects_df, resolve_output_folder(spark, output_dir, "csv_rejects")
    )


_BAD_COLUMNS = ", ".join(
    f"CASE WHEN {field} <> '' AND {sql.parse_csv_field(field, dtype)} IS NULL THEN '{name}' END"
    for field, name, dtype in _FIELDS
)

CSV_MALFORMED_LINES_SQL = f"""
SELECT file_id, line_no, len(fields)::INT AS n_fields,
    nullif(concat_ws(',', {_BAD_COLUMNS}), '') AS bad_columns, line_text
FROM {sql.CSV_RECORDS}
WHERE n_fields <> 20 OR bad_columns IS NOT NULL
"""


def csv_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer column types per file to identify files that would conflict with a shared schema."""
    return csv_audit.infer_column_types(tables.read_csv_lines(spark, data_dir))


_TYPE_INFERENCE_CASES = " ".join(
    f"WHEN count({sql.parse_csv_field('text', dtype)}) = n_values THEN '{dtype}'"
    for dtype in ("int", "bigint", "double", "date", "timestamp")
)

CSV_TYPE_INFERENCE_SQL = f"""
WITH cells AS (
    SELECT file_id, line_no, generate_subscripts(fields, 1)::INT AS field_no, unnest(fields) AS text
    FROM {sql.CSV_FIELDS}
)
SELECT file_id, field_no, column_name, count(text) AS n_values,
    CASE WHEN n_values = 0 THEN 'string' {_TYPE_INFERENCE_CASES} ELSE 'string' END AS inferred_type
FROM (SELECT file_id, field_no, text AS column_name FROM cells WHERE line_no = 1)
LEFT JOIN (SELECT * FROM cells WHERE line_no <> 1 AND text <> '') USING (file_id, field_no)
GROUP BY file_id, field_no, column_name
"""
