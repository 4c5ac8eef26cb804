"""Pre-load audits of archived CSV lines (``file_id``, ``line_no``, ``line_text``)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgersift.functions.columns import with_optimizer_barrier
from ledgersift.functions.parsing import (
    fitting_types,
    is_plainly_valid,
    narrowest_type,
    parse,
    split_fields,
    unquote,
)
from ledgersift.schema import TRANSACTION_TYPES


def find_malformed_lines(lines: DataFrame) -> DataFrame:
    """Return the records with the wrong field count or non-empty values that would parse as null."""
    line = F.col("line_text")
    records = lines.filter((F.col("line_no") != 1) & (F.trim(line) != ""))
    candidates = records.filter(~is_plainly_valid(line, TRANSACTION_TYPES.values()))
    invalid_columns = []
    for index, (name, data_type) in enumerate(TRANSACTION_TYPES.items()):
        if data_type != "string":
            text = F.get("fields", index)
            invalid_columns.append(
                F.when((text != "") & parse(text, data_type).isNull(), name)
            )
    fields = with_optimizer_barrier(F.transform(split_fields(line), unquote))
    validated = candidates.withColumn("fields", fields).select(
        "file_id",
        "line_no",
        F.size("fields").alias("n_fields"),
        F.concat_ws(",", *invalid_columns).alias("bad_columns"),
        "line_text",
    )
    is_malformed = (F.col("n_fields") != len(TRANSACTION_TYPES)) | (
        F.col("bad_columns") != ""
    )
    return validated.filter(is_malformed).withColumn(
        "bad_columns", F.nullif("bad_columns", F.lit(""))
    )


def infer_column_types(lines: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all non-empty values, for each file and header field."""
    is_header = F.col("line_no") == 1
    fields = F.posexplode(split_fields(F.col("line_text")))
    headers = lines.filter(is_header).select(
        "file_id", fields.alias("place", "column_name")
    )
    column_stats = (
        lines.filter(~is_header)
        .select("file_id", fields.alias("place", "field"))
        .withColumn("text", with_optimizer_barrier(unquote(F.col("field"))))
        .filter(F.col("text") != "")
        .withColumn("fitting", fitting_types(F.col("text")))
        .groupBy("file_id", "place")
        .agg(F.count("*").alias("n"), narrowest_type("fitting").alias("type"))
    )
    return headers.join(column_stats, ["file_id", "place"], "left").select(
        "file_id",
        (F.col("place") + 1).alias("field_no"),
        unquote(F.col("column_name")).alias("column_name"),
        F.coalesce("n", F.lit(0)).alias("n_values"),
        F.coalesce("type", F.lit("string")).alias("inferred_type"),
    )
