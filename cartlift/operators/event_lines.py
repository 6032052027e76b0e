"""Strict, line-by-line parsing of event log CSV files."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    get,
    isnotnull,
    lit,
    monotonically_increasing_id,
    nullif,
    regexp_replace,
    replace,
    split,
    when,
)

from cartlift.operators.ordering import add_running_total
from cartlift.sources import schemas
from cartlift.sources.storage import materialize

HEADER = ",".join(schemas.RAW_EVENTS.fieldNames())

# Validation regex for each field, in header order. Any field may be double-quoted.
_FIELD_PATTERNS = (
    "[0-9]+",
    "[0-9]+",
    f"(?:{'|'.join(schemas.EVENT_TYPES)})",
    "[0-9]+",
    "[0-9]*",
)
_LINE_PATTERN = (
    r"\A" + ",".join(f'(?:{field}|"{field}")' for field in _FIELD_PATTERNS) + r"\z"
)


def add_line_numbers(text_df: DataFrame) -> DataFrame:
    """Convert ``spark.read.text`` output to rows of ``file_name, line_no, line``.

    ``file_name`` is the full path because deliveries reuse base names. Large files are read in
    splits, so lines are ordered by split offset, then by position within the split.
    """
    lines = text_df.select(
        col("_metadata.file_path").alias("file_name"),
        "_metadata.file_block_start",
        monotonically_increasing_id().alias("place"),
        col("value").alias("line"),
    )
    order_cols = ["file_block_start", "place"]
    numbered = add_running_total(materialize(lines), "file_name", order_cols, "line_no")
    return numbered.select(schemas.CSV_LINES.fieldNames())


def parse_event_lines(lines: DataFrame) -> DataFrame:
    """Add ``is_valid`` and the five event columns to rows of ``file_name, line_no, line``.

    Empty lines and headers are skipped anywhere in the file. Malformed lines get null event
    columns. Lines are parsed independently, so unlike in a CSV reader, an unmatched quote cannot
    consume the next line.
    """
    text = regexp_replace("line", r"\r\z", "")
    fields = when(text.rlike(_LINE_PATTERN), split(replace(text, lit('"')), ","))
    # Exploding a one-element array stops the optimizer from inlining the regex at every use.
    parsed = lines.filter(~text.isin("", HEADER)).withColumn(
        "fields", explode(array(fields))
    )

    is_valid = isnotnull("fields")
    values = {}
    for index, column in enumerate(schemas.RAW_EVENTS):
        field = nullif(get("fields", index), lit(""))
        values[column.name] = field.try_cast(column.dataType)
        # A digit string that fails to cast has overflowed the column type.
        is_valid &= field.isNull() | values[column.name].isNotNull()

    event_cols = [
        when(col("is_valid"), value).alias(name) for name, value in values.items()
    ]
    return parsed.withColumn("is_valid", is_valid).select(
        *lines.columns, "is_valid", *event_cols
    )
