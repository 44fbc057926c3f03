"""Reader for CRM extracts: RFC 4180 CSV with a header, multiline quoted fields and ISO timestamps.

In multiline mode, Spark's CSV reader reads each file in a single task. This reader splits a file across
tasks instead. A line with an odd number of quotes opens or closes a multiline record, so a running
count of such lines, first across blocks and then within each block, assigns lines to records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    format_string,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    octet_length,
    raise_error,
    regexp_replace,
    replace,
    row_number,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import (
    DateType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from cyclemart.functions.columns import alias_columns
from cyclemart.sources.csv_files import is_well_formed, with_fields
from cyclemart.sources.schemas import SCHEMAS
from cyclemart.storage.scratch import MaterializationScope

# Size limit for multiline records, since an unclosed quote would turn the rest of the file into one record.
MAX_RECORD_BYTES = 64 << 20

# Validate formats first: a cast silently drops trailing text after a date, and a timestamp's time zone.
_FORMAT_PATTERNS = {
    DateType(): r"^[+-]?\d{4,}-\d\d-\d\d\z",
    TimestampNTZType(): r"^[+-]?\d{4,}-\d\d-\d\d(?:[T ][\d:.]++)?Z?\z",
}


def _read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Return each line's ``file``, line number (``place``), ``text`` and multiline ``record`` ID, if any."""
    text = col("value")
    quote_count = octet_length(text) - octet_length(replace(text, lit('"')))
    metadata_cols = alias_columns(
        file=col("_metadata.file_path"), block=col("_metadata.file_block_start")
    )
    lines = spark.read.text(path, lineSep="\n").select(
        *metadata_cols, *alias_columns(text=text, turn=quote_count % 2)
    )

    file_window = Window.partitionBy("file").orderBy("block")
    block_counts = lines.groupBy("file", "block").agg(
        *alias_columns(turns=F.sum("turn"), lines=count("*"))
    )
    block_offsets = block_counts.withColumns(
        {name: F.sum(name).over(file_window) - col(name) for name in ("turns", "lines")}
    )

    block_window = Window.partitionBy("file", "block").orderBy("serial")
    prior_quote_toggles = col("turns") + F.sum("turn").over(block_window) - col("turn")
    line_number = col("lines") + row_number().over(block_window)
    numbered_lines = lines.withColumn("serial", monotonically_increasing_id()).join(
        block_offsets, ["file", "block"]
    )
    numbered_lines = numbered_lines.select(
        "file",
        "text",
        "turn",
        *alias_columns(turns=prior_quote_toggles, place=line_number),
    )
    record_id = when((col("turn") == 1) | (col("turns") % 2 == 1), expr("turns div 2"))
    return numbered_lines.select("file", "place", "text", record_id.alias("record"))


def _assemble_records(lines: DataFrame) -> DataFrame:
    """Return each record's ``file``, ``place`` and full text (``line``). Empty records are skipped, except on line 1."""
    multiline_groups = lines.filter(isnotnull("record")).groupBy("file", "record")
    record_sizes = multiline_groups.agg(
        *alias_columns(place=F.min("place"), size=F.sum(octet_length("text") + 1))
    )
    if oversized := record_sizes.filter(col("size") > MAX_RECORD_BYTES).first():
        raise ValueError(
            f"unclosed quote in line {oversized.place} of {oversized.file}"
        )

    sorted_lines = sort_array(collect_list(struct("place", "text")))["text"]
    multiline_records = multiline_groups.agg(
        *alias_columns(place=F.min("place"), text=array_join(sorted_lines, "\n"))
    )
    records = lines.filter(isnull("record")).unionByName(multiline_records)
    records = records.select(
        "file", "place", regexp_replace("text", r"\r\z", "").alias("line")
    )
    return records.filter("line != '' OR place = 1")


def _raise_parse_error(message: str) -> Column:
    return raise_error(format_string(f"{message} in line %d of %s", "place", "file"))


def _cast_field(field: StructField) -> Column:
    text = col(field.name)
    if field.dataType == StringType():
        return text
    value = when(
        text.rlike(_FORMAT_PATTERNS.get(field.dataType, "")),
        text.try_cast(field.dataType),
    )
    return when(
        text.isNotNull(), coalesce(value, _raise_parse_error(f"malformed {field.name}"))
    ).alias(field.name)


def read_extract(
    spark: SparkSession,
    path: str,
    table: str,
    copies: MaterializationScope | None = None,
) -> DataFrame:
    """Read a full CSV extract of the source ``table`` using its declared schema. Empty strings become null.

    An extract overwrites a whole table, so an invalid header, a malformed record, an uncastable value
    or a lone quote in an unquoted field fails the read, reporting the file and line number. Files without
    records yield no rows. The result is readable only while the ``copies`` materialization scope is open.
    """
    schema = StructType.fromDDL(SCHEMAS[table])
    records = _assemble_records(
        (copies or MaterializationScope(spark)).materialize(
            _read_numbered_lines(spark, path)
        )
    )
    header_pattern = ",".join(f'"?{name}"?' for name in schema.names)
    skip_header = when(col("line").rlike(rf"(?i)^{header_pattern}\z"), False).otherwise(
        _raise_parse_error("wrong header")
    )
    keep_record = when(is_well_formed("line", schema.names), True).otherwise(
        _raise_parse_error("malformed record")
    )
    is_data_row = when(col("place") == 1, skip_header).otherwise(keep_record)
    return with_fields(records.filter(is_data_row), schema.names).select(
        *map(_cast_field, schema)
    )
