"""Parse, validate and profile the lines of raw CSV trip exports.

Spark's CSV reader is too permissive for ingestion: it pads short lines, closes unterminated quotes
and accepts ``NaN`` or ``7d`` as numbers. Each line is therefore validated against a regex derived
from the declared schema, and only matching lines are passed to the parser.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegralType, NumericType

from fareline.functions.barriers import pushdown_barrier
from fareline.functions.parsing import (
    CSV_QUOTING,
    INTEGER_PATTERN,
    NUMBER_PATTERN,
    readable_integer,
    readable_number,
)
from fareline.sources.schemas import METER_RECORD_SCHEMA

OK = "ok"
HEADER = "header"
BLANK = "blank"
FIELD_COUNT = "field_count"
BAD_NUMBER = "bad_number"

# Matches a quoted or unquoted field. An unquoted field may contain paired quotes, which are treated as literals.
_ANY_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^,"]++(?:"[^,"]*+"[^,"]*+)*+)?+'


def classify_lines(lines: DataFrame) -> DataFrame:
    """Add a ``status`` and the typed trip fields for each ``line_text``. Fields are null unless the status is ok."""
    text = F.col("line_text")
    well_formed = _matches(
        text, [_field_pattern(field.dataType) for field in METER_RECORD_SCHEMA]
    )
    casts = {
        field.name: f"try_cast(fields.{field.name} AS {field.dataType.typeName()})"
        for field in METER_RECORD_SCHEMA
    }
    in_range = " AND ".join(
        f"(fields.{field.name} IS NULL OR abs(double({casts[field.name]})) < double('inf'))"
        for field in METER_RECORD_SCHEMA
        if isinstance(field.dataType, NumericType)
    )
    status = (
        F.when(F.col("fields").isNotNull() & F.expr(in_range), OK)
        .when(_is_header(text), HEADER)
        .when(F.trim(text) == "", BLANK)
        .when(_has_all_fields(text), BAD_NUMBER)
        .otherwise(FIELD_COUNT)
    )
    field_exprs = [
        f"if(status = '{OK}', {cast_expr}, NULL) AS {name}"
        for name, cast_expr in casts.items()
    ]
    return (
        lines.withColumn("fields", pushdown_barrier(F.when(well_formed, _fields(text))))
        .withColumn("status", pushdown_barrier(status))
        .selectExpr(*lines.columns, "status", *field_exprs)
    )


def parse_data_lines(lines: DataFrame) -> DataFrame:
    """Classify the lines and drop headers and blank lines."""
    return classify_lines(lines).filter(~F.col("status").isin(HEADER, BLANK))


def parse_valid_records(lines: DataFrame) -> DataFrame:
    """Parse the valid lines into typed meter records."""
    return (
        classify_lines(lines)
        .filter(F.col("status") == OK)
        .select(*METER_RECORD_SCHEMA.names)
    )


def build_load_report(lines: DataFrame) -> DataFrame:
    """Report line counts by outcome and the total amount loaded per file, for reconciliation with the source."""
    status = F.col("status")
    loaded_count = F.count_if(status == OK)
    return (
        classify_lines(lines)
        .groupBy("file_name")
        .agg(
            F.count("*").alias("total_lines"),
            F.count_if(status == HEADER).alias("header_lines"),
            F.count_if(status == BLANK).alias("blank_lines"),
            loaded_count.alias("loaded_lines"),
            F.count_if(status.isin(FIELD_COUNT, BAD_NUMBER)).alias("rejected_lines"),
            (
                loaded_count
                - F.count_distinct(F.when(status == OK, F.col("line_text")))
            ).alias("repeated_lines"),
            F.coalesce(F.sum("total_amount"), F.lit(0.0)).alias("loaded_amount"),
        )
    )


def infer_column_types(lines: DataFrame) -> DataFrame:
    """Infer each column's narrowest type and count its values by type, using lines with the expected field count."""
    text = F.col("line_text")
    value_type = (
        F.when(F.col("value").isNull(), "empty")
        .when(readable_integer("value").isNotNull(), "integer")
        .when(readable_number("value").isNotNull(), "decimal")
        .otherwise("text")
    )
    type_names = ("empty", "integer", "decimal", "text")
    values = F.array(*(F.col("fields")[name] for name in METER_RECORD_SCHEMA.names))
    type_counts = (
        lines.filter(~_is_header(text) & _has_all_fields(text))
        .select(pushdown_barrier(_fields(text)).alias("fields"))
        .select(F.posexplode(values).alias("index", "value"))
        .select("index", value_type.alias("kind"))
        .groupBy("index")
        .agg(
            *(
                F.count_if(F.col("kind") == name).alias(f"{name}_values")
                for name in type_names
            )
        )
    )
    inferred_type = (
        F.when(F.col("text_values") > 0, "string")
        .when(F.col("decimal_values") > 0, "double")
        .when(F.col("integer_values") > 0, "integer")
        .otherwise("string")
    )
    schema_columns = lines.sparkSession.tvf.posexplode(
        F.lit(METER_RECORD_SCHEMA.names)
    ).toDF("index", "column_name")
    return schema_columns.join(type_counts, "index", "left").select(
        (F.col("index") + 1).alias("position"),
        "column_name",
        *(
            F.coalesce(f"{name}_values", F.lit(0)).alias(f"{name}_values")
            for name in type_names
        ),
        inferred_type.alias("inferred_type"),
    )


def _fields(text: Column) -> Column:
    return F.from_csv(
        text,
        ", ".join(f"{name} string" for name in METER_RECORD_SCHEMA.names),
        CSV_QUOTING,
    )


def _is_header(text: Column) -> Column:
    return text.startswith(METER_RECORD_SCHEMA.names[0])


def _has_all_fields(text: Column) -> Column:
    return _matches(text, [_ANY_FIELD_PATTERN] * len(METER_RECORD_SCHEMA))


def _matches(text: Column, field_patterns: list[str]) -> Column:
    return text.rlike(r"\A" + ",".join(field_patterns) + r"\z")


def _field_pattern(data_type: DataType) -> str:
    if isinstance(data_type, NumericType):
        number_pattern = (
            INTEGER_PATTERN if isinstance(data_type, IntegralType) else NUMBER_PATTERN
        )
        return f'(?:{number_pattern}|"(?:{number_pattern})?+")?+'
    return _ANY_FIELD_PATTERN
