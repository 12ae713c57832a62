"""Typed access to the fields of JSON lines, without a per-row Python codec.

Each line is parsed twice on the JVM, or three times if it holds more than one
closing brace: into a VARIANT, whose
``schema_of_variant`` tells the JSON type of every field (string, integer,
null, absent, object, ...), and by ``from_json`` into text fields, which keeps
the literal form of numbers (``5`` against ``5.0`` or ``1e3``), since the
variant stores ``5.0`` as a whole decimal.  A field is a JSON integer when its
variant type is numeric and its literal is a plain run of digits.  An object
that repeats a field name is ambiguous and counts as invalid.

``typed_fields`` works in two stages, parse then type, and emits each stage
through a one-row generator (``inline`` of a one-element array).  Spark does
not push a filter below a generator's output or inline that output into the
filter, so each line is parsed once even when a later filter keeps only
accepted or rejected lines; written as plain projections, every test of a
field in such a filter would re-parse the line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OBSERVATION_FIELDS = ("ID", "DateTime", "Junction", "Vehicles")
_TEXT_SCHEMA = "ID string, DateTime string, Junction string, Vehicles string"
_INTEGER_LITERAL = r"^-?[0-9]+$"


def typed_fields(lines: DataFrame, value: str = "value") -> DataFrame:
    """Add, per observation field, its JSON kind and typed value.

    Added columns: ``_object`` (the line is a JSON object), ``_valid`` (the
    line is valid JSON), and for each field ``f``: ``f_kind`` (null when
    absent, 'VOID' for JSON null, else e.g. 'STRING' or 'BIGINT'), and the
    typed value ``f_str`` (strings) or ``f_int`` (integers that fit).
    """
    # The parser stops after the first value.  Text behind it shows when the line is put in braces, unless it begins
    # with one that closes them early; that is an error when the line is put in brackets.
    line = F.col(value)
    in_brackets = F.try_parse_json(F.concat(F.lit("["), line, F.lit("]")))
    parsed = _once(
        lines,
        F.try_parse_json(F.concat(F.lit('{"v":'), line, F.lit("}"))).alias("_field"),
        # An object with no closing brace but its own can't close them early.
        F.when(F.rtrim(line).rlike(r"\A\s*\{[^}]*\}\z"), True)
        .otherwise(in_brackets.isNotNull() & F.try_variant_get(in_brackets, "$[1]", "variant").isNull())
        .alias("_alone"),
        F.from_json(value, _TEXT_SCHEMA).alias("_lit"),
    )
    whole = F.when(F.col("_alone"), F.col("_field"))
    stage = [
        whole.isNotNull().alias("_valid"),
        F.coalesce(F.schema_of_variant(F.try_variant_get(whole, "$.v", "variant")).startswith("OBJECT"), F.lit(False)).alias("_object"),
    ]
    for f in OBSERVATION_FIELDS:
        stage.append(F.schema_of_variant(F.try_variant_get(whole, f"$.v.{f}", "variant")).alias(f"{f}_kind"))
    for f in ("ID", "DateTime"):
        stage.append(F.try_variant_get(whole, f"$.v.{f}", "string").alias(f"_{f}_text"))
    kinds = _once(parsed, *stage)
    out = []
    for f in ("ID", "DateTime"):
        out.append(F.when(F.col(f"{f}_kind") == "STRING", F.col(f"_{f}_text")).alias(f"{f}_str"))
    for f, sql_type in (("Junction", "bigint"), ("Vehicles", "int")):
        kind = F.col(f"{f}_kind")
        numeric = (kind == "BIGINT") | kind.startswith("DECIMAL")
        literal = F.col("_lit")[f]
        out.append(F.when(numeric & literal.rlike(_INTEGER_LITERAL), literal.try_cast(sql_type)).alias(f"{f}_int"))
    return kinds.select("*", *out).drop("_alone", "_field", "_lit", "_ID_text", "_DateTime_text")


def _once(df: DataFrame, *columns: Column) -> DataFrame:
    """Add ``columns`` as generator output, computed once per row and never inlined downstream."""
    return df.select("*", F.inline(F.array(F.struct(*columns))))


def null_or_absent(field: str) -> Column:
    kind = F.col(f"{field}_kind")
    return kind.isNull() | (kind == "VOID")


def present(field: str) -> Column:
    return F.col(f"{field}_kind").isNotNull()
