"""Strict JSON decoding with built-in expressions.

On its own, `from_json` ignores text after the first value, can return partial results for a
malformed document, and keeps the earlier value of a duplicate key when the last has the wrong type.
Here, anything other than exactly one complete JSON object decodes to null, and a type mismatch
nulls only the affected field. Valid input, by far the most common case, is parsed only once.
"""

import secrets

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    StructField,
    StructType,
)

# Key of the envelope that wraps the input. Randomised per run so payloads cannot collide with it.
_SENTINEL = f"seal_{secrets.token_hex(8)}"

# Skipping a value uses no stack space at any nesting depth, but decoding it as a variant does.
_UNLIMITED = 2**31 - 1
_VARIANT_DEPTH = 500

# For each declared type, a pattern matching the compatible `schema_of_variant` type names.
_COMPATIBLE_TYPE_PATTERNS = {
    "string": "^STRING",
    "integer": "^BIGINT",
    "long": "^BIGINT",
    "double": "^(BIGINT|DECIMAL|DOUBLE)",
}


def numbers(*names: str) -> StructType:
    """Build a struct schema with one double field per name."""
    return StructType([StructField(name, DoubleType()) for name in names])


def with_json_object(
    df: DataFrame, name: str, text: Column, schema: StructType
) -> DataFrame:
    """Parse `text` with `schema` into column `name`; null unless it is one complete JSON object."""
    parsed = f"get(_parsed.{_SENTINEL}, 0)"
    projected = f"named_struct({', '.join(f'{name!r}, {parsed}.{name}' for name in schema.names)})"
    document = f"""CASE
        WHEN _parsed.flawed IS NULL
            THEN if({parsed} IS NOT NULL AND get(_parsed.{_SENTINEL}, 1).{_SENTINEL}, {projected}, NULL)
        WHEN {_is_object("_text", _VARIANT_DEPTH)} THEN {_reparse_with_type_checks("_text", parsed, schema)}
        WHEN {_is_object("_text")} THEN {projected} END"""
    return (
        df.withColumn("_text", text)
        .withColumn("_parsed", F.expr(_parse_with_sentinel("_text", schema)))
        # The generator blocks predicate pushdown, which would reparse the text for each filter.
        .withColumn(name, F.expr(f"explode(array({document}))"))
        .drop("_text", "_parsed")
    )


def is_json_object(column: str) -> Column:
    """Check whether `column` contains exactly one complete JSON object."""
    return F.expr(_is_object(column))


def first_object(text: Column, name: str, elements: Column) -> Column:
    """Return the first of `elements`, decoded from array `name` in `text`, if it is an object.

    Once decoded as text, an object is indistinguishable from a string containing one. Such strings
    require an escape or a quoted brace, so only input containing either is reparsed to check.
    """
    raw_array = F.from_json(text, f"{name} string")[name]
    is_string = text.rlike(r'\\|"\s*\{') & raw_array.rlike(r'^\[\s*"')
    return F.when(is_string, None).otherwise(F.get(elements, 0))


def string_field(text: Column, name: str) -> Column:
    """Return field `name` of the JSON object `text`, or null if it is not a string."""
    value = F.from_json(text, f"{name} variant")[name]
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))


# The functions below accept and return SQL strings. Building an expression of this size from a
# string takes one JVM call instead of hundreds.


def _parse_with_sentinel(
    text: str, schema: StructType, max_depth: int = _UNLIMITED
) -> str:
    """Parse `text` in an array whose second element is the sentinel only if `text` is one value."""
    element_schema = StructType([*schema, StructField(_SENTINEL, BooleanType())])
    wrapped_json = (
        f"""concat('{{"{_SENTINEL}":[', {text}, ',{{"{_SENTINEL}":true}}]}}')"""
    )
    options = f"""map(
        'allowSingleQuotes', 'false',
        'allowNonNumericNumbers', 'false',
        'maxNestingDepth', '{max_depth}',
        'columnNameOfCorruptRecord', 'flawed')"""
    envelope_schema = (
        f"{_SENTINEL} array<{element_schema.simpleString()}>, flawed string"
    )
    return f"from_json({wrapped_json}, '{envelope_schema}', {options})"


def _is_object(text: str, max_depth: int = _UNLIMITED) -> str:
    """Check for a complete object, which parses the same as `{}` under an empty schema."""
    parsed, empty = (
        _parse_with_sentinel(expr, StructType(), max_depth) for expr in (text, "'{}'")
    )
    return f"({parsed} <=> {empty})"


def _reparse_with_type_checks(text: str, initial_parse: str, schema: StructType) -> str:
    """Reparse each nesting level with permissive types, then validate the types against `schema`.

    `initial_parse` is null when the text came from a JSON string rather than an actual object.
    """
    permissive_fields, validated_fields = [], []
    for field in schema:
        dtype = field.dataType
        value = f"level.{field.name}"
        if isinstance(dtype, StructType):
            parse_type = "string"
            value = _reparse_with_type_checks(
                value, f"{initial_parse}.{field.name}", dtype
            )
        elif isinstance(dtype, ArrayType):
            parse_type = dtype.simpleString()
        else:
            is_compatible = f"schema_of_variant({value}) RLIKE '{_COMPATIBLE_TYPE_PATTERNS[dtype.typeName()]}'"
            parse_type = "variant"
            value = (
                f"try_cast(if({is_compatible}, {value}, NULL) AS {dtype.typeName()})"
            )
        permissive_fields.append(f"{field.name} {parse_type}")
        validated_fields.append(f"'{field.name}', {value}")
    # Bind the level to a lambda argument so it is parsed once rather than once per field.
    parsed_level = f"from_json({text}, '{', '.join(permissive_fields)}')"
    decoded = f"transform(array({parsed_level}), level -> named_struct({', '.join(validated_fields)}))[0]"
    return f"if({initial_parse} IS NULL, NULL, {decoded})"
