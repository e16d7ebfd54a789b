"""Strict JSON parsing with explicit schemas.

By default, `from_json` accepts single quotes and trailing content, and coerces any value to a
string for string fields. Malformed or mistyped quote data must become null instead.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType, VariantType

from tickwatch.schemas import STRING, TIME, LONG, build_schema

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_JSON_STRING_TYPES = (STRING, TIME)


def wire_schema(schema: StructType) -> StructType:
    """Build the parsing schema for a flat JSON object. Extract its fields with `json_value`."""
    field_types = {
        f.name: VariantType() if f.dataType in _JSON_STRING_TYPES else f.dataType
        for f in schema
    }
    return build_schema(**field_types)


def json_value(field: Column, data_type: DataType) -> Column:
    """Extract the value of a `wire_schema` field.

    String and timestamp fields are returned as strings, or null if the value is not a JSON string.
    """
    if data_type not in _JSON_STRING_TYPES:
        return field
    return F.when(F.schema_of_variant(field) == "STRING", field.cast("string"))


def parse_object(text: Column, schema: StructType) -> Column:
    """Parse exactly one complete JSON object, returning null for any other input.

    Missing or mistyped fields become null without affecting other fields. The input is parsed as
    the first element of an array, followed by a sentinel that is only reached if there is no
    trailing content. The sentinel holds the hash of the input, so the input cannot forge it.
    """
    envelope = F.concat(
        F.lit("["), text, F.lit(',{"_seal":'), F.xxhash64(text), F.lit("}]")
    )
    envelope_schema = ArrayType(build_schema(schema, _seal=LONG))

    def unwrap_envelope(parsed: Column) -> Column:
        has_valid_sentinel = (F.size(parsed) == 2) & (
            F.get(parsed, 1)["_seal"] == F.xxhash64(text)
        )
        return F.when(has_valid_sentinel, F.get(parsed, 0).dropFields("_seal"))

    # Bind the result to a lambda variable so it is parsed once despite being referenced three times.
    return F.transform(
        F.array(F.from_json(envelope, envelope_schema, _STRICT_JSON_OPTIONS)),
        unwrap_envelope,
    )[0]
