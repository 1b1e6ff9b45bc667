"""JSON access through Spark's VARIANT type.

``strict_json`` accepts exactly one JSON value with nothing after it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def strict_json(text: Column) -> Column:
    """Parse text as one JSON value; NULL when invalid or followed by more text.

    Exactly one value means that the array around the text has an element 0
    and no element 1.  Text after the value could close that array early, but
    then it cannot close an object as well, so the text must also parse as a
    field.
    """
    wrapped = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    first = F.try_variant_get(wrapped, "$[0]", "variant")
    in_object = F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}")))
    return F.when(F.try_variant_get(wrapped, "$[1]", "variant").isNull() & in_object.isNotNull(), first)


def strict_object(text: Column) -> Column:
    """Parse text as one JSON object; NULL for anything else.

    Once the text parses as a single value, it is an object exactly when its
    first non-blank character is an opening brace, which is cheaper to test
    than the type of a large document.
    """
    return F.when(text.rlike(r"^[ \t\n\r]*\{"), strict_json(text))


def json_type(v: Column) -> Column:
    """JSON type name of a variant: null, string, number, boolean, object or array.

    NULL when the variant itself is NULL (an absent field).
    """
    sch = F.schema_of_variant(v)
    return (F.when(v.isNull(), F.lit(None).cast("string"))
            .when(sch == "VOID", "null")
            .when(sch == "STRING", "string")
            .when(sch == "BOOLEAN", "boolean")
            .when(sch.startswith("OBJECT"), "object")
            .when(sch.startswith("ARRAY"), "array")
            .otherwise("number"))


def field(v: Column, name: str) -> Column:
    """The variant value of a top-level field (NULL when absent)."""
    return F.try_variant_get(v, f"$.{name}" if name.isidentifier() else f"$['{name}']", "variant")


def string_or_null(v: Column) -> Column:
    """The JSON string value, NULL for any other type."""
    return F.when(json_type(v) == "string", F.try_variant_get(v, "$", "string"))


def number_or_null(v: Column) -> Column:
    """The JSON number as a double, NULL for any other type."""
    return F.when(json_type(v) == "number", F.try_variant_get(v, "$", "double"))
