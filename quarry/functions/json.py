"""JSON bodies of the answer endpoint, parsed into variants inside the JVM."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


def parse(body) -> Column:
    """Variant of a JSON text; NULL when the text is not JSON.

    The parser stops after the first value, so the text must also parse inside an array and
    inside an object, where anything that follows is an error.  Objects may repeat a key, as JSON
    allows; the last value counts.  Spark refuses them by default, so the session is told to accept them.
    """
    session = SparkSession.getActiveSession()
    if session is not None:
        session.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    body = F.col(body) if isinstance(body, str) else body
    in_array = F.try_parse_json(F.concat(F.lit("["), body, F.lit("]")))
    in_object = F.try_parse_json(F.concat(F.lit('{"v":'), body, F.lit("}")))
    return F.when(in_array.isNotNull() & in_object.isNotNull(), F.try_parse_json(body))


def json_type(v: Column) -> Column:
    """JSON type name of a variant: string, number, boolean, null, object or array.

    A SQL NULL (an absent field) gives NULL.
    """
    s = F.schema_of_variant(v)
    return (
        F.when(v.isNull(), F.lit(None))
        .when(s == "STRING", "string")
        .when(s == "BOOLEAN", "boolean")
        .when(s == "VOID", "null")
        .when(s.startswith("OBJECT"), "object")
        .when(s.startswith("ARRAY"), "array")
        .otherwise("number")
    )


def field(v: Column, name: str) -> Column:
    """A top-level field of a variant object, as a variant (NULL if absent)."""
    return F.try_variant_get(v, f"$['{name}']", "variant")


def as_array(v: Column) -> Column:
    """array<variant> if the variant is a JSON array, else NULL."""
    return F.when(json_type(v) == "array", F.try_variant_get(v, "$", "array<variant>"))


def as_string(v: Column) -> Column:
    """The string if the variant is a JSON string, else NULL."""
    return F.when(json_type(v) == "string", F.try_variant_get(v, "$", "string"))


def as_text(v: Column) -> Column:
    """A JSON string as itself; any other value as its JSON text."""
    return F.when(json_type(v) == "string", F.try_variant_get(v, "$", "string")).otherwise(
        F.to_json(v)
    )
