"""JSON objects without a declared schema.

Objects are read as VARIANT values, which keep every field with its own type, so
fields that nobody has announced neither stop a load nor get lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_IS_OBJECT = "(schema_of_variant({0}) LIKE 'OBJECT<%')"
# What schema_of_variant calls a value; all other types are numbers.
_KINDS = {"VOID": "null", "STRING": "string", "BOOLEAN": "boolean", "ARRAY<": "array", "OBJECT<": "object"}


def parsed(body: str) -> str:
    """SQL for the one JSON value that text ``body`` holds, or NULL."""
    # As the only element of an array: more text before or after the value
    # then makes the whole invalid, and white space does not.
    whole = f"from_json(concat('[', {body}, ']'), 'array<variant>')"
    return f"CASE WHEN size({whole}) = 1 THEN {whole}[0] END"


def objects_in(value: str) -> str:
    """SQL for a VARIANT ``value`` as an array of objects, or NULL if it is anything else."""
    elements = f"try_variant_get({value}, '$', 'array<variant>')"
    return f"CASE WHEN schema_of_variant({value}) LIKE 'ARRAY<%' AND forall({elements}, o -> o IS NOT NULL AND {_IS_OBJECT.format('o')}) THEN {elements} END"


def field_types(objects: DataFrame, by: list[str], object_col: str = "object") -> DataFrame:
    """In how many objects each field has a value of each JSON type, for each
    value of the columns ``by``. Names are kept as sent, letter case included."""
    kind = "schema_of_variant(value)"
    cases = " ".join(f"WHEN {kind} LIKE '{start}%' THEN '{name}'" for start, name in _KINDS.items())
    fields = objects.lateralJoin(objects.sparkSession.tvf.variant_explode(F.col(object_col).outer()))
    return (fields.where("key IS NOT NULL").selectExpr(*by, "key AS field", f"CASE {cases} ELSE 'number' END AS type")
            .groupBy(*by, "field", "type").agg(F.count(F.lit(1)).alias("objects")))
