"""Task parameters are a JSON object stored as text.

``decode_parameters`` parses it once into a ``map<string,string>``: string
values are returned unchanged, numbers as their JSON text ('8'), nested values
as JSON text, and JSON null as null. Text that is null, empty, truncated, not
JSON, JSON other than an object, or an object with more text behind it gives a
null map, so its row is kept with null features instead of failing the job.

``decode_parameter_values`` keeps each value's JSON kind (string, number, null,
array, object, boolean) for the inventory and coverage reports.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from taskcast.config import PARAMETER_KEYS


# Strict JSON: no single quotes and no NaN/Infinity literals, so the decoder
# accepts exactly the objects a standard JSON parser accepts.
JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _only_object(text: Column | str, values: str) -> Column:
    """The JSON object that is all of ``text``, as a map; null for anything else.

    The parser stops at the end of the first value. As the first of two elements
    of an array, an object with anything behind it fails or adds elements.
    """
    c = F.col(text) if isinstance(text, str) else text
    found = F.from_json(F.concat(F.lit("["), c, F.lit(",null]")), f"array<map<string,{values}>>", JSON_OPTIONS)
    return F.get(F.filter(F.array(found), lambda x: F.size(x) == 2), 0)[0]


def decode_parameters(text: Column | str) -> Column:
    """JSON object text to ``map<string,string>``; null for anything else."""
    return _only_object(text, "string")


def decode_parameter_values(text: Column | str) -> Column:
    """JSON object text to ``map<string,variant>``, keeping each value's JSON kind."""
    return _only_object(text, "variant")


def last_occurrence_entries(m: Column) -> Column:
    """Map entries with a repeated key reduced to its last occurrence."""
    entries = F.map_entries(m)
    keys = F.transform(entries, lambda x: x["key"])
    return F.filter(
        entries,
        lambda e, i: ~F.array_contains(F.slice(keys, i + 2, F.greatest(F.size(keys), F.lit(1))), e["key"]),
    )


def with_parameters(df, text: str = "task_parameters", name: str = "_params"):
    """Add the decoded parameter map as its own column.

    Reading several keys from one projected map column parses the JSON once
    per row: Catalyst does not inline a costly expression that is used more
    than once, whereas repeating ``from_json`` per key would parse it per key.
    """
    return df.withColumn(name, decode_parameters(text))


def extract_parameters(params: Column | str, keys=PARAMETER_KEYS, skip=()) -> list[Column]:
    """One column per (column name, JSON key); a missing key or JSON null gives null."""
    m = F.col(params) if isinstance(params, str) else params
    return [m.getItem(key).alias(name) for name, key in keys if name not in skip]


def variant_kind(v: Column) -> Column:
    """Kind of a VARIANT value: 'null', 'string', 'number', 'array', 'object', 'boolean'.

    SQL null (no value at all) stays null.
    """
    t = F.schema_of_variant(v)
    return (
        F.when(v.isNull(), F.lit(None).cast("string"))
        .when(t == "VOID", "null")
        .when(t == "STRING", "string")
        .when(t == "BOOLEAN", "boolean")
        .when(t.startswith("ARRAY"), "array")
        .when(t.startswith("OBJECT"), "object")
        .otherwise("number")
    )
