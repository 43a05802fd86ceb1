"""Which fields and types JSON messages really carry, at any depth.

Messages are parsed into Spark variants and opened level by level with array
functions, inside each row: nothing is shuffled until the final count. How deep
the messages go is not known beforehand, so after every ``LEVELS`` levels the
rows are written out and those with anything left to open go on.
"""

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sonicat.functions.records import message_problem
from sonicat.workspace import materialize

#: Levels opened before the rows are written out.
LEVELS = 6

# A JSON string, or a number of which one digit, with one of its fraction or exponent, is enough to tell its type.
_STRING_OR_NUMBER = r'("[^"\\]*+(?:\\.[^"\\]*+)*+")|-?\d*(\d(?:\.\d|[eE][-+]?\d)?)\d*(?:[eE][-+]?\d+)?'

_TYPE_OF = """CASE WHEN is_variant_null({v}) THEN 'null'
    WHEN schema_of_variant({v}) LIKE 'OBJECT%' THEN 'object' WHEN schema_of_variant({v}) LIKE 'ARRAY%' THEN 'array'
    WHEN schema_of_variant({v}) = 'STRING' THEN 'string' WHEN schema_of_variant({v}) = 'BOOLEAN' THEN 'boolean'
    WHEN schema_of_variant({v}) = 'BIGINT' THEN 'integer' ELSE 'decimal' END"""

# Members of an object, or elements of an array, with their paths.
_CHILDREN = """flatten(transform(inner, x -> concat(
    transform(map_entries(coalesce(try_cast(x.v AS MAP<STRING, VARIANT>), map())), e -> struct(concat_ws('.', x.path, e.key) AS path, e.value AS v)),
    transform(coalesce(try_cast(x.v AS ARRAY<VARIANT>), array()), e -> struct(concat(x.path, '[]') AS path, e AS v)))))"""


def _parsed(value: Column) -> Column:
    """The message as a variant, with its numbers shortened: a variant doesn't tell ``1.0`` from ``1`` in long ones."""
    return F.try_parse_json(F.regexp_replace(value.cast("string"), _STRING_OR_NUMBER, "$1$2"))


def _open_level(rows: DataFrame) -> DataFrame:
    """Add the fields below ``inner`` to ``found`` and keep those that hold more in ``inner``."""
    typed = f"transform({_CHILDREN}, c -> struct(c.path AS path, c.v AS v, {_TYPE_OF.format(v='c.v')} AS type))"
    opened = rows.withColumn("level", F.expr(typed))
    found = F.expr("array_union(found, transform(level, c -> struct(c.path AS path, c.type AS type)))")
    inner = F.expr("transform(filter(level, c -> c.type IN ('object', 'array')), c -> struct(c.path AS path, c.v AS v))")
    return opened.select("topic", found.alias("found"), inner.alias("inner"))


def _fields_of(text: str) -> list[dict]:
    """Distinct (path, type) of one JSON object, repeated keys included."""
    found, left = {}, [(None, json.loads(text, object_pairs_hook=lambda pairs: ("object", pairs), parse_int=lambda _: 0, parse_float=lambda _: 0.5))]
    while left:
        path, value = left.pop()
        if isinstance(value, tuple):
            kind, inner = "object", [(key if path is None else f"{path}.{key}", v) for key, v in value[1]]
        elif isinstance(value, list):
            kind, inner = "array", [(f"{path}[]", v) for v in value]
        else:
            kind, inner = {str: "string", bool: "boolean", int: "integer", float: "decimal"}.get(type(value), "null"), []
        if path is not None:
            found[path, kind] = None
        left += inner
    return [{"path": path, "type": kind} for path, kind in found]


def _fields_of_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for rows in batches:
        yield pd.DataFrame({"topic": rows["topic"], "found": [_fields_of(text) for text in rows["text"]]})


def message_fields(messages: DataFrame, work: str) -> DataFrame:
    """For each topic, the path and type of every JSON value, and how many messages hold one: (topic, path, type, messages).

    Paths join keys with dots and mark array elements with ``[]``. A number without
    fraction or exponent is an ``integer``, any other a ``decimal``. Messages that are
    not one JSON object are left out. A variant can't hold an object that repeats a
    key; the few messages with one are read in Python. ``work`` is a shared folder.
    """
    texts = messages.where(message_problem(F.col("value")).isNull()).select("topic", "value", _parsed(F.col("value")).alias("v"))
    repeated = texts.where(F.col("v").isNull()).select("topic", F.col("value").cast("string").alias("text"))
    nothing = F.expr("CAST(array() AS ARRAY<STRUCT<path: STRING, type: STRING>>)")
    left = texts.where(F.col("v").isNotNull()).select("topic", nothing.alias("found"), F.expr("array(struct(CAST(NULL AS STRING) AS path, v))").alias("inner"))
    found = repeated.mapInPandas(_fields_of_rows, "topic string, found array<struct<path: string, type: string>>")
    step = 0
    while step == 0 or not left.isEmpty():
        for _ in range(LEVELS):
            left = _open_level(left)
        opened = materialize(left, f"{work}/fields-{step}")
        found = found.unionByName(opened.where(F.size("inner") == 0).select("topic", "found"))
        left = opened.where(F.size("inner") > 0)
        step += 1
    each = found.select("topic", F.explode("found").alias("field"))
    return each.groupBy("topic", "field.path", "field.type").agg(F.count(F.lit(1)).alias("messages"))
