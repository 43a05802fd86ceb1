"""Schemas of frames that keep their own columns next to new ones."""

from pyarrow import Array, RecordBatch
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr
from pyspark.sql.types import StructField, StructType, _parse_datatype_string


def with_columns(docs: DataFrame, **types: str) -> StructType:
    """The schema of ``docs`` with the named columns set to the given types: replaced in place, or added at the end."""
    new = {name: StructField(name, _parse_datatype_string(kind)) for name, kind in types.items()}
    kept = [new.pop(field.name, field) for field in docs.schema]
    return StructType([*kept, *new.values()])


def filled(batch: RecordBatch, schema: StructType, **columns: Array) -> RecordBatch:
    """``batch`` with the given columns, in the order of a schema made by :func:`with_columns`."""
    own = dict(zip(batch.schema.names, batch.columns, strict=True)) | columns
    return RecordBatch.from_arrays([own[name] for name in schema.names], names=schema.names)


def unused(docs: DataFrame, name: str) -> str:
    """``name``, or a longer one where ``docs`` has a column of that name."""
    taken = {column.lower() for column in docs.columns}
    while name.lower() in taken:
        name += "_"
    return name


#: Entries of a few numbers each that every task may hold, about 50 MB.
BROADCAST_ENTRIES = 1_500_000


def light(df: DataFrame, entries: str = "1") -> DataFrame:
    """``df``, marked for broadcast where it has few enough ``entries`` (an expression per row); counting them should be cheap."""
    total = df.agg(expr(f"coalesce(sum({entries}), 0)")).first()[0]
    return broadcast(df) if total <= BROADCAST_ENTRIES else df
