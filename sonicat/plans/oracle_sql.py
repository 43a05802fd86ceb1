"""Reusable SQL fragments for the DuckDB reference queries kept beside the jobs.

They restate the jobs' results in plain SQL over the same tables, for tests.
"""

# Trimmed release-date text parsed as Y, Y-M or Y-M-D naming a real date.
def parsed_date(col: str) -> str:
    t = f"regexp_replace({col}, '^\\s+|\\s+$', '', 'g')"
    return (
        f"CASE WHEN regexp_full_match({t}, '\\d{{4}}(-\\d{{1,2}}(-\\d{{1,2}})?)?') THEN "
        f"try_cast(printf('%04d-%02d-%02d', split_part({t}, '-', 1)::INT, "
        f"coalesce(nullif(split_part({t}, '-', 2), '')::INT, 1), "
        f"coalesce(nullif(split_part({t}, '-', 3), '')::INT, 1)) AS DATE) END"
    )


CURRENT_ALBUMS = "SELECT * FROM albums QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) = 1"
CURRENT_FEATURES = "SELECT * FROM audio_features QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) = 1"
CURRENT_POPULARITY = "SELECT * FROM track_popularity QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) = 1"
DISTINCT_TRACKS = "SELECT DISTINCT * FROM tracks"
GENRE_ARTISTS = "SELECT * FROM artists WHERE list_bool_or(list_transform(genres, lambda g: lower(g) = 'k-pop'))"
SLICE_ARTISTS = (
    f"SELECT * FROM ({GENRE_ARTISTS}) ORDER BY popularity DESC NULLS LAST, id ASC LIMIT 150 OFFSET 812"
)


def json_object(blob: str) -> str:
    """The message text when it is one valid JSON object, else NULL."""
    text = f"try(decode({blob}))"
    return f"(CASE WHEN {text} IS NOT NULL AND json_valid({text}) AND json_type({text}) = 'OBJECT' THEN {text} END)"


def json_string(obj: str, path: str) -> str:
    """A string field: strings unquoted, other JSON values as their text."""
    return (
        f"(CASE json_type({obj}, '{path}') WHEN 'VARCHAR' THEN json_extract_string({obj}, '{path}') "
        f"WHEN 'NULL' THEN NULL ELSE json_extract({obj}, '{path}')::VARCHAR END)"
    )


def json_int(obj: str, path: str) -> str:
    """An integer field: JSON integers in range, anything else NULL."""
    return f"(CASE WHEN json_type({obj}, '{path}') IN ('BIGINT', 'UBIGINT') THEN try_cast(json_extract({obj}, '{path}')::VARCHAR AS INTEGER) END)"


def json_present(obj: str, path: str, kind: str) -> str:
    """Whether a record field of ``kind`` decodes to a non-null value."""
    if kind == "string":
        return f"({json_string(obj, path)} IS NOT NULL)"
    if kind == "int":
        return f"({json_int(obj, path)} IS NOT NULL)"
    types = {"boolean": "'BOOLEAN'", "struct": "'OBJECT'", "array": "'ARRAY'", "double": "'DOUBLE', 'BIGINT', 'UBIGINT'"}[kind]
    return f"(coalesce(json_type({obj}, '{path}') IN ({types}), false))"


def json_double(obj: str, path: str) -> str:
    """A double field: any JSON number, anything else NULL."""
    return f"(CASE WHEN json_type({obj}, '{path}') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN json_extract({obj}, '{path}')::DOUBLE END)"


def stored_tracks_sql(extra: str = "") -> str:
    """Track messages decoded to a few stored fields, with their position."""
    obj = json_object("value")
    return (
        f'SELECT "partition", "offset", timestamp, {json_string("j", "$.id")} AS id, {json_string("j", "$.name")} AS name, '
        f'{json_int("j", "$.popularity")} AS popularity, {json_string("j", "$.release_year")} AS release_year, '
        + ", ".join(f"{json_double('j', '$.feature.' + f)} AS {f}" for f in ("danceability", "energy", "acousticness", "instrumentalness", "liveness", "speechiness"))
        + f' FROM (SELECT "partition", "offset", timestamp, {obj} AS j FROM messages WHERE topic = \'tracks\') {extra}'
    )


FEATURE_MEANS_OF_STORED_TRACKS = f"""
SELECT release_year, avg(danceability) AS danceability, avg(energy) AS energy, avg(acousticness) AS acousticness,
       avg(instrumentalness) AS instrumentalness, avg(liveness) AS liveness, avg(speechiness) AS speechiness
FROM ({stored_tracks_sql()}) WHERE release_year IS NOT NULL GROUP BY 1
"""


def json_value(node: str, kind) -> str:
    """SQL decoding JSON ``node`` (a JSON value) as ``kind``.

    ``kind`` is "string", "int", "double", "boolean", a list [element_kind],
    or a dict of field name to kind for a struct.
    """
    if isinstance(kind, dict):
        fields = ", ".join(f"'{name}': {json_value(f'json_extract({node}, {chr(39)}$.{name}{chr(39)})', k)}" for name, k in kind.items())
        return f"(CASE WHEN json_type({node}) = 'OBJECT' THEN {{{fields}}} END)"
    if isinstance(kind, list):
        inner = json_value("x", kind[0])
        return f"(CASE WHEN json_type({node}) = 'ARRAY' THEN list_transform(json_extract({node}, '$[*]'), lambda x: {inner}) END)"
    if kind == "string":
        return (
            f"(CASE json_type({node}) WHEN 'VARCHAR' THEN json_extract_string({node}, '$') "
            f"WHEN 'NULL' THEN NULL ELSE {node}::VARCHAR END)"
        )
    if kind == "int":
        return f"(CASE WHEN json_type({node}) IN ('BIGINT', 'UBIGINT') THEN try_cast({node}::VARCHAR AS INTEGER) END)"
    if kind == "double":
        return f"(CASE WHEN json_type({node}) IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN {node}::DOUBLE END)"
    if kind == "boolean":
        return f"(CASE WHEN json_type({node}) = 'BOOLEAN' THEN {node}::BOOLEAN END)"
    raise ValueError(kind)


def kind_of(data_type):
    """The decoding kind of a Spark data type."""
    from pyspark.sql.types import ArrayType, BooleanType, DoubleType, IntegerType, StringType, StructType

    if isinstance(data_type, StructType):
        return {f.name: kind_of(f.dataType) for f in data_type.fields}
    if isinstance(data_type, ArrayType):
        return [kind_of(data_type.elementType)]
    return {StringType: "string", IntegerType: "int", DoubleType: "double", BooleanType: "boolean"}[type(data_type)]


def decoded_record_sql(topic: str, schema) -> str:
    """Messages of ``topic`` decoded field by field against ``schema``, with their position."""
    fields = ", ".join(
        f"{json_value(f'json_extract(j, {chr(39)}$.{f.name}{chr(39)})', kind_of(f.dataType))} AS \"{f.name}\"" for f in schema.fields
    )
    return f'SELECT "partition", "offset", {fields} FROM (SELECT "partition", "offset", {json_object("value")} AS j FROM messages WHERE topic = \'{topic}\')'
