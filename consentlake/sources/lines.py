"""Raw delivered JSON lines: classify, read strictly, normalised or leniently, profile.

Input is a table of lines (``object_key``, ``line_no``, ``value``, ...) where
an object key looks like ``<entity>/landing/yyyy/mm/dd/<name>.json`` and the
entity (customer, accelerometer, step_trainer) selects the declared schema.

Three readers share one parse per line:

* strict      - keys matched ignoring case with dots read as underscores,
                numbers accepted from numeric text; any misfit makes the
                line malformed and a strict load fails;
* normalized  - the same rules, malformed lines skipped;
* lenient     - exact key names and exact JSON types, misfits skipped.

Blank (empty or white-space-only) lines are never errors.  Everything runs
as column expressions inside whole-stage code generation; no Python runs
per line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from ..functions.columns import first_path_segment
from ..functions.json import (
    is_blank,
    is_number,
    json_type,
    json_type_of,
    normalize_key,
    normalize_object,
    number_texts,
    object_of,
    once,
    read_value,
    variant_parts,
    wrapped_parse,
)
from ..schemas import LANDING_SCHEMAS

LINE_KEY = ["object_key", "line_no"]


class MalformedLines(ValueError):
    """A strict load met malformed lines, and nothing was loaded; ``lines`` holds them where the load kept them."""

    lines: DataFrame | None = None


def parsed_lines(lines: DataFrame, *keep: Column) -> DataFrame:
    """Lines with ``entity``, ``blank`` and the parsed object map ``obj`` (parsed once), and the columns to ``keep``."""
    staged = lines.select(
        "object_key",
        "line_no",
        "value",
        first_path_segment(F.col("object_key")).alias("entity"),
        F.coalesce(is_blank(F.col("value")), F.lit(True)).alias("blank"),
        *keep,
        once(wrapped_parse(F.col("value")).alias("_wrapped")),
    )
    return staged.select("*", object_of(F.col("value"), F.col("_wrapped")).alias("obj")).drop("_wrapped")


def with_sent_numbers(staged: DataFrame, text_types: list[str]) -> DataFrame:
    """Add ``_sent``, the object with numbers as they were sent, for lines with a number in a text column.

    ``text_types`` names the columns with the value types of the text columns.
    """
    needed = F.array_contains(F.array(*[F.coalesce(is_number(F.col(t)), F.lit(False)) for t in text_types]), True)
    raw = staged.select("*", once(F.when(needed, number_texts(F.col("value"))).alias("_raw")))
    return raw.select("*", once(normalize_object(F.col("_raw")).alias("_sent"))).drop("_raw")


def typed_rows(parsed: DataFrame, schema: StructType, normalized: bool, lenient: bool) -> DataFrame:
    """Parsed lines with typed columns of ``schema`` and a ``good`` flag.

    Built in stages (object with normalised keys, value per column, then
    its type and text, then the typed value) so each variant is inspected
    once per line and the generated code stays small.
    """
    obj = normalize_object(F.col("obj")) if normalized else F.col("obj")
    staged = parsed.select(*LINE_KEY, "value", "blank", once(obj.alias("_obj")))
    staged = staged.select(
        *LINE_KEY,
        "value",
        "blank",
        F.col("_obj").isNotNull().alias("_object_ok"),
        *[
            F.col("_obj")[f.name.lower() if normalized else f.name].alias(f"_v{i}")
            for i, f in enumerate(schema.fields)
        ],
    )
    staged = staged.select(
        *LINE_KEY,
        "value",
        "blank",
        "_object_ok",
        once(
            *[
                part
                for i, f in enumerate(schema.fields)
                for part in variant_parts(F.col(f"_v{i}"), f.dataType, f"_p{i}")
            ]
        ),
    )
    staged = with_sent_numbers(staged, [f"_p{i}_t" for i, f in enumerate(schema.fields) if f.dataType == StringType()])
    values, good = [], F.col("_object_ok")
    for i, f in enumerate(schema.fields):
        value, fit = read_value(f"_p{i}", f.dataType, lenient, F.col("_sent")[f.name.lower()])
        values.append(value.alias(f.name))
        good = good & fit
    return staged.select(
        *LINE_KEY, "value", "blank", F.coalesce(good, F.lit(False)).alias("good"), *values
    )


def _typed(parsed: DataFrame, entity: str, normalized: bool, lenient: bool) -> DataFrame:
    """Lines of one entity with typed columns of its declared schema and a ``good`` flag."""
    rows = parsed.where(parsed["entity"] == entity)
    return typed_rows(rows, LANDING_SCHEMAS[entity], normalized, lenient)


def _undeclared(obj: Column, entity: Column) -> Column:
    """The values of an object under names that its entity's schema lacks: name, variant and its type."""
    known = None
    for name, schema in LANDING_SCHEMAS.items():
        names = F.array(*[F.lit(f.name.lower()) for f in schema.fields])
        known = F.when(entity == name, names) if known is None else known.when(entity == name, names)
    others = F.filter(F.map_entries(obj), lambda e: ~F.array_contains(known, e["key"]))
    return F.transform(others, lambda e: F.struct(e["key"].alias("name"), e["value"].alias("v"), F.schema_of_variant(e["value"]).alias("t")))


def classify_typed(lines: DataFrame, undeclared: bool = False) -> DataFrame:
    """Every line with entity, class and typed values under its entity's declared schema.

    With ``undeclared``, a column ``extra`` maps each unknown field of a good
    line, by its name as a column, to its JSON type and its text as sent.

    One pass over the lines: each line is parsed once and only its own
    entity's columns are filled (the others stay null).  ``class`` is
    ``blank``, ``good`` or ``malformed``; lines of an entity with no
    declared schema are malformed.  Used to classify and to stage a
    delivery before writing it to several tables.
    """
    parsed = parsed_lines(lines)
    fields = [
        (entity, i, f) for entity, schema in LANDING_SCHEMAS.items() for i, f in enumerate(schema.fields)
    ]
    staged = parsed.select(
        *LINE_KEY, "value", "entity", "blank", once(normalize_object(F.col("obj")).alias("_obj"))
    )
    staged = staged.select(
        *LINE_KEY,
        "value",
        "entity",
        "blank",
        F.col("_obj").isNotNull().alias("_object_ok"),
        *[
            F.when(F.col("entity") == entity, F.col("_obj")[f.name.lower()]).alias(f"_v_{entity}_{i}")
            for entity, i, f in fields
        ],
        *([once(_undeclared(F.col("_obj"), F.col("entity")).alias("_others"))] if undeclared else []),
    )
    others = []
    if undeclared:
        fraction = F.exists("_others", lambda e: is_number(e["t"]) & (e["t"] != "BIGINT"))
        others = ["_others", F.when(fraction, "DOUBLE").alias("_others_t")]
    staged = staged.select(
        *LINE_KEY,
        "value",
        "entity",
        "blank",
        "_object_ok",
        *others,
        once(
            *[
                part
                for entity, i, f in fields
                for part in variant_parts(F.col(f"_v_{entity}_{i}"), f.dataType, f"_p_{entity}_{i}")
            ]
        ),
    )
    text_types = [f"_p_{e}_{i}_t" for e, i, f in fields if f.dataType == StringType()]
    staged = with_sent_numbers(staged, text_types + ["_others_t"] * undeclared)
    good = None
    values: dict[str, list] = {}
    types = {}
    for entity, schema in LANDING_SCHEMAS.items():
        fits = F.col("_object_ok")
        for i, f in enumerate(schema.fields):
            value, fit = read_value(f"_p_{entity}_{i}", f.dataType, False, F.col("_sent")[f.name.lower()])
            values.setdefault(f.name, []).append(value)
            types[f.name] = f.dataType
            fits = fits & fit
        branch = F.col("entity") == entity
        good = F.when(branch, fits) if good is None else good.when(branch, fits)
    good = F.coalesce(good.otherwise(F.lit(False)), F.lit(False))
    cls = F.when(F.col("blank"), "blank").when(good, "good").otherwise("malformed")
    return staged.select(
        "entity",
        cls.alias("class"),
        *LINE_KEY,
        "value",
        *[
            (F.coalesce(*vs) if len(vs) > 1 else vs[0]).cast(types[name]).alias(name)
            for name, vs in values.items()
        ],
        *([F.when(cls == "good", _extra(F.col("_others"), F.col("_sent"))).alias("extra")] if undeclared else []),
    )


def _extra(others: Column, sent: Column) -> Column:
    """Unknown fields as a map from name to JSON type and text; numbers with a fraction or exponent as sent."""

    def entry(e: Column) -> Column:
        as_sent = F.when(is_number(e["t"]) & (e["t"] != "BIGINT"), F.try_variant_get(sent[e["name"]], "$", "string"))
        text = F.coalesce(as_sent, F.try_variant_get(e["v"], "$", "string"))
        return F.struct(e["name"].alias("key"), F.struct(json_type_of(e["t"]).alias("type"), text.alias("text")).alias("value"))

    return F.map_from_entries(F.transform(others, entry))


def classify_lines(lines: DataFrame) -> DataFrame:
    """Every line with its entity and class: ``blank``, ``malformed`` or ``good``."""
    return classify_typed(lines).select(*LINE_KEY, "value", "entity", "class")


def malformed_lines(lines: DataFrame) -> DataFrame:
    """Every non-blank line that does not fit its entity's declared schema."""
    return classify_lines(lines).where(F.col("class") == "malformed").select(
        "object_key", "line_no", "entity", "value"
    )


def read_lines(lines: DataFrame, entity: str, mode: str = "normalized") -> DataFrame:
    """Typed rows of one entity's good lines, with ``object_key`` and ``line_no``.

    ``mode`` is ``normalized`` (declared rules, malformed lines skipped) or
    ``lenient`` (exact key names and JSON types, misfits skipped).
    """
    if mode not in ("normalized", "lenient"):
        raise ValueError(f"mode must be normalized or lenient, not {mode!r}")
    typed = _typed(parsed_lines(lines), entity, normalized=mode == "normalized", lenient=mode == "lenient")
    columns = [f.name for f in LANDING_SCHEMAS[entity].fields]
    return typed.where(~F.col("blank") & F.col("good")).select(*LINE_KEY, *columns)


def key_types(lines: DataFrame, **keep: Column) -> DataFrame:
    """(entity, key, json_type) for every key of every line that parses as one object, and named columns to ``keep``."""
    parsed = parsed_lines(lines, *(c.alias(name) for name, c in keep.items())).where(F.col("obj").isNotNull())
    entries = parsed.select("entity", *keep, F.explode("obj").alias("key", "v"))
    return entries.select("entity", *keep, "key", json_type(F.col("v")).alias("json_type"))


def profile_fields(lines: DataFrame) -> DataFrame:
    """Occurrences of each (entity, key as sent, JSON type); keys keep case and dots."""
    return (
        key_types(lines)
        .groupBy("entity", F.col("key").alias("field"), "json_type")
        .agg(F.count(F.lit(1)).alias("lines"))
    )


def widest_type(types: Column) -> Column:
    """Widest type over a set of non-null JSON types (string for any other mix)."""

    def only(allowed: list[str]) -> Column:
        return F.forall(types, lambda t: t.isin(*allowed))

    return (
        F.when(F.size(types) == 0, F.lit("string"))
        .when(only(["bigint"]), F.lit("bigint"))
        .when(only(["bigint", "double"]), F.lit("double"))
        .when(only(["boolean"]), F.lit("boolean"))
        .otherwise(F.lit("string"))
    )


def discover_schema(lines: DataFrame, prefix: str = "raw_", suffix: str = "_landing") -> DataFrame:
    """(table_name, column_name, data_type) found in each landing folder's lines.

    Column names are keys lower-cased with dots as underscores; keys equal
    after that are one column; the type is the widest over non-null values.
    Counts are combined per map task first, so each (folder, key, type)
    travels once per task however many lines carry it.
    """
    per_type = (
        key_types(lines)
        .groupBy("entity", normalize_key(F.col("key")).alias("column_name"), "json_type")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return per_type.groupBy("entity", "column_name").agg(
        widest_type(F.collect_set(F.when(F.col("json_type") != "null", F.col("json_type")))).alias(
            "data_type"
        )
    ).select(
        F.concat(F.lit(prefix), F.col("entity"), F.lit(suffix)).alias("table_name"),
        "column_name",
        "data_type",
    )


def land_raw_lines(lines: DataFrame, root: str) -> dict[str, str]:
    """Copy delivered lines into per-entity landing folders as JSON text files.

    ``<root>/<entity>/landing/`` receives every line of that entity exactly
    as sent (blank and malformed lines included), which is what the landing
    zone holds after a transfer.  One write, partitioned by entity.
    """
    staged = lines.select(first_path_segment(F.col("object_key")).alias("entity"), "value")
    path = f"{root.rstrip('/')}/_delivered"
    staged.write.partitionBy("entity").text(path)
    entities = [r.entity for r in staged.select("entity").distinct().collect()]
    return {e: f"{path}/entity={e}" for e in entities}


def approx_distinct_values(lines: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct non-null values per entity and declared column.

    One pass over the lines: good lines of every entity are typed once and
    each column feeds a HyperLogLog sketch (Apache DataSketches, 2^14
    buckets: about 0.8% relative standard error).  Sketches are small
    binary buffers merged map-side, so no value list is ever shuffled.
    Floats compare by value (-0.0 counts as 0.0).
    """
    from pyspark.sql.types import FloatType

    typed = classify_typed(lines).where(F.col("class") == "good")
    sketches = []
    for entity, schema in LANDING_SCHEMAS.items():
        for f in schema.fields:
            c = F.col(f.name)
            if isinstance(f.dataType, FloatType):
                c = (c.cast("double") + F.lit(0.0)).cast("string")
            if isinstance(f.dataType, StringType):
                c = F.concat(F.lit("="), c)  # sketches skip empty strings
            own = F.when(F.col("entity") == entity, c)
            sketches.append(F.hll_sketch_agg(own, lg_config_k).alias(f"{entity}.{f.name}"))
    wide = typed.agg(*sketches)
    pairs = [
        F.struct(
            F.lit(entity).alias("entity"),
            F.lit(f.name).alias("column_name"),
            F.hll_sketch_estimate(F.col(f"`{entity}.{f.name}`")).cast("double").alias("distinct_values"),
        )
        for entity, schema in LANDING_SCHEMAS.items()
        for f in schema.fields
    ]
    return wide.select(F.inline(F.array(*pairs)))


# SQL statements (DuckDB JSON functions) of the field profile and the schema
# found in the files, over a view named landing_lines.
_KEY_TYPES_SQL = """
SELECT split_part(object_key, '/', 1) AS entity, field,
       CASE json_type(value -> ('$."' || field || '"'))
         WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'bigint' WHEN 'UBIGINT' THEN 'bigint'
         WHEN 'HUGEINT' THEN 'bigint' WHEN 'DOUBLE' THEN 'double' WHEN 'BOOLEAN' THEN 'boolean'
         WHEN 'NULL' THEN 'null' WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' END AS json_type
FROM (SELECT object_key, value, unnest(json_keys(value)) AS field
      FROM landing_lines WHERE json_valid(value) AND json_type(value) = 'OBJECT')
"""

PROFILE_LANDING_FIELDS_SQL = (
    "SELECT entity, field, json_type, count(*) AS lines FROM ("
    + _KEY_TYPES_SQL
    + ") k GROUP BY ALL"
)

DISCOVER_SCHEMA_SQL = (
    "SELECT 'raw_' || entity || '_landing' AS table_name, column_name, "
    "CASE WHEN count(*) FILTER (WHERE json_type <> 'null') = 0 THEN 'string' "
    "WHEN bool_and(json_type IN ('bigint', 'null')) THEN 'bigint' "
    "WHEN bool_and(json_type IN ('bigint', 'double', 'null')) THEN 'double' "
    "WHEN bool_and(json_type IN ('boolean', 'null')) THEN 'boolean' "
    "ELSE 'string' END AS data_type "
    "FROM (SELECT entity, lower(replace(field, '.', '_')) AS column_name, json_type FROM ("
    + _KEY_TYPES_SQL
    + ") k) n GROUP BY entity, column_name"
)
