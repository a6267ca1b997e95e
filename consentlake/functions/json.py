"""Column expressions for reading raw JSON lines with Spark's VARIANT type.

A line is parsed once with ``try_parse_json``, as the first element of an
array whose last element is an end mark.  Text after the object
(``{...} xyz``, ``{...}]}``) then breaks the parse or hides the mark.  Objects are then viewed as
``map<string, variant>`` so that keys can be matched exactly or after
normalising (lower case, dots read as underscores), and each value's JSON
type is read from ``schema_of_variant``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, FloatType, IntegerType, LongType, StringType


def is_blank(value: Column) -> Column:
    """Empty or white-space-only text (never an error)."""
    return value.rlike(r"^\s*$")


END_MARK = "\u241eend of line\u241e"


def wrapped_parse(value: Column) -> Column:
    """The line parsed as the first element of an array, followed by an end mark.

    Blank, truncated and non-JSON text and repeated keys give null.
    """
    return F.try_parse_json(F.concat(F.lit("["), value, F.lit(f',"{END_MARK}"]')))


def object_of(value: Column, wrapped: Column) -> Column:
    """``map<string, variant>`` of a line holding exactly one JSON object, else null."""
    single = F.try_variant_get(wrapped, "$[1]", "string") == END_MARK
    return F.when(single, F.try_variant_get(wrapped, "$[0]", "map<string,variant>"))


def parse_object(value: Column) -> Column:
    """``map<string, variant>`` of a line holding exactly one JSON object, else null."""
    return object_of(value, wrapped_parse(value))


# What stands before a number (no digits outside strings), then the number itself.
NUMBER = r'(?s)\G((?:[^"0-9-]|"[^"\\]*+(?:\\.[^"\\]*+)*+")*+)(-?[0-9][0-9.eE+-]*+)'


def number_texts(value: Column) -> Column:
    """The object of a line with every number as the text that was sent (``12.50``, ``1e3``)."""
    return parse_object(F.regexp_replace(value, NUMBER, '$1"$2"'))


def is_number(variant_type: Column) -> Column:
    return variant_type.isin("BIGINT", "DOUBLE") | variant_type.startswith("DECIMAL")


def once(*columns: Column) -> Column:
    """Evaluate expressions once per row behind a generator.

    ``inline(array(struct(...)))`` yields the same row with the new columns;
    the optimizer does not rewrite later filters and projections into
    copies of these expressions (as it does through plain projections), so
    an expensive parse is never repeated per reference.
    """
    return F.inline(F.array(F.struct(*columns)))


def normalize_key(key: Column) -> Column:
    """Key as a column name: lower case, dots read as underscores."""
    return F.lower(F.replace(key, F.lit("."), F.lit("_")))


_KEY_SEPARATOR = "\u0001"


def _normalized_key_list(m: Column) -> Column:
    """Normalised keys of a map, in map order, without a per-key lambda.

    The keys are joined with a control character, normalised as one string
    and split again, which keeps the expression inside generated code.
    """
    joined = F.array_join(F.map_keys(m), _KEY_SEPARATOR)
    return F.split(normalize_key(joined), _KEY_SEPARATOR)


def normalized_keys_unique(m: Column) -> Column:
    """True when no two keys of the object collide after normalising."""
    n = F.size(F.map_keys(m))
    return (n == 0) | (F.size(F.array_distinct(_normalized_key_list(m))) == n)


def normalize_object(m: Column) -> Column:
    """The object with normalised keys, or null when normalising would merge two keys."""
    keys = _normalized_key_list(m)
    n = F.size(F.map_keys(m))
    return (
        F.when(n == 0, m)
        .when(F.size(F.array_distinct(keys)) == n, F.map_from_arrays(keys, F.map_values(m)))
    )


def json_type_of(variant_type: Column) -> Column:
    """JSON type from ``schema_of_variant`` text: string, bigint, double, boolean, null, object, array.

    ``bigint`` is a number written without fraction or exponent.  The
    variant keeps integers in range as BIGINT; a number with a fraction or
    exponent becomes DECIMAL with a scale, DOUBLE, or DECIMAL(p, 0) when
    its fraction is all zeros (``1.0``).  DECIMAL(p, 0) with 19 or more
    digits can only be an integer literal beyond the bigint range.
    """
    t = variant_type
    precision = F.substring_index(F.substring(t, 9, 8), ",", 1).try_cast("int")
    return (
        F.when(t.isNull(), F.lit(None).cast("string"))
        .when(t == "STRING", F.lit("string"))
        .when(t == "BIGINT", F.lit("bigint"))
        .when(t == "DOUBLE", F.lit("double"))
        .when(t == "BOOLEAN", F.lit("boolean"))
        .when(t == "VOID", F.lit("null"))
        .when(t.startswith("OBJECT"), F.lit("object"))
        .when(t.startswith("ARRAY"), F.lit("array"))
        .when(t.startswith("DECIMAL") & t.endswith(",0)") & (precision >= 19), F.lit("bigint"))
        .when(t.startswith("DECIMAL"), F.lit("double"))
        .otherwise(F.lower(t))
    )


def json_type(v: Column) -> Column:
    """JSON type of a variant value (null when the value itself is absent)."""
    return json_type_of(F.schema_of_variant(v))


_INTEGER_TEXT = r"^-?[0-9]+$"
_DECIMAL_TEXT = r"^-?[0-9]+(\.[0-9]+)?$"


def variant_parts(v: Column, data_type: DataType, prefix: str) -> list[Column]:
    """The pieces of a variant the readers need, computed once per value.

    ``<prefix>_t`` the variant's type text (null when the key is absent),
    ``<prefix>_s`` its text, and ``<prefix>_n`` the value as the declared
    integer type when it is an integer number in range.
    """
    parts = [
        F.schema_of_variant(v).alias(f"{prefix}_t"),
        F.try_variant_get(v, "$", "string").alias(f"{prefix}_s"),
    ]
    if isinstance(data_type, (LongType, IntegerType)):
        target = "bigint" if isinstance(data_type, LongType) else "int"
        parts.append(F.try_variant_get(v, "$", target).alias(f"{prefix}_n"))
    return parts


def read_value(prefix: str, data_type: DataType, lenient: bool, sent: Column) -> tuple[Column, Column]:
    """(value, fits) from the parts of :func:`variant_parts` against a declared type.

    Declared rules (``lenient=False``): integers from integer numbers in
    range or from strings of digits with an optional minus; floats from any
    number or a string holding a decimal number, rounded to the nearest
    float; strings from strings, or a number as ``sent``.  Lenient rules accept
    only the JSON type itself: a string for text, an integer number for
    integers, any number for floats.  A missing key or JSON null fits as null.
    """
    t = F.col(f"{prefix}_t")
    text = F.col(f"{prefix}_s")
    absent = t.isNull() | (t == "VOID")
    is_string = t == "STRING"
    number = is_number(t)
    if isinstance(data_type, (LongType, IntegerType)):
        target = "bigint" if isinstance(data_type, LongType) else "int"
        from_number = F.col(f"{prefix}_n")
        number_ok = (t == "BIGINT") & from_number.isNotNull()
        if lenient:
            value = F.when(number_ok, from_number)
            fits = absent | number_ok
        else:
            from_text = F.when(is_string & text.rlike(_INTEGER_TEXT), text.try_cast(target))
            value = F.coalesce(F.when(number_ok, from_number), from_text)
            fits = absent | number_ok | from_text.isNotNull()
    elif isinstance(data_type, FloatType):
        ok = number if lenient else (number | (is_string & text.rlike(_DECIMAL_TEXT)))
        value = F.when(ok, text.try_cast("float"))
        fits = absent | ok
    elif isinstance(data_type, StringType):
        ok = is_string if lenient else (is_string | number)
        value = F.when(ok, F.when(number, F.try_variant_get(sent, "$", "string")).otherwise(text))
        fits = absent | ok
    else:
        raise TypeError(f"unsupported declared type {data_type}")
    return value.cast(data_type), F.coalesce(fits, F.lit(False))
