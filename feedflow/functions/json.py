"""JSON column functions shared by every feed.

Bodies and topic values arrive as JSON text.  Two parsers are used, each
where its semantics are the ones wanted:

* ``from_json`` with a declared schema (``parse_with_schema``) gives the
  permissive read of a fixed record type: unknown fields are ignored and a
  field of the wrong type becomes null while the rest of the record survives.
* Variant (``try_parse_json``) keeps the whole document, tells an absent key
  (SQL null) from an explicit JSON null (``is_variant_null``) and exposes the
  JSON type of every value, so typed getters can be strict ("null unless a
  JSON integer").

Everything here is a built-in column expression evaluated in the JVM.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

# schema_of_variant names every JSON integer that fits 64 bits BIGINT.
_INTEGER_KIND = "BIGINT"
_STRING_KIND = "STRING"
# Field of the element that marks the end of a text parsed with a schema.
_END = "end of text"


def decode_text(col: Column | str) -> Column:
    """Bytes to UTF-8 text; each invalid byte sequence becomes U+FFFD.

    A null stays null and empty bytes give empty text.  Never fails.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.make_valid_utf8(c.cast("string"))


# Spark's parsers stop after the first value and ignore what follows. So a text is parsed as
# the first of two elements of an array, the second being a hash of the text: anything but
# one whole value breaks the array or displaces the hash.
def _first_if(array: Column, ends: Callable[[Column], Column]) -> Column:
    """The first of an array's two elements, if ``ends`` holds for the second; evaluates the array once."""
    whole = F.filter(F.array(array), lambda a: (F.size(a) == 2) & ends(F.get(a, F.lit(1))))
    return F.get(F.get(whole, F.lit(0)), F.lit(0))


def parse(text: Column | str) -> Column:
    """JSON text to a variant; null when the text is null or not one JSON value."""
    c = F.col(text) if isinstance(text, str) else text
    marked = F.concat(F.lit("["), c, F.lit(","), F.xxhash64(c), F.lit("]"))
    return _first_if(as_array(F.try_parse_json(marked)), lambda end: F.try_variant_get(end, "$", "bigint") == F.xxhash64(c))


def with_value(v: Column, use: Callable[[Column], Column]) -> Column:
    """``use(v)`` with ``v`` evaluated once, also where a filter on the result is pushed below the column ``v``."""
    return F.get(F.transform(F.array(v), use), F.lit(0))


def is_json(text: Column | str) -> Column:
    """True when the text is non-null and parses as one JSON value."""
    return parse(text).isNotNull()


def get(v: Column, path: str) -> Column:
    """The variant at ``path``; SQL null when the path is absent."""
    return F.try_variant_get(v, path, "variant")


def is_null(v: Column) -> Column:
    """True when the variant holds an explicit JSON null (false when absent)."""
    return F.coalesce(F.is_variant_null(v), F.lit(False))


def kind(v: Column) -> Column:
    """JSON type name of a variant, e.g. BIGINT, STRING, OBJECT<...>, VOID."""
    return F.schema_of_variant(v)


def is_int(v: Column) -> Column:
    """Whether the variant is a JSON integer of up to 38 digits; null when absent."""
    # Shorter decimals without a fraction are numbers like 5.0.
    return kind(v).rlike(r"^(BIGINT|DECIMAL\((19|[23]\d),0\))$")


def as_int(v: Column) -> Column:
    """bigint when the variant is a JSON integer, else null (no casting of text or decimals)."""
    return F.when(kind(v) == _INTEGER_KIND, F.try_variant_get(v, "$", "bigint"))


def as_str(v: Column) -> Column:
    """Text when the variant is a JSON string, else null."""
    return F.when(kind(v) == _STRING_KIND, F.try_variant_get(v, "$", "string"))


def as_array(v: Column, path: str = "$") -> Column:
    """array<variant> when the variant at ``path`` is a JSON array, else null."""
    return F.try_variant_get(v, path, "array<variant>")


def as_object(v: Column) -> Column:
    """map<string, variant> when the variant is a JSON object, else null."""
    return F.try_variant_get(v, "$", "map<string,variant>")


def text_of(v: Column) -> Column:
    """JSON text of a variant; null for SQL null and for an explicit JSON null."""
    return F.when(~is_null(v), F.to_json(v))


def scalar_text(v: Column) -> Column:
    """A JSON string's own text, or the JSON text of a number; null otherwise."""
    k = kind(v)
    return (
        F.when(k == _STRING_KIND, F.try_variant_get(v, "$", "string"))
        .when(k.isin("BIGINT", "DOUBLE") | k.startswith("DECIMAL"), F.to_json(v))
    )


def text_value(v: Column) -> Column:
    """A JSON string's own text, the JSON text of any other value; null for null or absent."""
    return F.when(kind(v) == _STRING_KIND, F.try_variant_get(v, "$", "string")).when(~is_null(v), F.to_json(v))


def parse_with_schema(text: Column | str, schema: StructType | str) -> Column:
    """Permissive parse of a JSON object into a struct of the fields in ``schema``.

    Unknown fields are ignored, a field of the wrong JSON type is null, a JSON
    boolean or number read into a string field becomes its text. Anything but one
    whole JSON object gives a null struct.
    """
    c = F.col(text) if isinstance(text, str) else text
    marked = F.concat(F.lit("["), c, F.lit(f',{{"{_END}":'), F.xxhash64(c), F.lit("}]"))
    fields = (StructType.fromDDL(schema) if isinstance(schema, str) else schema).fields
    return _first_if(F.from_json(marked, ArrayType(StructType([*fields, StructField(_END, LongType())]))),
                     lambda end: end.getField(_END) == F.xxhash64(c))


def to_json_keep_nulls(col: Column) -> Column:
    """Serialize a struct as JSON text, writing null fields as explicit nulls."""
    return F.to_json(col, {"ignoreNullFields": "false"})


def path_with_default(v: Column, path: str) -> tuple[Column, Column]:
    """Read ``path`` with an empty default, reporting bodies that must fail.

    Returns ``(failed, value)``.  ``failed`` is true when the document is
    missing (body not JSON) or its first path step holds JSON null.  ``value``
    is the variant at ``path``, SQL null when the key is absent (the caller
    applies its default) and a variant null when the key is JSON null (an
    explicit null is never replaced by the default).
    """
    head = "$." + path.removeprefix("$.").split(".")[0]
    failed = v.isNull() | is_null(get(v, head))
    return failed, get(v, path)


def to_variant(c: Column) -> Column:
    """A scalar column as a variant; SQL null becomes an explicit JSON null."""
    return F.coalesce(c.cast("variant"), F.parse_json(F.lit("null")))


def set_fields(obj: Column, values: dict[str, Column]) -> Column:
    """JSON object text with ``values`` added or overwritten, other fields kept.

    ``obj`` is a ``map<string, variant>`` (see ``as_object``); every other
    key, unknown and null ones included, keeps its value.
    """
    names = list(values)
    kept = F.map_filter(obj, lambda k, _: ~k.isin(*names))
    added = F.create_map(*[x for n in names for x in (F.lit(n), to_variant(values[n]))])
    return F.to_json(F.map_concat(kept, added))
