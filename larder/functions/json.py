"""Reading JSON text columns with Spark's VARIANT type."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_json_lenient(text) -> Column:
    """VARIANT of the text, or NULL when it is NULL, empty, invalid or repeats a key.

    The parser itself stops after the first value and ignores what follows. The
    text is therefore read as the only element of an array. A text with a
    closing bracket could end that array early, so it is also read as the only
    field of an object: whatever stands after the value breaks one of the two.
    """
    t = _col(text)
    in_array = F.try_parse_json(F.concat(F.lit("["), t, F.lit("]")))
    in_object = F.try_parse_json(F.concat(F.lit('{"v":'), t, F.lit("}")))
    alone = F.when(F.contains(t, F.lit("]")), in_object.isNotNull()).otherwise(
        F.try_variant_get(in_array, "$[1]", "variant").isNull())
    return F.when(alone, F.try_variant_get(in_array, "$[0]", "variant"))


# A number outside strings, and all that stands between it and the number before it.
_NEXT_NUMBER = r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)(-?[0-9][0-9.eE+-]*+)'


def object_field_as_text(variant, field: str, text=None) -> Column:
    """Top-level field of a JSON object as unquoted text.

    A missing key or JSON null gives NULL, and so does any value that is not an
    object. Keys are case-sensitive. A VARIANT keeps a number's value but not
    its spelling; with the original ``text``, ``1.50``, ``1e3`` and ``-0`` come
    back as they are written.
    """
    value = F.try_variant_get(_col(variant), f"$.{field}", "string")
    if text is None:
        return value
    kind = F.schema_of_variant(F.try_variant_get(_col(variant), f"$.{field}", "variant"))
    respelled = kind.startswith("DECIMAL") | kind.isin("DOUBLE", "FLOAT") | (kind.isin("BIGINT") & (value == "0"))
    # With every number in quotes, the field is text like any other. Few rows need this.
    quoted = F.regexp_replace(_col(text), _NEXT_NUMBER, '$1"$2"')
    return F.when(respelled, F.get_json_object(quoted, f"$.{field}")).otherwise(value)


def object_fields_as_text(variant, fields: list[str], text=None) -> Column:
    """Several fields as :func:`object_field_as_text` reads them, each a column of the same ``select``.

    They are generated, not projected: Spark moves a filter on a projected
    column below the projection and parses every text again there.
    """
    return F.inline(F.array(F.struct(*(object_field_as_text(variant, f, text).alias(f) for f in fields))))


def json_object_problem(text, parsed=None) -> Column:
    """Why a text is not a readable JSON object, or NULL when it is one.

    'missing' for NULL, 'invalid_json' for text that does not parse (empty and
    cut-off text, repeated keys), 'not_object' for any other JSON value.
    ``parsed`` is the text's VARIANT where the caller has it already.
    """
    t = _col(text)
    v = parse_json_lenient(t) if parsed is None else _col(parsed)
    return (
        F.when(t.isNull(), F.lit("missing"))
        .when(v.isNull(), F.lit("invalid_json"))
        .when(~F.schema_of_variant(v).startswith("OBJECT"), F.lit("not_object"))
    )


def json_array_elements(text) -> Column:
    """Elements of a JSON array text as ``array<variant>``; NULL if not a readable array."""
    return F.try_variant_get(parse_json_lenient(text), "$", "array<variant>")


def string_elements(elements) -> Column:
    """The string elements of an ``array<variant>``, in order; other elements are dropped."""
    only_strings = F.filter(_col(elements), lambda e: F.schema_of_variant(e) == F.lit("STRING"))
    return F.transform(only_strings, lambda e: F.variant_get(e, "$", "string"))


def json_string_array_problem(text) -> Column:
    """Why a text is not a readable JSON array of strings, or NULL when it is one.

    'missing', 'invalid_json', 'not_array', or 'bad_element' when an element
    is not a string (JSON null included). An empty array is valid.
    """
    t = _col(text)
    v = parse_json_lenient(t)
    elements = F.try_variant_get(v, "$", "array<variant>")
    bad = F.exists(elements, lambda e: F.schema_of_variant(e) != F.lit("STRING"))
    return (
        F.when(t.isNull(), F.lit("missing"))
        .when(v.isNull(), F.lit("invalid_json"))
        .when(elements.isNull(), F.lit("not_array"))
        .when(bad, F.lit("bad_element"))
    )
