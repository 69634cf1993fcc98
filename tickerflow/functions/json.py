"""Strict JSON reading of text columns.

``try_parse_json`` reads the first JSON value of a text and ignores anything
after it. A text holding exactly one document is recognised by putting it into an
array beside a 0, once as the first of two elements and once as the last. Both
arrays have two elements only when the text is one complete JSON value: brackets
or commas of its own would end one of the arrays early or add elements to it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def single_document(text: Column) -> Column:
    """The text's JSON value as a VARIANT when it holds exactly one document, else null."""
    def items(*parts: Column | str) -> Column:
        array = F.try_parse_json(F.concat(*[F.lit(part) if isinstance(part, str) else part for part in parts]))
        return F.try_variant_get(array, "$", "array<variant>")
    first = items("[", text, ",0]")
    return F.when((F.size(first) == 2) & (F.size(items("[0,", text, "]")) == 2), F.element_at(first, 1))


def variant_kind(v: Column) -> Column:
    """'OBJECT', 'ARRAY' or the scalar type name of a VARIANT value."""
    return F.regexp_extract(F.schema_of_variant(v), r"^([A-Z_]+)", 1)


def single_object(text: Column) -> Column:
    """The text's JSON object when it holds exactly one document that is an object, else null."""
    doc = single_document(text)
    return F.when(variant_kind(doc) == "OBJECT", doc)


def single_array(text: Column) -> Column:
    """The text's JSON array when it holds exactly one document that is an array, else null."""
    doc = single_document(text)
    return F.when(variant_kind(doc) == "ARRAY", doc)


def field(v: Column, path: str, type_: str = "string") -> Column:
    """``try_variant_get`` of a JSON path; null when absent or of another shape."""
    return F.try_variant_get(v, path, type_)


def field_of_document(text: Column, path: str, type_: str = "string") -> Column:
    """``field`` of a text that holds exactly one JSON document, which is parsed once; else null.

    The text is followed by its own hash in an array. Only when the text is one
    complete value is the hash the array's second element. For long texts.
    """
    mark = F.sha2(text, 256)
    parsed = F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"'), mark, F.lit('"]')))
    # A lambda's argument is computed once, however often it is used.
    found = F.transform(F.array(F.struct(parsed.alias("v"), mark.alias("mark"))), lambda p: F.when(
        field(p["v"], "$[1]") == p["mark"], field(p["v"], path.replace("$", "$[0]", 1), type_)))
    return F.element_at(found, 1)
