"""Strict reading of JSON texts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def listed(text: Column) -> Column:
    """The text as the elements of a JSON list, or NULL if that is no JSON."""
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))


def is_object(text: Column, elements: Column) -> Column:
    """Whether a text is exactly one JSON object, given its :func:`listed` form.

    Inside brackets, anything that follows the object breaks the list or
    lengthens it, so text after the object is not ignored.
    """
    alone = elements.isNotNull() & F.try_variant_get(elements, "$[1]", "variant").isNull()
    return F.coalesce(alone & text.rlike(r"^\s*\{"), F.lit(False))


def holds_text(elements: Column, key: str) -> Column:
    """Whether the value of a key is a text, given the object's :func:`listed` form."""
    return F.schema_of_variant(F.try_variant_get(elements, f"$[0].{key}", "variant")) == "STRING"
