"""JSON values kept with their types, through Spark's VARIANT type.

Run metadata is stored as JSON text. Comparisons and merges go through ``parse_json`` so that the
string ``"true"`` and the boolean ``true`` stay different values.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def as_object(json_text) -> Column:
    """JSON object text as ``map<string, variant>``; NULL for NULL, invalid or non-object text."""
    return F.try_variant_get(F.try_parse_json(_col(json_text)), "$", "map<string,variant>")


def top_level(json_text, key: str) -> Column:
    """A top-level member of a JSON object as a variant (NULL when missing)."""
    return F.element_at(as_object(json_text), F.lit(key))


def fix_diff_kind(metadata) -> Column:
    """How ``isFixDiff`` is written: string_true, boolean_true, other or absent.

    Only the JSON string ``"true"`` marks a fix-diff run; the boolean, ``"TRUE"`` and
    ``"false"`` do not.
    """
    obj = as_object(metadata)
    has = F.coalesce(F.array_contains(F.map_keys(obj), "isFixDiff"), F.lit(False))
    text = F.to_json(F.element_at(obj, F.lit("isFixDiff")))
    return (F.when(~has, "absent")
            .when(text == '"true"', "string_true")
            .when(text == "true", "boolean_true")
            .otherwise("other"))


def is_fix_diff(metadata) -> Column:
    """True when metadata's top-level ``isFixDiff`` is exactly the JSON string "true"."""
    return F.coalesce(F.to_json(top_level(metadata, "isFixDiff")) == '"true"', F.lit(False))


def metadata_keys(metadata) -> Column:
    """Number of top-level keys of a JSON object (0 for NULL)."""
    return F.coalesce(F.size(as_object(metadata)), F.lit(0))


def merge_json_objects(stored, patch_map: Column) -> Column:
    """Shallow merge of ``patch_map`` (``map<string,variant>``) over a stored JSON object text.

    NULL stored text reads as ``{}``; patch keys replace values whole, JSON nulls included. The
    result is JSON object text with sorted keys, never NULL.
    """
    base = F.coalesce(as_object(stored), F.create_map().cast("map<string,variant>"))
    patch = F.coalesce(patch_map, F.create_map().cast("map<string,variant>"))
    kept = F.map_filter(base, lambda k, _: ~F.array_contains(F.map_keys(patch), k))
    return F.to_json(F.to_variant_object(F.map_concat(kept, patch)))


def camel_to_snake(c) -> Column:
    """camelCase field names as snake_case (``fileId`` to ``file_id``)."""
    return F.lower(F.regexp_replace(_col(c), "([A-Z])", "_$1"))


def parse_json_strict(text) -> Column:
    """JSON text as a VARIANT, NULL unless the whole text is exactly one JSON value.

    ``parse_json`` stops after the first complete value and ignores what follows; wrapping the
    text in brackets turns any trailing token into a syntax error of a one-element array.
    """
    t = _col(text)
    whole = F.json_array_length(F.concat(F.lit("["), t, F.lit("]"))) == 1
    return F.when(whole, F.try_parse_json(t))
