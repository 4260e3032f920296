"""Identifier handling: uuids ignore case and padding, entity ids are exact text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UUID_PATTERN = "[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}"


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def norm_uuid(c) -> Column:
    """Trimmed, lower-cased uuid text; empty text becomes NULL."""
    v = F.lower(F.trim(_col(c)))
    return F.when(v != "", v)


def is_uuid(c) -> Column:
    """True when the whole text is a uuid in any case."""
    return _col(c).rlike(f"^{UUID_PATTERN}$")


def is_entity_id(c) -> Column:
    """True when the whole text is a uuid in braces, the form entity ids take."""
    return _col(c).rlike(r"^\{" + UUID_PATTERN + r"\}$")
