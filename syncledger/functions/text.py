"""Free-text normalisation of failure reasons.

Spark has no Unicode normalisation function, so NFC runs in Python, vectorised with Arrow, and
only over the distinct reason texts: the rows themselves never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import functions as F
from pyspark.sql import types as T

NO_REASON = "(none)"  # label for a missing or blank reason


def _reason_normalizer():
    """The per-text function, built in a closure so executors need only the standard library."""
    import re
    import unicodedata

    space = re.compile(r"\s+")

    def normalize(text):
        if text is None or text != text:
            return NO_REASON
        t = space.sub(" ", unicodedata.normalize("NFC", text).strip()).lower()
        return t if t else NO_REASON

    return normalize


normalize_reason_text = _reason_normalizer()


def _make_udf():
    fn = _reason_normalizer()

    def normalize_series(texts):
        return texts.map(fn)

    return F.pandas_udf(normalize_series, T.StringType())


normalize_reason = _make_udf()
