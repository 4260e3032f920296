"""Column expressions shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# ASCII white space: blank, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = " \t\n\x0b\f\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, also where lambdas refer to it."""
    return F.transform(F.array(value), body)[0]


def without_white_space(text: Column) -> Column:
    return F.translate(text, WHITE_SPACE, "")


def text_or_empty(column: str | Column) -> Column:
    return F.coalesce(F.col(column) if isinstance(column, str) else column, F.lit(""))


def words(text: Column) -> Column:
    """The words of a text: runs of characters other than ASCII white space."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), F.lit(0))


def id_key(column: str | Column) -> Column:
    """A text that is never NULL and equal only for equal ids.

    Joins and windows on it share one shuffle; a NULL-safe join on the id itself would need a second.
    """
    return F.coalesce(F.concat(F.lit("="), (F.col(column) if isinstance(column, str) else column).cast("string")), F.lit(""))


def packed(docs: DataFrame, name: str = "row") -> DataFrame:
    """Every row of ``docs`` as one struct column, so that added columns cannot clash with it."""
    return docs.select(F.struct("*").alias(name))


def numbered_copies(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` with ``copy`` counting from 1 for each value of ``keys``, which only repeated rows share."""
    return df.select("*", F.row_number().over(Window.partitionBy(*keys).orderBy(*keys)).alias("copy"))


def one_of_each(df: DataFrame, *keys: str) -> DataFrame:
    """One row for each value of ``keys``, for keys that only repeated rows share."""
    return numbered_copies(df, *keys).filter("copy = 1").drop("copy")
