"""Helpers shared by the corpus operators: tables, words, stable hashes."""

from __future__ import annotations

import sys
import types
from collections.abc import Callable
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termtrends.session import read_table, ship_by_value

# The six ASCII white-space characters separate words.
SPACES = r"[\x20\x09-\x0D]+"
SPACE_CHARS = " \t\n\x0b\x0c\r"


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "documents")


def word_count(text: Column) -> Column:
    """Number of words of a text; null counts as no text."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(SPACE_CHARS))
    return F.when(trimmed == "", F.lit(0)).otherwise(F.size(F.split(trimmed, SPACES))).cast("long")


def rows_where(df: DataFrame, verdict: Column, **columns: Column) -> DataFrame:
    """``columns`` of the rows for which ``verdict`` holds.

    A plain filter is pushed below the columns that it reads and computes them
    a second time, with all that they are made of; a generator is not.
    """
    kept = F.array(F.struct(*[column.alias(name) for name, column in columns.items()]))
    return df.select(F.explode(F.when(verdict, kept)).alias("kept")).select("kept.*")


def with_text(columns: list[str], text: str) -> dict[str, Column]:
    """The fields of ``row`` under ``columns``, with the column ``text`` in place of its text."""
    return {c: F.col(text) if c == "text" else F.col("row")[c] for c in columns}


def crc_of_id(column: str) -> Column:
    """Unsigned crc32 of an id written as text, for fixed held-out folds."""
    return F.crc32(F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary"))


def mix64(x: np.ndarray) -> np.ndarray:
    """Well-mixed 64-bit hashes of 64-bit integers (the splitmix64 finaliser)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def matrix(column: pa.ListArray) -> np.ndarray:
    """A column of equally long lists as one row each."""
    return column.flatten().to_numpy().reshape(len(column), -1) if len(column.flatten()) else np.zeros((len(column), 0), int)


def kept_in_worker(name: str, make: Callable[[], Any]) -> Any:
    """An object made once in each Python worker process and reused by its later tasks."""
    kept = sys.modules.setdefault("termtrends_kept", types.ModuleType("termtrends_kept")).__dict__
    if name not in kept:
        kept[name] = make()
    return kept[name]


ship_by_value(__name__)
