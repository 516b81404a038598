"""Helpers shared by the text operators: table access, folds, words and per-batch functions."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WORD_SEPARATORS = " \t\n\v\f\r"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def fold(doc_id: Column | str, folds: int) -> Column:
    """The fold of a document, 0 to ``folds - 1``: CRC-32 of its id written as text."""
    column = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.crc32(column.cast("string").cast("binary")) % folds


def split_words(text: str) -> list[bytes]:
    """Words as UTF-8 bytes. Only space and the control characters 9 to 13 separate words, which
    is how ``bytes.split`` splits; wider Unicode spaces stay inside words."""
    return text.encode().split()


def map_rows(df: DataFrame, function: Callable[[pd.DataFrame], pd.DataFrame],
             schema: str) -> DataFrame:
    """Apply a function of one batch of rows to every batch of ``df``."""

    def over(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield function(batch)

    return df.mapInPandas(over, schema)


def whole_groups(batches: Iterator[pd.DataFrame], key: str) -> Iterator[pd.DataFrame]:
    """Batches sorted by ``key``, cut anew so that no group of equal keys is divided."""
    rest = None
    for batch in batches:
        rest = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
        keys = rest[key].to_numpy()
        changes = np.flatnonzero(keys[1:] != keys[:-1])
        if len(changes):
            yield rest.iloc[:changes[-1] + 1]
            rest = rest.iloc[changes[-1] + 1:]
    if rest is not None and len(rest):
        yield rest


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` has it (case ignored)."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
