"""Conversation turns in order, and digests of ordered rows."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window


def numbered_turns(turns: DataFrame) -> DataFrame:
    """``turns`` (conv_id, turn, role, text) with ``position``, from 0 in each conversation.

    Turns go by number, null first; those with the same number by role and text. A null role
    or text becomes empty. Other columns are dropped.
    """
    plain = turns.select("conv_id", "turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    return plain.withColumn("position", F.row_number().over(order) - 1)


def ordered_digest(pieces: DataFrame, key: str, order: str, piece: str, separator: str) -> DataFrame:
    """(key, digest): the SHA-256 of each key's pieces in order, joined by ``separator``.

    The rows of a key stream through one task, which holds only the digest so far.
    """

    def stream(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, started, digest = None, False, hashlib.sha256()
        for batch in batches:
            done = []
            for value, text in zip(batch[key].astype(object), batch[piece]):
                value = None if pd.isna(value) else value
                if started and value == current:
                    digest.update(separator.encode())
                else:
                    if started:
                        done.append((current, digest.hexdigest()))
                    current, started, digest = value, True, hashlib.sha256()
                digest.update(text.encode("utf-8", "replace"))
            yield pd.DataFrame(done, columns=[key, "digest"]).astype({key: "Int64"})
        if started:
            yield pd.DataFrame([(current, digest.hexdigest())], columns=[key, "digest"]).astype({key: "Int64"})

    schema = T.StructType([T.StructField(key, T.LongType()), T.StructField("digest", T.StringType())])
    sorted_pieces = pieces.select(F.col(key).cast("bigint").alias(key), order, piece).repartition(key).sortWithinPartitions(key, order)
    return sorted_pieces.mapInPandas(stream, schema)
