"""Byte-level BPE by prefix dynamic programming.

For every prefix of a piece of text there is exactly one token that can end
its encoding: the one whose predecessor, the last token of the prefix before
it, stays a separate token when the two are encoded together. Storing that
last token for each prefix gives the encoding of every prefix at once, so
bytes can be appended exactly, and an edit only recomputes what follows it.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from epipanel.llm.prefix_tokens import TokenTables, encode_texts


def read_ranks(data: bytes) -> dict[bytes, int]:
    """Token bytes and ids from a ``.tiktoken`` file's contents."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, data.splitlines())}


def load_tables(spark: SparkSession, path: str):
    """Broadcast the tables of a rank file (a few MB, fixed by the vocabulary).
    The file is read here only, so executors need no copy of it."""
    with open(path, "rb") as file:
        return spark.sparkContext.broadcast(TokenTables(read_ranks(file.read())))


def encode(df: DataFrame, tables, text: str = "text", ids: str = "ids") -> DataFrame:
    """Add the token ids of each whole text (null counts as empty) as an
    array column that replaces any column of that name. ``tables`` comes from
    ``load_tables``. Every row is kept, repeated ones too."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(batch.schema.get_field_index(text))
            first = 0
            for tokens, ends in encode_texts(texts, tables.value):
                part = batch.slice(first, len(ends) - 1)
                first += len(ends) - 1
                column = pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(tokens))
                yield pa.RecordBatch.from_arrays([*part.columns, column], [*part.schema.names, ids])

    kept = df.drop(ids)
    return kept.mapInArrow(run, T.StructType([*kept.schema.fields, T.StructField(ids, T.ArrayType(T.IntegerType()))]))


def decode(df: DataFrame, tables, ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """Replace the token ids by the bytes they stand for (binary column;
    null ids give no bytes)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = tables.value.tokens
        for batch in batches:
            at = batch.schema.get_field_index(ids)
            for first in range(0, batch.num_rows, 256):
                part = batch.slice(first, 256)
                texts = [b"".join(map(tokens.__getitem__, row or ())) for row in part.column(at).to_pylist()]
                rest = [i for i in range(part.num_columns) if i != at]
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(i) for i in rest), pa.array(texts, pa.binary())],
                    [*(part.schema.names[i] for i in rest), decoded],
                )

    kept = df.drop(decoded)
    fields = [f for f in kept.schema.fields if f.name != ids]
    return kept.mapInArrow(run, T.StructType([*fields, T.StructField(decoded, T.BinaryType())]))


def document_token_digests(spark: SparkSession, base_dir: str, rank_file: str | None = None) -> DataFrame:
    """Per document: the number of tokens, a digest of the ids, and a digest
    of the bytes that decoding the ids gives. The rank file defaults to the
    multilingual one in the folder that TOKENIZER_DIR names."""
    tables = load_tables(spark, rank_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    documents = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text")
    encoded = encode(documents, tables).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        "ids",
    )
    return decode(encoded, tables).select(
        "doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256")
    )
