"""Byte-pair encoding and decoding of DataFrames, matching the output of the `tokenizers` library.

The tokenizer file is read where the job is submitted and serialized with the tasks. No shuffle is required.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tallyworks.llm import arrays
from tallyworks.llm.frames import Arrays, quoted_col, compute_columns, utf8_col
from tallyworks.llm.tokenizer import Decoder, Encoder, read_spec

# Larger slices have a higher share of duplicate words, which do not need to be encoded again.
TEXT_SLICE_BYTES = 4 * 2**20


def encode(
    docs: DataFrame, tokenizer_path: str, text_column: str = "text"
) -> DataFrame:
    """Add an `ids` column with the token IDs of each full text. Null or empty text yields an empty array.

    No special tokens are added, but any that appear literally in the text are encoded to their IDs.
    """
    encoder = Encoder(read_spec(tokenizer_path))

    def encode_batch(texts: pa.Array) -> Arrays:
        return [arrays.to_lists(*encoder.encode(texts))]

    return docs.withColumns(
        compute_columns(
            encode_batch,
            "ids array<int>",
            utf8_col(text_column),
            limit=TEXT_SLICE_BYTES,
        )
    )


def decode(df: DataFrame, tokenizer_path: str, ids_column: str = "ids") -> DataFrame:
    """Decode token IDs into a `decoded` column. Null and unknown IDs are skipped; a null list is treated as empty."""
    decoder = Decoder(read_spec(tokenizer_path))

    def decode_batch(id_lists: pa.Array) -> Arrays:
        ids = np.asarray(pc.list_flatten(id_lists).fill_null(-1))
        return [decoder.decode(ids, arrays.counts_to_offsets(arrays.lengths(id_lists)))]

    return df.withColumns(
        compute_columns(decode_batch, "decoded string", quoted_col(ids_column))
    )


def round_trip(
    docs: DataFrame, tokenizer_path: str, text_column: str = "text"
) -> DataFrame:
    """Encode and then decode in a single pass, to check how much of each text the tokenizer preserves."""
    spec = read_spec(tokenizer_path)
    encoder, decoder = Encoder(spec), Decoder(spec)

    def round_trip_batch(texts: pa.Array) -> Arrays:
        ids, offsets = encoder.encode(texts)
        return arrays.to_lists(ids, offsets), decoder.decode(ids, offsets)

    schema = "ids array<int>, decoded string"
    return docs.withColumns(
        compute_columns(
            round_trip_batch, schema, utf8_col(text_column), limit=TEXT_SLICE_BYTES
        )
    )
