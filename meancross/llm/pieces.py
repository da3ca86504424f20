"""SentencePiece encoding with seeded BPE-dropout (Provilkov, Emelianenko and Voita, ACL 2020), and decoding.

Encoding starts from characters and pops candidate merges from a priority queue. A keyed hash decides whether each
candidate is dropped. The same word is therefore segmented differently at different positions, which regularises
model training, while a retried task produces identical ids. Neither encoding nor decoding requires a shuffle.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meancross.llm.frames import unique_column_name, with_arrow_columns
from meancross.llm.piece_model import PieceModel


def encode_pieces(
    docs_df: DataFrame,
    model_path: str,
    dropout: float = 0.1,
    seed: int = 0,
    keys: tuple[str, ...] = ("doc_id",),
    text_col: str = "text",
    verify: bool = False,
) -> DataFrame:
    """Add `piece_ids`, the encoding of the full text, dropping each candidate merge with probability `dropout`.

    Dropout is determined by `seed` and the `keys` columns, with null treated as an ordinary key value. Duplicate
    rows therefore get the same ids; add the epoch to `keys` to vary them. Without dropout the ids match the
    sentencepiece library, which breaks ties in favour of the leftmost merge, except that a literal U+2581 uses byte
    fallback so that it does not decode to a space. A null or empty text has no pieces, and empty input returns no
    rows. The model file is read once and broadcast.

    With `verify`, each block is immediately decoded, and a `lossless` column flags whether the text round-trips.
    """
    if not 0 <= dropout <= 1:
        raise ValueError(f"dropout must be between 0 and 1, got {dropout}")
    model_broadcast = docs_df.sparkSession.sparkContext.broadcast(
        tuple(PieceModel.load(model_path))
    )

    def encode_block(texts: pa.Array, key_hashes: pa.Array) -> list[pa.Array]:
        model = PieceModel(*model_broadcast.value)
        ids = model.encode(texts, key_hashes.to_numpy().view(np.uint64), dropout)
        return (
            [ids, pc.equal(model.decode(ids), texts.fill_null(""))] if verify else [ids]
        )

    key_col = unique_column_name(docs_df, "dropout_key")
    schema = "piece_ids array<int>" + (", lossless boolean" if verify else "")
    keyed_df = docs_df.withColumn(key_col, F.xxhash64(F.lit(seed), *keys))
    return with_arrow_columns(keyed_df, [text_col, key_col], schema, encode_block).drop(
        key_col
    )


def decode_pieces(
    df: DataFrame, model_path: str, ids_col: str = "piece_ids"
) -> DataFrame:
    """Decode piece ids into a `decoded` text column. This exactly inverts `encode_pieces` at any dropout rate.

    A null or empty list decodes to an empty string, and control pieces are omitted. Null or unknown ids and invalid
    UTF-8 bytes decode to U+FFFD.
    """
    model_broadcast = df.sparkSession.sparkContext.broadcast(
        tuple(PieceModel.load(model_path))
    )
    return with_arrow_columns(
        df,
        [ids_col],
        "decoded string",
        lambda ids: [PieceModel(*model_broadcast.value).decode(ids)],
    )
