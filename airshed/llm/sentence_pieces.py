"""SentencePiece encoding and decoding by suffix-array matching.

Each task concatenates a batch of text and builds its suffix array. A binary search finds the
occurrences of each vocabulary piece, which become the edges of a lattice. Edges are sorted by
position and relaxed using the highest total score for a unigram model, or the compatibility of
adjacent pieces for a BPE model. The resulting ids match the `sentencepiece` library.
"""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.llm.piece_codec import PieceCodec
from airshed.llm.piece_model import load_piece_model
from airshed.llm.tasks import Columns, broadcast, with_text_results
from airshed.llm.texts import Texts

BATCH_BYTES = 5 * 2**20


def encode(
    docs: DataFrame, model_path: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Add `ids`, `n_pieces` and `round_trip` (whether the ids decode to the original text).

    No BOS or EOS piece is added, so null or empty text has no ids. The round trip fails when the
    model's normalisation is lossy, e.g. if the text contains the space marker U+2581. Rows are
    encoded independently, including duplicates. Other columns are preserved unless an output column
    has the same name. Empty input produces an empty result. No shuffle is required.
    """
    codec = broadcast(docs.sparkSession, PieceCodec(load_piece_model(model_path)))

    def encode_batch(texts: Texts) -> Columns:
        ids = codec.value.encode(texts)
        decoded = codec.value.decode(ids).cast(pa.large_binary())
        return ids, ids.value_lengths(), pc.equal(decoded, texts.to_arrow())

    ddl = "ids array<int>, n_pieces bigint, round_trip boolean"
    return with_text_results(docs, ddl, encode_batch, batch_bytes)


def decode(encoded: DataFrame, model_path: str) -> DataFrame:
    """Decode each row's `ids` into `text`, replacing that column if it exists.

    Null or empty `ids` decode to an empty string. Control pieces are skipped, null or
    out-of-vocabulary ids decode as the unknown piece, and each invalid UTF-8 byte becomes U+FFFD.
    """
    codec = broadcast(encoded.sparkSession, PieceCodec(load_piece_model(model_path)))

    @F.arrow_udf("string")
    def decode_batch(ids: pa.Array) -> pa.Array:
        return codec.value.decode(ids).cast(pa.string())

    return encoded.withColumn("text", decode_batch("ids"))
