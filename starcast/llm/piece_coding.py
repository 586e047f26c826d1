"""SentencePiece encoding and decoding with a weighted finite-state transducer.

Each worker compiles the model once; see :mod:`starcast.llm.kernels.piece_transducer`. Rows are
processed independently, output columns overwrite input columns of the same name, and empty input
produces empty output. Supported models are unigram or BPE with byte fallback, with or without a
normalization map such as NFKC. Other models raise ``ValueError``.
"""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.llm.kernels.piece_model import PieceModel
from starcast.llm.kernels.piece_transducer import PieceTransducer
from starcast.llm.workers import (
    ModelFile,
    make_column_udf,
    repartition_if_small,
    sanitize_text,
)


def encode_pieces(docs: DataFrame, model_path: str) -> DataFrame:
    """Add ``piece_ids``, without BOS or EOS tokens. A null or empty text yields an empty array."""
    model_file = _load_model_file(docs, model_path)
    encode_udf = make_column_udf(
        docs.sparkSession, lambda: model_file.load().encode, "array<int>"
    )
    return repartition_if_small(docs).withColumn(
        "piece_ids", encode_udf(sanitize_text())
    )


def decode_pieces(df: DataFrame, model_path: str) -> DataFrame:
    """Decode ``piece_ids`` into a ``decoded`` text column.

    Null arrays and control ids decode to an empty string. Null or unknown ids decode to the unknown
    piece's text, and each invalid UTF-8 byte becomes a replacement character.
    """
    model_file = _load_model_file(df, model_path)
    decode_udf = make_column_udf(
        df.sparkSession, lambda: model_file.load().decode, "string"
    )
    ids = F.expr("transform(coalesce(piece_ids, array()), id -> coalesce(id, -1))")
    return df.withColumn("decoded", decode_udf(ids))


def round_trip_pieces(docs: DataFrame, model_path: str) -> DataFrame:
    """Add ``piece_ids`` and ``decoded`` in one pass, to show where encoding is lossy.

    Text that the normalizer trims or rewrites is lost, and the marker U+2581 decodes to a space.
    """
    model_file = _load_model_file(docs, model_path)

    def make_round_trip_fn() -> Callable[[pa.Array], pa.Array]:
        transducer = model_file.load()

        def round_trip(texts: pa.Array) -> pa.Array:
            ids = transducer.encode(texts)
            return pa.StructArray.from_arrays(
                [ids, transducer.decode(ids)], ["ids", "decoded"]
            )

        return round_trip

    round_trip_udf = make_column_udf(
        docs.sparkSession, make_round_trip_fn, "ids array<int>, decoded string"
    )
    result = round_trip_udf(sanitize_text())
    return repartition_if_small(docs).withColumns(
        {"piece_ids": result.ids, "decoded": result.decoded}
    )


def _load_model_file(df: DataFrame, path: str) -> ModelFile[PieceTransducer]:
    model_file = ModelFile.broadcast(df.sparkSession, path, PieceTransducer)
    PieceModel.parse(model_file.content.value)
    return model_file
