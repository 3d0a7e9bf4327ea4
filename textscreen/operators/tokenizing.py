"""Tokenize Arrow batches of texts into subword ids on executors.

Spark SQL has no subword tokenizer. Each batch is split into chunks at boundaries no token can span,
and only the distinct chunks, a few percent of the total, are tokenized, in a single call.
"""

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer, models, normalizers, pre_tokenizers

from textscreen.operators.id_lists import IdLists

IS_CHUNK_START_BYTE = bytes(
    chr(byte) in string.punctuation + " \t\n\r" for byte in range(256)
)
MAX_CHARS_PER_WORD = 100


class WordPieceTokenizer:
    """Uncased WordPiece tokenizer that maps overlong or unencodable words to ``unknown_token``."""

    def __init__(self, spark: SparkSession, tokens: list[str], unknown_token: str):
        vocab = {token: token_id for token_id, token in enumerate(tokens)}
        model = models.WordPiece(
            vocab, unk_token=unknown_token, max_input_chars_per_word=MAX_CHARS_PER_WORD
        )
        tokenizer = Tokenizer(model)
        tokenizer.normalizer = normalizers.BertNormalizer(lowercase=True)
        tokenizer.pre_tokenizer = pre_tokenizers.BertPreTokenizer()
        self._tokenizer = spark.sparkContext.broadcast(tokenizer)

    def __call__(self, texts: pa.Array) -> IdLists:
        """Encode well-formed texts as subword ids; null texts yield empty lists."""
        chunks, chunk_offsets = _cut(texts)
        encoded = chunks.dictionary_encode()
        distinct_chunks = encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
        subwords = self._tokenizer.value.encode(distinct_chunks, is_pretokenized=True)
        lengths = np.bincount(
            np.array(subwords.word_ids, np.int64), minlength=len(distinct_chunks)
        )
        distinct_chunk_ids = IdLists.of_lengths(
            np.array(subwords.ids, np.int64), lengths
        )
        ids_by_chunk = distinct_chunk_ids.take(
            encoded.indices.to_numpy().astype(np.int64)
        )
        return IdLists(ids_by_chunk.ids, ids_by_chunk.offsets[chunk_offsets])


def _cut(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split before ASCII whitespace or punctuation; return chunks and per-text chunk offsets."""
    # Concatenation compacts the buffers so that they contain only these texts.
    _, offsets, content = pa.concat_arrays(
        [texts.fill_null("").cast(pa.large_string())]
    ).buffers()
    text_starts = np.frombuffer(offsets, np.int64, len(texts) + 1)
    is_start = np.frombuffer(
        (bytearray(content) + b" ").translate(IS_CHUNK_START_BYTE), bool
    )
    is_start[text_starts] = True
    chunk_starts = np.flatnonzero(is_start)
    buffers = [None, pa.py_buffer(chunk_starts), content]
    chunks = pa.Array.from_buffers(pa.large_string(), len(chunk_starts) - 1, buffers)
    return chunks, chunk_starts.searchsorted(text_starts)
