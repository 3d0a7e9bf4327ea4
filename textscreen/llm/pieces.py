"""SentencePiece encoding and decoding of DataFrames, for BPE vocabularies.

Two characters can only be merged if they are adjacent in some vocabulary piece, so texts are split
into fragments at every other boundary. Each distinct fragment in an Arrow batch is encoded once and
validated against the sentencepiece library, and its ids are reused for every occurrence.
"""

import os
import sys
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from sentencepiece import SentencePieceProcessor

from textscreen.errors import ConfigurationError
from textscreen.llm.batches import map_texts
from textscreen.llm.merge_agenda import MergeRules
from textscreen.llm.ragged import (
    code_points,
    list_array,
    lengths_to_offsets,
    concat_ranges,
    string_array,
    struct_array,
)
from textscreen.operators.frames import with_struct_fields

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
DEFAULT_MODEL = "piece_bpe_32k.model"
TEXTS_PER_DECODE = 256
# Appending this protobuf field to a serialised model makes its normaliser preserve whitespace:
# normalizer_spec { add_dummy_prefix: false, remove_extra_whitespaces: false }.
KEEP_WHITE_SPACE = b"\x1a\x04\x18\x00\x20\x00"


class PieceModel:
    """A SentencePiece BPE model with byte fallback."""

    def __init__(self, model: bytes):
        self._library = processor = SentencePieceProcessor(model_proto=model)
        self._fragment_library = SentencePieceProcessor(
            model_proto=model + KEEP_WHITE_SPACE
        )
        self._byte_ids = np.array(
            [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        )
        if not processor.is_byte(int(self._byte_ids[0])):
            raise ConfigurationError("The model must have byte fallback.")
        reserved_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_byte,
        )
        self._size = processor.get_piece_size()
        ids = {
            processor.id_to_piece(piece_id): piece_id
            for piece_id in range(self._size)
            if not any(is_reserved(piece_id) for is_reserved in reserved_checks)
        }
        scores = {
            piece: processor.get_score(piece_id) for piece, piece_id in ids.items()
        }
        # Out-of-vocabulary characters get symbols above the id range and later fall back to bytes.
        alphabet = {
            char: ids.get(char, self._size + ord(char))
            for piece in ids
            for char in piece
        }
        self._alphabet = code_points("".join(alphabet)), np.array(
            list(alphabet.values()), np.int32
        )
        char_index = {char: index for index, char in enumerate(alphabet, 1)}
        bigrams = {
            (char_index[a], char_index[b]) for piece in ids for a, b in pairwise(piece)
        }
        self._inner_pairs = np.array(sorted(bigrams), np.int32).reshape(-1, 2)
        self._rules = MergeRules(ids | alphabet, scores)

    @classmethod
    def load(cls, path: str | None = None) -> "PieceModel":
        """Load a model, by default from ``$TOKENIZER_DIR``. Only the driver needs the file."""
        if path is None and TOKENIZER_DIR_ENV_VAR not in os.environ:
            raise ConfigurationError(
                f"Give the path of a model, or set {TOKENIZER_DIR_ENV_VAR}."
            )
        with open(
            path or os.path.join(os.environ[TOKENIZER_DIR_ENV_VAR], DEFAULT_MODEL), "rb"
        ) as file:
            return cls(file.read())

    def encode(self, texts: pa.StringArray, validate: bool = True) -> pa.ListArray:
        """Encode each text as token ids, without BOS or EOS tokens."""
        normalised = self._library.normalize(texts.to_pylist())
        text_offsets = lengths_to_offsets(list(map(len, normalised)))
        joined = "".join(normalised)
        symbols, splits = self._cut(code_points(joined), text_offsets)
        data = np.frombuffer(joined.encode() + b" ", np.uint8)
        char_starts = np.flatnonzero(data & 0xC0 != 0x80)
        fragments = string_array(char_starts[splits], data).dictionary_encode()
        unique_indices = np.zeros(len(fragments.dictionary), np.int64)
        unique_indices[fragments.indices.to_numpy()] = np.arange(len(fragments))
        starts = splits[unique_indices]
        lengths = np.diff(splits)[unique_indices]
        merged = self._rules.merge_all(
            lengths_to_offsets(lengths), symbols[concat_ranges(starts, lengths)]
        )
        encoded_fragments = self._with_byte_fallback(*merged)
        if validate:
            self._check(fragments.dictionary, encoded_fragments)
        ids = encoded_fragments.take(fragments.indices)
        return list_array(
            ids.offsets.to_numpy()[np.searchsorted(splits, text_offsets)], ids.values
        )

    def decode(self, ids: pa.ListArray) -> pa.StringArray:
        """Decode each list of token ids to text."""
        texts = []
        for start in range(0, len(ids), TEXTS_PER_DECODE):
            batch = ids[start : start + TEXTS_PER_DECODE]
            offsets = lengths_to_offsets(batch.value_lengths().fill_null(0).to_numpy())
            flat = batch.flatten().fill_null(-1).to_numpy()
            flat = np.where(
                (flat >= 0) & (flat < self._size), flat, self._library.unk_id()
            )
            texts += [
                self._library.decode(row.tolist())
                for row in np.split(flat, offsets[1:-1])
            ]
        return pa.array(texts, pa.string())

    def _cut(
        self, characters: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each character's symbol and the fragment boundaries, which no merge can cross."""
        known_chars, known_symbols = self._alphabet
        indices = np.zeros(sys.maxunicode + 1, np.int32)
        indices[known_chars] = np.arange(1, len(known_chars) + 1)
        mergeable = np.zeros((len(known_chars) + 1, len(known_chars) + 1), dtype=bool)
        mergeable[tuple(self._inner_pairs.T)] = True
        indices = indices.take(characters)
        is_boundary = np.ones(len(characters) + 1, dtype=bool)
        is_boundary[1:-1] = ~mergeable.take(indices[:-1] * len(mergeable) + indices[1:])
        is_boundary[offsets] = True
        symbols = np.where(
            indices > 0, known_symbols.take(indices - 1), characters + self._size
        )
        return symbols, np.flatnonzero(is_boundary)

    def _with_byte_fallback(
        self, offsets: np.ndarray, symbols: np.ndarray
    ) -> pa.ListArray:
        """Replace each out-of-vocabulary character with the token ids of its UTF-8 bytes."""
        characters = symbols - self._size
        is_oov = characters >= 0
        widths = 1 + np.searchsorted([0x80, 0x800, 0x10000], characters, "right")
        ids = np.repeat(symbols, widths)
        utf8_bytes = characters[is_oov].tobytes().decode("utf-32-le").encode()
        ids[np.repeat(is_oov, widths)] = self._byte_ids[
            np.frombuffer(utf8_bytes, np.uint8)
        ]
        return list_array(lengths_to_offsets(widths)[offsets], ids)

    def _check(self, fragments: pa.StringArray, ids: pa.ListArray) -> None:
        texts = fragments.to_numpy(zero_copy_only=False).tolist()
        expected_ids = (
            self._fragment_library.encode(texts, num_threads=1) if texts else []
        )
        if not ids.equals(pa.array(expected_ids, ids.type)):
            comparisons = zip(texts, ids.to_pylist(), expected_ids)
            mismatch = next(
                text for text, actual, expected in comparisons if actual != expected
            )
            raise ConfigurationError(
                f"The library encodes {mismatch[:80]!r} otherwise: not a plain merge-type model."
            )


def encode_pieces(
    docs: DataFrame, model: PieceModel, validate: bool = True, decode: bool = False
) -> DataFrame:
    """Add the token ``ids`` of the full ``text`` and, optionally, their ``decoded`` text.

    Null and empty texts produce no ids. Control strings such as ``<s>`` are treated as plain text.
    When pairs have equal scores, the leftmost is merged first. With ``validate``, any mismatch with
    the sentencepiece library fails the job. Rows are encoded independently, without a shuffle.
    """

    def encode(texts: pa.StringArray) -> pa.StructArray:
        ids = model.encode(texts, validate)
        return struct_array(
            ids=ids, **({"decoded": model.decode(ids)} if decode else {})
        )

    schema = "ids ARRAY<INT>" + ", decoded STRING" * decode
    return with_struct_fields(docs, map_texts(encode, schema))


def decode_pieces(ids: Column | str, model: PieceModel) -> Column:
    """Decode a column of token ids to text.

    A null list is treated as empty, and null or out-of-range ids decode as the unknown token.
    """

    @arrow_udf("STRING")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(model.decode, batches)

    return decode(ids)
