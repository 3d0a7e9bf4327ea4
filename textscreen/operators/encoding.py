"""Encode texts as token ids and build a vocabulary from training texts."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    concat,
    count,
    count_if,
    desc,
    explode,
    greatest,
    length,
    lit,
    make_valid_utf8,
    posexplode,
    row_number,
    split,
)

from textscreen.errors import InputError
from textscreen.functions.text import words
from textscreen.operators.frames import (
    collect_if_small,
    create_literal_df,
    union_all,
    with_struct_fields,
)
from textscreen.operators.id_lists import IdLists
from textscreen.operators.ordering import top_k_by_count
from textscreen.operators.tokenizing import WordPieceTokenizer
from textscreen.settings import MAX_TOKENS
from textscreen.sources.workspace import materialize

# Standard settings for uncased WordPiece vocabularies.
SPECIAL_TOKENS = PAD, UNK, CLS, SEP = ("[PAD]", "[UNK]", "[CLS]", "[SEP]")
CONTINUATION_PREFIX = "##"
VOCABULARY_SIZE = 30522

# Every task loads the full tokenizer or network into memory, so larger ones are rejected.
MAX_IN_MEMORY_MODEL_BYTES = 1 << 30


def collect_model_table(df: DataFrame, description: str) -> pa.Table:
    """Collect a model table needed by every task, raising ``InputError`` if it is too large."""
    table = collect_if_small(df, MAX_IN_MEMORY_MODEL_BYTES)
    if table is None:
        raise InputError(
            f"The {description} is larger than {MAX_IN_MEMORY_MODEL_BYTES} bytes."
        )
    return table


class Vocabulary:
    """An uncased WordPiece vocabulary with methods for encoding a ``text`` column.

    Within tasks, a token is identified by its index in ``tokens``. Output columns contain the
    corresponding ids from ``token_ids``, which need not be contiguous.
    """

    def __init__(
        self,
        spark: SparkSession,
        tokens: list[str],
        token_ids: np.ndarray | None = None,
        max_tokens: int = MAX_TOKENS,
    ):
        missing = [token for token in SPECIAL_TOKENS if token not in tokens]
        if missing:
            raise InputError(f"The vocabulary lacks {', '.join(missing)}.")
        self._spark, self._tokens = spark, tokens
        self.token_ids = np.arange(len(tokens)) if token_ids is None else token_ids
        self.max_tokens = max_tokens
        self.pad_id = int(self.token_ids[tokens.index(PAD)])

    @classmethod
    def from_table(cls, df: DataFrame, max_tokens: int = MAX_TOKENS) -> "Vocabulary":
        """Load a vocabulary from a DataFrame with ``token_id`` and ``token`` columns."""
        table = collect_model_table(df.select("token_id", "token"), "vocabulary")
        tokens = table["token"].to_pylist()
        token_ids = table["token_id"].to_numpy()
        return cls(df.sparkSession, tokens, token_ids, max_tokens)

    def sequencer(self) -> Callable[[pa.Array], IdLists]:
        """Return an executor-side encoder giving indices for [CLS], truncated text and [SEP]."""
        tokenize = WordPieceTokenizer(self._spark, self._tokens, UNK)
        postprocess = self._framer()
        return lambda texts: postprocess(tokenize(texts))

    def encode_subwords(self, df: DataFrame) -> DataFrame:
        """Add each text's subword ``input_ids`` and a ``truncated`` flag."""
        tokenize = WordPieceTokenizer(self._spark, self._tokens, UNK)
        postprocess = self._framer()
        token_ids = self.token_ids
        max_tokens = self.max_tokens

        @arrow_udf("input_ids ARRAY<BIGINT>, truncated BOOLEAN")
        def encode_subwords(texts: pa.Array) -> pa.Array:
            pieces = tokenize(texts)
            fields = [
                postprocess(pieces).relabel(token_ids).to_arrow(),
                pieces.lengths > max_tokens,
            ]
            return pa.StructArray.from_arrays(fields, ["input_ids", "truncated"])

        return with_struct_fields(df, encode_subwords(make_valid_utf8("text")))

    def encode_words(self, df: DataFrame) -> DataFrame:
        """Add ``input_ids`` with one id per whole word, and the number of ``unknown_words``."""
        token_ids = self.token_ids
        unk_index = self._tokens.index(UNK)
        tokens = self._spark.sparkContext.broadcast(pa.array(self._tokens))
        postprocess = self._framer()

        @arrow_udf("input_ids ARRAY<BIGINT>, unknown_words INT")
        def encode_words(word_lists: pa.Array) -> pa.Array:
            encoded = postprocess(IdLists.look_up(word_lists, tokens.value, unk_index))
            fields = [
                encoded.relabel(token_ids).to_arrow(),
                encoded.count(unk_index).astype(np.int32),
            ]
            return pa.StructArray.from_arrays(fields, ["input_ids", "unknown_words"])

        return with_struct_fields(df, encode_words(words("text", self.max_tokens)))

    def count_pieces(self, df: DataFrame) -> DataFrame:
        """Add the number of ``pieces`` and ``unknown_pieces`` in each text before truncation."""
        tokenize = WordPieceTokenizer(self._spark, self._tokens, UNK)
        unk_index = self._tokens.index(UNK)

        @arrow_udf("pieces BIGINT, unknown_pieces BIGINT")
        def count_pieces(texts: pa.Array) -> pa.Array:
            pieces = tokenize(texts)
            fields = [pieces.lengths, pieces.count(unk_index)]
            return pa.StructArray.from_arrays(fields, ["pieces", "unknown_pieces"])

        return with_struct_fields(df, count_pieces(make_valid_utf8("text")))

    def _framer(self) -> Callable[[IdLists], IdLists]:
        cls_index = self._tokens.index(CLS)
        sep_index = self._tokens.index(SEP)
        max_tokens = self.max_tokens
        return (
            lambda tokens: tokens.head(max_tokens).prepend(cls_index).append(sep_index)
        )


def build_vocabulary(df: DataFrame, size: int = VOCABULARY_SIZE) -> DataFrame:
    """Build a ``token_id, token, occurrences`` vocabulary that can encode every training word.

    It lists the special tokens, every character, every character's continuation form, and then
    the most frequent multi-character words until it has ``size`` tokens.
    """
    token = col("token")
    words_df = df.select(explode(words("text")).alias("token"))
    counts_df = materialize(words_df.groupBy(token).count())
    num_special = len(SPECIAL_TOKENS)
    special_tokens_df = create_literal_df(
        df.sparkSession,
        [(section, name, None) for section, name in enumerate(SPECIAL_TOKENS)],
        "section INT, token STRING, occurrences BIGINT",
    )
    character_forms = posexplode(array(token, concat(lit(CONTINUATION_PREFIX), token)))
    characters_df = (
        counts_df.select(explode(split(token, "")).alias("token"))
        .distinct()
        .select(character_forms.alias("section", "token"))
        .withColumns(
            {"section": col("section") + num_special, "occurrences": lit(None)}
        )
    )
    top_words_df = (
        top_k_by_count(counts_df.where(length(token) > 1), size)
        .withColumnRenamed("count", "occurrences")
        .withColumn("section", lit(num_special + 2))
    )
    # This single-partition window is bounded by `size` words plus two rows per Unicode letter.
    token_id = (
        row_number().over(Window.orderBy("section", desc("occurrences"), token)) - 1
    )
    return (
        union_all([special_tokens_df, characters_df, top_words_df])
        .select(token_id.cast("long").alias("token_id"), token, "occurrences")
        .where(col("occurrences").isNull() | (col("token_id") < size))
    )


def build_truncation_report(
    df: DataFrame, vocabulary: Vocabulary, group_cols: list[str]
) -> DataFrame:
    """Report the number of truncated and unknown subword tokens per group."""
    truncated_count = greatest(col("pieces") - vocabulary.max_tokens, lit(0))
    return (
        vocabulary.count_pieces(df)
        .groupBy(group_cols)
        .agg(
            count("*").alias("texts"),
            F.sum("pieces").alias("pieces"),
            F.sum("unknown_pieces").alias("unknown_pieces"),
            F.max("pieces").alias("longest"),
            count_if(truncated_count > 0).alias("truncated_texts"),
            F.sum(truncated_count).alias("lost_pieces"),
        )
    )
