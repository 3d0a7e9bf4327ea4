"""Language identification with a recurrent network that classifies every byte of a text.

Texts are split into fixed-size windows for batched inference, and a document's probabilities are
mean-pooled over all its bytes. In addition to the languages, the network learns a noise class from
random characters, which captures unseen scripts and encoded data.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    substring,
    when,
    xxhash64,
)

from textscreen.errors import InputError
from textscreen.llm.batches import map_texts
from textscreen.llm.byte_gru import PADDING, ByteGru
from textscreen.llm.ragged import (
    string_buffers,
    list_array,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_starts,
    struct_array,
)
from textscreen.llm.tables import sanitise_text
from textscreen.operators.frames import with_struct_fields
from textscreen.settings import SEED

UNDETERMINED = "und"
LETTER = r"\p{L}"
WINDOW_BYTES = 128
WINDOWS_PER_BATCH = 512
MAX_LANGUAGES = 4096
NOISE_WINDOWS = 2048
# Upper bounds of printable ASCII and of the two Unicode planes with modern scripts and emoji.
NOISE_RANGE_ENDS = (0x7F, 0x20000)
NOISE_SPACE_SHARE = 0.1
PREDICTION_TYPE = "lang_pred STRING, lang_score DOUBLE, lang_scores MAP<STRING, DOUBLE>, lang_coverage DOUBLE"
SPANS_TYPE = "ARRAY<STRUCT<lang: STRING, start: INT, end: INT>>"


@dataclass(frozen=True)
class TrainingConfig:
    """Network size and training hyperparameters.

    At most ``max_windows`` windows are sampled from the labelled documents, split evenly across
    languages. The defaults suit a handful of languages; increase ``units`` and ``steps`` for more.
    """

    max_windows: int = 32_768
    units: int = 8
    steps: int = 300
    batch_windows: int = 48
    learning_rate: float = 0.03
    seed: int = SEED


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier. Class 0 is noise; the rest map to ``languages``, alphabetically."""

    languages: tuple[str, ...]
    network: ByteGru

    def predict(self, texts: pa.StringArray) -> pa.StructArray:
        """Return the pooled probabilities and the most likely language of each text."""
        offsets, data = string_buffers(texts)
        pooled = np.full(
            (len(texts), 1 + len(self.languages)), np.finfo(np.float32).tiny, float
        )
        for text_indices, _, probabilities in self._label(offsets, data):
            np.add.at(pooled, text_indices, probabilities.sum(axis=1, dtype=float).T)
        has_letter = pc.match_substring_regex(texts, LETTER).to_numpy(
            zero_copy_only=False
        )
        pooled[:, 0] = pooled[~has_letter] = 0
        language_mass = pooled.sum(axis=1)
        # The network uses single precision, so further decimal places are not significant.
        pooled = (
            pooled / np.where(language_mass > 0, language_mass, 1)[:, None]
        ).round(5)
        names = pa.array([UNDETERMINED, *self.languages])
        rows, columns = np.nonzero(pooled)
        map_offsets = pa.array(
            np.searchsorted(rows, np.arange(len(texts) + 1)), pa.int32()
        )
        scores = pa.MapArray.from_arrays(
            map_offsets, names.take(columns), pooled[rows, columns]
        )
        return struct_array(
            lang_pred=names.take(pooled.argmax(axis=1)),
            lang_score=pooled.max(axis=1),
            lang_scores=scores,
            lang_coverage=(language_mass / np.maximum(np.diff(offsets), 1)).round(5),
        )

    def spans(self, texts: pa.StringArray) -> pa.ListArray:
        """Split each text into same-language spans, labelling each character by its first byte."""
        offsets, data = string_buffers(texts)
        labels = [
            probabilities[1:].argmax(axis=0).T[windows.T != PADDING]
            for _, windows, probabilities in self._label(offsets, data)
        ]
        labels = np.concatenate(labels) + 1 if labels else np.zeros(len(data), np.int64)
        char_starts = np.flatnonzero(data & 0xC0 != 0x80)
        labels, offsets = labels[char_starts], np.searchsorted(char_starts, offsets)
        text_indices = parent_indices(offsets)
        starts = run_starts(text_indices, labels)
        text_starts = offsets[text_indices[starts]]
        ends = np.append(starts, len(labels))[1:]
        spans = struct_array(
            lang=pa.array([UNDETERMINED, *self.languages]).take(labels[starts]),
            start=(starts - text_starts).astype(np.int32),
            end=(ends - text_starts).astype(np.int32),
        )
        return list_array(np.searchsorted(starts, offsets), spans)

    def _label(
        self, offsets: np.ndarray, data: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield ``(text_indices, windows, probabilities)`` for each batch of windows, in order."""
        counts = -(-np.diff(offsets) // WINDOW_BYTES)
        text_indices = parent_indices(lengths_to_offsets(counts))
        starts = offsets[text_indices] + WINDOW_BYTES * concat_ranges(
            np.zeros_like(counts), counts
        )
        for batch_start in range(
            0, len(text_indices) if self.languages else 0, WINDOWS_PER_BATCH
        ):
            batch = slice(batch_start, batch_start + WINDOWS_PER_BATCH)
            windows = _extract_windows(
                data, starts[batch], offsets[text_indices[batch] + 1]
            )
            yield text_indices[batch], windows, self.network.probabilities(windows)


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, its probability ``lang_score``, and all probabilities as ``lang_scores``.

    These columns describe only the part of the text that is in a trained language, and
    ``lang_coverage`` gives that part as a fraction of all bytes. A text that mixes trained
    languages therefore has a low score but full coverage.

    Results depend only on the full ``text``, so duplicate texts get identical results. Null texts
    and texts without letters are labelled ``und`` with score and coverage 0, as is every text if
    the model has no languages. Ties are broken alphabetically. No shuffle is required.
    """
    return with_struct_fields(docs, map_texts(model.predict, PREDICTION_TYPE))


def language_spans(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_spans`` covering ``text``: ``lang``, with ``start`` and ``end`` in code points."""
    return docs.withColumn("lang_spans", map_texts(model.spans, SPANS_TYPE))


def fit_language(
    docs: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Train a model on a bounded sample of windows from documents with ``text`` and ``lang``.

    Rows with a null language or no letters are ignored, and duplicate texts count once.
    """
    sample = _sample_windows(docs, config)
    languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    rng = np.random.default_rng(config.seed)
    network = ByteGru.initial(config.units, 1 + len(languages), rng)
    if len(languages):
        texts = sample["window"].combine_chunks().cast(pa.binary())
        offsets, data = string_buffers(
            pa.concat_arrays([texts, _generate_noise_texts(rng)])
        )
        labels = np.pad(labels + 1, (0, NOISE_WINDOWS))
        windows = _extract_windows(data, offsets[:-1], offsets[1:])
        _train_with_adam(
            network, _generate_batches(windows, labels, config, rng), config
        )
    return LanguageModel(tuple(languages), network)


def _sample_windows(docs: DataFrame, config: TrainingConfig) -> pa.Table:
    """Sample windows deterministically, using each text's hash for selection and start offsets."""
    rows = docs.where(col("lang").isNotNull()).select(
        sanitise_text("lang").alias("lang"), sanitise_text().alias("text")
    )
    counts = rows.groupBy("lang").count().limit(MAX_LANGUAGES + 1).toArrow()
    if len(counts) > MAX_LANGUAGES:
        raise InputError(f"The documents name more than {MAX_LANGUAGES} languages.")
    text_hash = xxhash64(lit(config.seed), "text")
    size = octet_length("text")
    rate = config.max_windows / max(len(counts), 1) / col("count")
    n_windows = least(
        floor(rate + (text_hash / 2.0**64 + 0.5)), ceil(2 * size / WINDOW_BYTES)
    )
    start = pmod(
        xxhash64(text_hash, "number"), greatest(size - WINDOW_BYTES + 1, lit(1))
    )
    window = substring(col("text").cast("binary"), start.cast("int") + 1, WINDOW_BYTES)
    return (
        rows.join(broadcast(rows.sparkSession.createDataFrame(counts)), "lang")
        .where(when(n_windows > 0, col("text").rlike(LETTER)))
        .withColumn("number", explode(sequence(lit(1), n_windows)))
        .select("lang", window.alias("window"))
        .distinct()
        .orderBy(xxhash64("lang", "window"))
        .limit(config.max_windows)
        .toArrow()
    )


def _generate_noise_texts(rng: np.random.Generator) -> pa.BinaryArray:
    """Generate random texts, sparse enough in each script that trained languages outscore noise."""
    upper_bounds = rng.choice(NOISE_RANGE_ENDS, (NOISE_WINDOWS, 1))
    log_codes = rng.uniform(
        np.log(ord("!")), np.log(upper_bounds), (NOISE_WINDOWS, WINDOW_BYTES)
    )
    characters = np.exp(log_codes).astype("<i4")
    characters[rng.random(characters.shape) < NOISE_SPACE_SHARE] = ord(" ")
    return pa.array(
        [row.tobytes().decode("utf-32-le", "ignore").encode() for row in characters]
    )


def _generate_batches(
    windows: np.ndarray,
    labels: np.ndarray,
    config: TrainingConfig,
    rng: np.random.Generator,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield class-balanced batches of windows with per-byte labels.

    For augmentation, a quarter of the windows are spliced with a second window so the network
    learns to detect language switches. Another quarter are truncated to simulate short texts.
    """
    by_class = np.argsort(labels, kind="stable")
    sizes = np.bincount(labels)
    positions = np.arange(WINDOW_BYTES)[:, None]
    batch_size = config.batch_windows
    for _ in range(config.steps):
        classes = rng.integers(len(sizes), size=(2, batch_size))
        first, second = by_class[
            lengths_to_offsets(sizes)[classes] + rng.integers(sizes[classes])
        ]
        is_tail = positions >= rng.integers(8, WINDOW_BYTES, batch_size)
        mode = np.arange(batch_size) % 4
        indices = np.where(is_tail & (mode == 0), second, first)
        yield np.where(
            is_tail & (mode == 1), PADDING, windows[positions, indices]
        ), labels[indices]


def _train_with_adam(
    network: ByteGru,
    batches: Iterator[tuple[np.ndarray, np.ndarray]],
    config: TrainingConfig,
) -> None:
    """Train in place using Adam, gradient clipping, and linear learning rate warmup and decay."""
    moments = [
        np.zeros((2, *weights.shape), weights.dtype) for weights in network.arrays()
    ]
    for step, batch in enumerate(batches, 1):
        gradients = network.loss_and_gradient(*batch)[1].arrays()
        norm = max(
            1.0, math.sqrt(sum(np.square(gradient).sum() for gradient in gradients))
        )
        step_size = config.learning_rate * min(step / 20, 1 - (step - 1) / config.steps)
        step_size *= math.sqrt(1 - 0.99**step) / (1 - 0.9**step)
        for weights, gradient, (mean, mean_square) in zip(
            network.arrays(), gradients, moments
        ):
            mean += 0.1 * (gradient / norm - mean)
            mean_square += 0.01 * (np.square(gradient / norm) - mean_square)
            weights -= step_size * mean / (np.sqrt(mean_square) + 1e-8)


def _extract_windows(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return byte windows at ``starts`` as a ``[position, window]`` array, padded from ``ends``."""
    positions = np.arange(WINDOW_BYTES)[:, None] + starts
    return np.where(
        positions < ends, data.take(positions, mode="clip"), np.int16(PADDING)
    )
