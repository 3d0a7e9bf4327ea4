"""Toxicity scoring by k-nearest-neighbour voting, using exact TF-IDF cosine similarity.

Toxicity often comes from a few words among hundreds, so over the full vocabulary a text's nearest
labelled examples would share its topic rather than its label. Each word's corpus-wide inverse
document frequency is therefore scaled by its log odds ratio for the toxic class in the examples.
Words whose association is weak or not statistically significant get weight 0.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    arrow_udf,
    avg,
    broadcast,
    col,
    count,
    explode,
    lit,
    log,
    size,
    sort_array,
    struct,
    xxhash64,
    zeroifnull,
)

from textscreen.errors import ConfigurationError
from textscreen.llm.batches import map_texts, slice_bounds
from textscreen.llm.block_max import BlockMaxIndex, SparseRows
from textscreen.llm.ragged import (
    list_array,
    lengths_to_offsets,
    parent_indices,
    run_starts,
    struct_array,
)
from textscreen.llm.tables import sanitise_text
from textscreen.llm.words import normalise_characters, shingle_sets, split_words
from textscreen.operators.frames import (
    get_broadcast_limit,
    collect_if_small,
    with_struct_fields,
)
from textscreen.settings import SEED
from textscreen.sources.workspace import materialize

MAX_EXAMPLES = 50_000
NEIGHBOURS = 15
# Prior weight for the clean class, so that a few distant neighbours cannot dominate the vote.
ABSTENTION_WEIGHT = 0.5
DEDUP_SHINGLE_WORDS = 5
MAX_FALSE_POSITIVE_RATE = 1e-3
# Minimum effect size: in a large sample even "the" is significant if toxic texts are a bit longer.
MIN_ODDS_RATIO = 3
SCORE_TYPE = (
    "toxicity DOUBLE, toxic_words ARRAY<STRING>, "
    "neighbours ARRAY<STRUCT<example_id: BIGINT, toxic: INT, similarity: DOUBLE>>"
)


@dataclass(frozen=True)
class TfidfVectoriser:
    """Converts texts to L2-normalised TF-IDF vectors over a weighted vocabulary."""

    words: pa.StringArray
    weights: np.ndarray

    def occurrences(self, texts: pa.StringArray) -> pa.ListArray:
        """Return the term ids of each text's in-vocabulary words, including repeats."""
        offsets, words = split_words(normalise_characters(texts))
        terms = pc.index_in(words, self.words).fill_null(-1).to_numpy()
        in_vocab_indices = np.flatnonzero(terms >= 0)
        return list_array(
            np.searchsorted(in_vocab_indices, offsets), terms[in_vocab_indices]
        )

    def vectors(self, occurrences: pa.ListArray) -> SparseRows:
        """Build L2-normalised TF-IDF vectors using sublinear term frequency, 1 + ln(count)."""
        rows = pc.list_parent_indices(occurrences)
        terms = occurrences.flatten()
        keys, counts = np.unique(
            rows.to_numpy() << 32 | terms.to_numpy(), return_counts=True
        )
        rows, terms = np.divmod(keys, 1 << 32)
        weights = (1 + np.log(counts)) * self.weights[terms]
        weights /= np.sqrt(np.bincount(rows, weights**2))[rows]
        return SparseRows(
            np.searchsorted(rows, np.arange(len(occurrences) + 1)), terms, weights
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A k-NN classifier over indexed examples, with logistic probability calibration."""

    space: TfidfVectoriser
    index: BlockMaxIndex
    example_ids: np.ndarray
    labels: np.ndarray
    k: int
    curve: tuple[float, ...] = (0.0, 0.0, 0.0)

    def neighbours(
        self, vectors: SparseRows, query_ids: np.ndarray | None = None
    ) -> SparseRows:
        """Return each vector's nearest examples and cosines, excluding its own id if given."""
        counts = np.zeros(len(vectors.offsets) - 1, np.int64)
        examples = [np.zeros(0, np.int64)]
        cosines = [np.zeros(0)]
        for row in np.flatnonzero(np.diff(vectors.offsets)):
            matches, scores, _ = self.index.search(
                *vectors.row(row), self.k + (query_ids is not None)
            )
            if query_ids is not None:
                keep_indices = np.flatnonzero(
                    self.example_ids[matches] != query_ids[row]
                )[: self.k]
                matches = matches[keep_indices]
                scores = scores[keep_indices]
            counts[row] = len(matches)
            examples.append(matches)
            cosines.append(scores)
        return SparseRows(
            lengths_to_offsets(counts),
            np.concatenate(examples),
            np.concatenate(cosines),
        )

    def votes(self, neighbours: SparseRows) -> np.ndarray:
        """Return each row's toxic vote share, weighting votes by squared cosine similarity."""
        offsets, examples, cosines = neighbours
        rows = parent_indices(offsets)
        n_rows = len(offsets) - 1
        toxic_votes = np.bincount(rows, cosines**2 * self.labels[examples], n_rows)
        return toxic_votes / (np.bincount(rows, cosines**2, n_rows) + ABSTENTION_WEIGHT)

    def judge(self, texts: pa.StringArray) -> pa.StructArray:
        """Return each text's toxicity score, matched toxic words and nearest neighbours."""
        occurrences = self.space.occurrences(texts)
        vectors = self.space.vectors(occurrences)
        n_words = occurrences.value_lengths().to_numpy()
        offsets, examples, cosines = neighbours = self.neighbours(vectors)
        evidence = struct_array(
            example_id=self.example_ids[examples],
            toxic=self.labels[examples],
            similarity=cosines,
        )
        return struct_array(
            toxicity=_sigmoid(
                _calibration_features(self.votes(neighbours), n_words) @ self.curve
            ),
            toxic_words=list_array(
                vectors.offsets, self.space.words.take(vectors.terms)
            ),
            neighbours=list_array(offsets, evidence),
        )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``toxicity`` probability, with ``toxic_words`` and ``neighbours`` to explain it.

    The score depends only on the full ``text``, so duplicate texts get the same score. Texts with
    no in-vocabulary words, including null and empty ones, have no neighbours and get the toxic base
    rate of such examples. Ties between neighbours are broken by their fixed position in the index.
    No shuffle is required.
    """
    return with_struct_fields(docs, map_texts(model.judge, SCORE_TYPE))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    k: int = NEIGHBOURS,
) -> ToxicityModel:
    """Fit and calibrate a model on a random sample of up to ``max_examples`` labelled documents.

    ``docs`` needs ``doc_id`` and ``text``; ``labels`` needs ``doc_id`` and ``toxic``. Labels that
    are not 0 or 1 or match no document are ignored, and conflicting labels resolve to toxic.
    With fewer than two classes, every text's score is the smoothed fraction of toxic examples.
    """
    examples = materialize(_sample_examples(docs, labels, max_examples))
    vectoriser = _apply_idf_weights(_select_toxic_words(examples), docs)
    terms = map_texts(vectoriser.occurrences, "ARRAY<INT>").alias("terms")
    encoded = materialize(examples.select("doc_id", "toxic", terms))
    # Sorting by terms clusters similar examples into blocks, which keeps block-max bounds tight.
    non_empty = encoded.where(size("terms") > 0)
    table = _collect_with_size_check(
        non_empty.orderBy(sort_array(array_distinct("terms")), "doc_id")
    )
    index = BlockMaxIndex(
        vectoriser.vectors(table["terms"].combine_chunks()), len(vectoriser.words)
    )
    model = ToxicityModel(
        vectoriser, index, table["doc_id"].to_numpy(), table["toxic"].to_numpy(), k
    )
    return _calibrate(model, encoded)


def _sample_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Return a deduplicated sample with ``doc_id``, ``toxic`` and ``text`` columns.

    A heavily duplicated text would make all its words look toxic. Exact and near duplicates usually
    share their minimum shingle hash, so one example is kept per minimum hash and label.
    """

    def compute_min_hashes(texts: pa.StringArray) -> pa.Array:
        offsets, hashes = shingle_sets(texts, DEDUP_SHINGLE_WORDS)
        return pa.array(
            np.append(hashes.view(np.int64), 0)[offsets[:-1]] * (np.diff(offsets) > 0)
        )

    sample = (
        labels.select("doc_id", col("toxic").cast("int"))
        .where(col("doc_id").isNotNull() & col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .join(docs.select("doc_id"), "doc_id", "semi")
        .orderBy(xxhash64(lit(SEED), "doc_id"))
        .limit(max_examples)
    )
    example = struct(col("doc_id").cast("long").alias("doc_id"), "text")
    return (
        docs.select("doc_id", sanitise_text().alias("text"))
        .join(broadcast(sample), "doc_id")
        .withColumn("shingle", map_texts(compute_min_hashes, "BIGINT"))
        .groupBy("shingle", "toxic")
        .agg(F.min(example).alias("example"))
        .select("example.*", "toxic")
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each word's document frequency per batch slice, overall and in toxic examples."""
    for batch in batches:
        for chunk in (batch[bounds] for bounds in slice_bounds(batch["text"])):
            offsets, words = split_words(
                normalise_characters(chunk["text"].cast(pa.string()))
            )
            encoded = words.dictionary_encode()
            pairs = np.sort(parent_indices(offsets) << 32 | encoded.indices.to_numpy())
            rows, terms = np.divmod(pairs[run_starts(pairs)], 1 << 32)
            toxic_terms = terms[chunk["toxic"].to_numpy()[rows] == 1]
            toxic_counts = np.bincount(toxic_terms, minlength=len(encoded.dictionary))
            yield pa.record_batch(
                {
                    "word": encoded.dictionary,
                    "examples": np.bincount(terms),
                    "toxic": toxic_counts,
                }
            )


def _select_toxic_words(examples: DataFrame) -> TfidfVectoriser:
    """Select words whose smoothed toxic odds ratio reaches ``MIN_ODDS_RATIO``, weighted by its log.

    By the Chernoff bound, the probability of selecting a neutral word is below both
    1 / (number of examples) and ``MAX_FALSE_POSITIVE_RATE``.
    """
    n_examples, prior = examples.agg(count("*"), avg("toxic")).first()
    if prior in (None, 0, 1):
        return TfidfVectoriser(pa.array([], pa.string()), np.zeros(0))
    counts = (
        examples.mapInArrow(_count_words, "word STRING, examples BIGINT, toxic BIGINT")
        .groupBy("word")
        .agg(F.sum("examples").alias("examples"), F.sum("toxic").alias("toxic"))
    )
    n_toxic = col("toxic")
    n_clean = col("examples") - col("toxic")
    toxic_rate = n_toxic / col("examples")
    log_likelihood_ratio = n_toxic * log(toxic_rate / prior) + zeroifnull(
        n_clean * log((1 - toxic_rate) / (1 - prior))
    )
    log_odds_ratio = log((n_toxic + prior) / (n_clean + 1 - prior)) - math.log(
        prior / (1 - prior)
    )
    is_significant = log_likelihood_ratio > -math.log(
        min(1 / n_examples, MAX_FALSE_POSITIVE_RATE)
    )
    selected = counts.where(
        is_significant & (log_odds_ratio >= math.log(MIN_ODDS_RATIO))
    )
    table = _collect_with_size_check(
        materialize(selected.select("word", log_odds_ratio.alias("leaning")))
    ).sort_by("word")
    return TfidfVectoriser(
        table["word"].combine_chunks().cast(pa.string()), table["leaning"].to_numpy()
    )


def _apply_idf_weights(vectoriser: TfidfVectoriser, docs: DataFrame) -> TfidfVectoriser:
    """Multiply each word's weight by its smoothed inverse document frequency in the corpus."""
    sentinel_term = len(vectoriser.words)
    terms = docs.select(map_texts(vectoriser.occurrences, "ARRAY<INT>").alias("terms"))
    distinct_terms = explode(array_append(array_distinct("terms"), sentinel_term))
    counts = (
        terms.select(distinct_terms.alias("term")).groupBy("term").count().toArrow()
    )
    doc_freq = np.ones(sentinel_term + 1)
    doc_freq[counts["term"].to_numpy()] += counts["count"].to_numpy()
    return replace(
        vectoriser,
        weights=vectoriser.weights * (1 + np.log(doc_freq[-1] / doc_freq[:-1])),
    )


def _calibrate(model: ToxicityModel, encoded: DataFrame) -> ToxicityModel:
    """Fit the model's calibration curve on the examples' leave-one-out votes."""

    @arrow_udf("DOUBLE")
    def leave_one_out_votes(ids: pa.Array, occurrences: pa.Array) -> pa.Array:
        vectors = model.space.vectors(occurrences)
        return pa.array(model.votes(model.neighbours(vectors, ids.to_numpy())))

    table = encoded.select(
        leave_one_out_votes("doc_id", "terms"), size("terms"), "toxic"
    ).toArrow()
    table = table.sort_by([(name, "ascending") for name in table.column_names])
    votes, n_words, labels = (column.to_numpy() for column in table.columns)
    return replace(
        model, curve=platt_scaling(_calibration_features(votes, n_words), labels)
    )


def _calibration_features(votes: np.ndarray, n_words: np.ndarray) -> np.ndarray:
    """Build features from the votes and toxic word counts, since cosine ignores magnitude."""
    return np.column_stack(
        [np.ones(len(votes)), votes, votes * (1 - 1 / np.maximum(n_words, 1))]
    )


def platt_scaling(features: np.ndarray, labels: np.ndarray) -> tuple[float, ...]:
    """Fit a logistic regression to smoothed labels and return its coefficients (Platt, 1999)."""
    n_toxic = labels.sum()
    targets = np.where(
        labels == 1, (n_toxic + 1) / (n_toxic + 2), 1 / (len(labels) - n_toxic + 2)
    )

    def loss(coefs: np.ndarray) -> float:
        return np.sum(np.logaddexp(0, features @ coefs) - targets * (features @ coefs))

    coefs, step = np.zeros(features.shape[1]), np.ones(1)
    while np.abs(step).max() > 1e-6:
        probabilities = _sigmoid(features @ coefs)
        hessian = features.T * (probabilities * (1 - probabilities)) @ features
        step = np.linalg.pinv(hessian) @ features.T @ (targets - probabilities)
        while loss(coefs + step) >= loss(coefs) and np.abs(step).max() > 1e-6:
            step /= 2
        coefs += step
    return tuple(coefs.tolist())


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def _collect_with_size_check(df: DataFrame) -> pa.Table:
    """Collect model data to the driver, raising an error if it exceeds the broadcast limit."""
    table = collect_if_small(df, get_broadcast_limit(df.sparkSession))
    if table is None:
        raise ConfigurationError(
            "The examples' index is too large for a task; lower max_examples."
        )
    return table
