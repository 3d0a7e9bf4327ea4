"""L2-regularised logistic regression on binary word features, fitted to convergence.

The weights and optimiser history are columns of one table with a row per feature. Only their inner
products are collected to the driver, as in vector-free L-BFGS (Chen et al., 2014), so the fit
scales to any number of features. MLlib's solver would hold them all on one machine.
"""

import logging
import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    avg,
    col,
    count,
    explode,
    expr,
    flatten,
    lit,
    posexplode,
    transform,
    when,
)

from textscreen.errors import TextScreenError
from textscreen.models.gradients import cache_token_blocks, loss_gradient
from textscreen.models.word_model import WordModel
from textscreen.operators.token_blocks import TokenBlocks
from textscreen.operators.word_lookup import BIAS_TOKEN, WordEncoding
from textscreen.settings import WEIGHT_DECAY
from textscreen.sources.workspace import materialize

log = logging.getLogger(__name__)

PRESENCE_ENCODING = WordEncoding(count_repeats=False)
MIN_ROWS_PER_FEATURE = 3
# Convergence threshold for the relative optimality gap, as bounded by the gradient norm.
TOLERANCE = 1e-4
MAX_PASSES = 500
LBFGS_HISTORY_SIZE = 8
MAX_LOSS_CURVATURE = 0.25


def fit_logistic(
    examples: DataFrame,
    reg_param: float = WEIGHT_DECAY,
    min_doc_freq: int = MIN_ROWS_PER_FEATURE,
) -> DataFrame | None:
    """Minimise the mean log loss plus ``reg_param / 2`` times the sum of squared word weights.

    Each feature indicates the presence of a word that occurs in at least ``min_doc_freq`` texts.

    Returns:
        ``token, row_count, weight`` for each feature and [BIAS], or None if a class is missing.
    """
    n_rows, prior = examples.agg(count("*"), avg("label")).collect()[0]
    if prior in (None, 0, 1):
        return None
    is_bias = col("token") == BIAS_TOKEN
    with cache_token_blocks(examples, n_rows, PRESENCE_ENCODING) as blocks:
        initial_df = materialize(
            blocks.rows.select(explode(blocks.tokens).alias("token"))
            .groupBy("token")
            .agg(count("*").alias("row_count"))
            .where((col("row_count") >= min_doc_freq) | is_bias)
            .withColumn(
                "weight", when(is_bias, math.log(prior / (1 - prior))).otherwise(0.0)
            )
        )
        return _minimise(
            blocks, initial_df, n_rows, reg_param, min(reg_param, prior * (1 - prior))
        )


def build_logistic_model(weights: DataFrame) -> WordModel:
    """Wrap the weights from :func:`fit_logistic` in a model that can be saved and served."""
    return WordModel.from_margin_weights(weights, PRESENCE_ENCODING)


def _minimise(
    blocks: TokenBlocks,
    initial_df: DataFrame,
    n_rows: int,
    reg_param: float,
    convexity: float,
) -> DataFrame:
    """Run L-BFGS until the optimality gap bound |gradient|^2 / (2 * convexity) is within tolerance.

    Each feature's ``basis`` holds its components of the recent (step, gradient change) pairs,
    followed by its current gradient. Each new step is a linear combination of these.
    """
    weight = col("weight")
    is_bias = col("token") == BIAS_TOKEN
    gradient = col("gradient") + when(is_bias, 0.0).otherwise(reg_param * weight)
    cost = when(is_bias, col("loss")).otherwise(reg_param * weight**2 / 2)
    state_df, objective, coeffs = (
        initial_df.withColumn("basis", array(lit(0.0))),
        math.inf,
        np.zeros(1),
    )
    for _ in range(MAX_PASSES):
        step = expr(
            " + ".join(f"basis[{i}] * {coeff:.17e}" for i, coeff in enumerate(coeffs))
        )
        trial_df = state_df.select(*initial_df.columns, "basis").withColumn(
            "weight", weight + step
        )
        *history, prev_gradient = (col("basis")[i] for i in range(len(coeffs)))
        history += [step, gradient - prev_gradient] if coeffs.any() else []
        basis = array(*history[-2 * LBFGS_HISTORY_SIZE :], gradient).alias("basis")
        gradient_df = trial_df.join(loss_gradient(blocks, trial_df, n_rows), "token")
        trial_df = materialize(
            gradient_df.select(*initial_df.columns, basis, cost.alias("cost"))
        )
        trial_objective, gram = _compute_inner_products(trial_df)
        if trial_objective >= objective:
            coeffs = coeffs / 4
            continue
        state_df, objective = trial_df, trial_objective
        log.info(
            "Objective %.6f, gradient norm %.2e", objective, math.sqrt(gram[-1, -1])
        )
        if gram[-1, -1] / (2 * convexity) <= TOLERANCE * objective:
            return state_df.select(initial_df.columns)
        coeffs = _compute_lbfgs_coefficients(gram)
    raise TextScreenError(f"The logistic fit did not converge in {MAX_PASSES} passes.")


def _compute_inner_products(state_df: DataFrame) -> tuple[float, np.ndarray]:
    """Return the objective value and the Gram matrix (pairwise inner products) of the basis."""
    outer_product = transform("basis", lambda x: transform("basis", lambda y: x * y))
    terms = array_append(flatten(outer_product), col("cost"))
    sums = state_df.select(posexplode(terms)).groupBy("pos").agg(F.sum("col")).collect()
    *inner_products, objective = (total for _, total in sorted(sums))
    return objective, np.reshape(inner_products, (math.isqrt(len(inner_products)), -1))


def _compute_lbfgs_coefficients(gram: np.ndarray) -> np.ndarray:
    """Compute the L-BFGS step's basis coefficients by two-loop recursion (Nocedal, 1980)."""
    coeffs = -np.eye(len(gram))[-1]
    step_indices = range(0, len(gram) - 1, 2)
    alphas = {}
    for i in reversed(step_indices):
        alphas[i] = gram[i] @ coeffs / gram[i, i + 1]
        coeffs[i + 1] -= alphas[i]
    coeffs *= gram[-3, -2] / gram[-2, -2] if step_indices else 1 / MAX_LOSS_CURVATURE
    for i in step_indices:
        coeffs[i] += alphas[i] - gram[i + 1] @ coeffs / gram[i, i + 1]
    return coeffs
