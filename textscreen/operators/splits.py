"""Training, validation and test splits, and cross-validation folds."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, lit, when

from textscreen.functions.randomness import key_fraction, random_key
from textscreen.operators.dealing import RandomOrder
from textscreen.operators.frames import create_literal_df
from textscreen.settings import LABELS, SEED, SPLITS

# Hold out 20% of the rows, split evenly between validation and test.
HOLDOUT_DIVISOR = 5
NUM_FOLDS = 5


def compute_split_quotas(class_sizes: Sequence[int]) -> dict[str, list[int]]:
    """Compute how many rows of each class to allocate to each split."""
    held_out = -(-sum(class_sizes) // HOLDOUT_DIVISOR)
    totals = (sum(class_sizes) - held_out, held_out // 2, held_out - held_out // 2)
    quotas, remaining = {}, list(class_sizes)
    for split, total in zip(SPLITS, totals):
        quotas[split] = _apportion(total, remaining)
        remaining = [
            size - allocated for size, allocated in zip(remaining, quotas[split])
        ]
    return quotas


def _apportion(total: int, sizes: Sequence[int]) -> list[int]:
    """Allocate ``total`` proportionally to ``sizes`` by largest remainder; ties go to the first."""
    shares, remainders = zip(*(divmod(total * size, sum(sizes) or 1) for size in sizes))
    by_remainder = sorted(range(len(sizes)), key=lambda index: -remainders[index])
    round_up_indices = by_remainder[: total - sum(shares)]
    return [share + (index in round_up_indices) for index, share in enumerate(shares)]


class StratifiedSplit:
    """An 80/10/10 split of usable corpus rows that meets each label's quotas exactly.

    The split depends only on the seed and on the rows' ids and labels, so a later job that
    reads the same corpus gets the same held-out rows.

    Attributes:
        rows: The input with a ``split`` column.
        quotas: The (legit, scam) row counts for each split.
    """

    def __init__(self, examples: DataFrame, seed: int = SEED):
        order = RandomOrder(examples, col("label"), random_key(seed, "split", "row_id"))
        self.quotas = compute_split_quotas(
            [order.sizes.get(label, 0) for label in LABELS]
        )
        split_index = order.parts(dict(zip(LABELS, zip(*self.quotas.values()))))
        self._split = lit(list(SPLITS))[split_index]
        self.rows = self.apply(examples)

    def apply(self, examples: DataFrame) -> DataFrame:
        """Add ``split`` to any view of the same examples that includes ``row_id`` and ``label``."""
        return examples.withColumn("split", self._split)

    def part(self, split: str) -> DataFrame:
        """Return the rows in the given split: 'train', 'val' or 'test'."""
        return self.rows.where(col("split") == split)

    def size(self, split: str) -> int:
        return sum(self.quotas[split])


def split_sizes(examples: DataFrame) -> DataFrame:
    """Return the row counts per label that :class:`StratifiedSplit` assigns to each split."""
    class_sizes = examples.agg(*(count_if(col("label") == label) for label in LABELS))
    quotas = compute_split_quotas(class_sizes.collect()[0])
    return create_literal_df(
        examples.sparkSession,
        [(split, *sizes, sum(sizes)) for split, sizes in quotas.items()],
        "split STRING, legit_rows BIGINT, scam_rows BIGINT, total_rows BIGINT",
    )


def with_stable_split(examples: DataFrame, seed: int = SEED) -> DataFrame:
    """Add an approximate 80/10/10 ``split`` based only on a seeded hash of the text.

    Quotas are not exact, but duplicate texts share a split, and changes to the corpus cannot leak
    a training text into the test split.
    """
    uniform = key_fraction(random_key(seed, "stable split", "text"))
    holdout = 1 / HOLDOUT_DIVISOR
    split = (
        when(uniform >= holdout, "train")
        .when(uniform >= holdout / 2, "val")
        .otherwise("test")
    )
    return examples.withColumn("split", split)


def with_folds(
    examples: DataFrame, num_folds: int = NUM_FOLDS, seed: int = SEED
) -> DataFrame:
    """Add a random zero-based ``fold``; within a label, fold sizes differ by at most one."""
    order = RandomOrder(examples, col("label"), random_key(seed, "fold", "row_id"))
    quotas = {
        label: [(size + fold) // num_folds for fold in range(num_folds)]
        for label, size in order.sizes.items()
    }
    return examples.withColumn("fold", order.parts(quotas))
