"""Reports on the validation outputs logged by training runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from textscreen.functions.confusion import Confusion, metric_columns
from textscreen.functions.verdicts import logit_margin, prediction, verdict_columns
from textscreen.operators import curves, metrics, runs
from textscreen.operators.metrics import CLASS_METRICS
from textscreen.operators.runs import EVALUATION_KEY, OUTPUT_KEY
from textscreen.sources.tables import read_table, table_path
from textscreen.sources.workspace import new_scratch_path
from textscreen.streaming.validation import metrics_table, start_validation_metrics


def _read_valid_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    return runs.deduplicate_outputs(
        runs.valid(read_table(spark, data_dir, "eval_logits"))
    )


def _compute_confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.compute_confusion_counts(
        _read_valid_outputs(spark, data_dir), EVALUATION_KEY
    )


def logit_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert logged logits to verdicts and probabilities, returning nulls for invalid logits."""
    logits_df = read_table(spark, data_dir, "eval_logits")
    margin = col("margin")
    outputs_df = runs.deduplicate_outputs(
        logits_df.withColumn("margin", logit_margin(col("logits")))
    )
    prediction_col = prediction(margin).alias("prediction")
    return outputs_df.select(*OUTPUT_KEY, prediction_col, *verdict_columns(margin))


def confusion_matrices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix for each run and epoch."""
    return metrics.confusion_matrix(
        _compute_confusion_counts(spark, data_dir), EVALUATION_KEY
    )


def classification_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-class precision, recall, F1 and support, plus accuracy and averages, by epoch."""
    report_df = metrics.classification_report(
        _compute_confusion_counts(spark, data_dir), EVALUATION_KEY
    )
    return report_df.select(*EVALUATION_KEY, "name", *CLASS_METRICS, "support")


def validation_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return loss, accuracy and scam F1 per epoch, or nulls for epochs with no valid outputs."""
    outputs_df = runs.deduplicate_outputs(
        runs.with_margin(read_table(spark, data_dir, "eval_logits"))
    )
    nullable_metric_cols = [
        when(col("valid_rows") > 0, col(name)).alias(name)
        for name in ("loss", "accuracy", "f1")
    ]
    history_df = metrics.quality(outputs_df, EVALUATION_KEY)
    return history_df.select(
        *EVALUATION_KEY, "valid_rows", "invalid_rows", *nullable_metric_cols
    )


def select_best_epoch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stopping epoch and best epoch of each run under early stopping."""
    history_df = _compute_confusion_counts(spark, data_dir).select(
        *EVALUATION_KEY, *metric_columns("f1")
    )
    return runs.select_best_epochs(history_df, ["run_id"])


def expected_quality_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each run and epoch meets the quality thresholds for a released model."""
    return metrics.check_expected_quality(
        _compute_confusion_counts(spark, data_dir), EVALUATION_KEY
    )


def metric_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """95% intervals around accuracy and F1, to tell real differences from chance."""
    return metrics.compute_bootstrap_intervals(
        _compute_confusion_counts(spark, data_dir), EVALUATION_KEY
    )


def quality_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute validation metrics by corpus category for each run and epoch."""
    categories_df = read_table(spark, data_dir, "corpus").select("row_id", "category")
    joined_df = _read_valid_outputs(spark, data_dir).join(
        categories_df, "row_id", "left"
    )
    group_cols = [*EVALUATION_KEY, "category"]
    return metrics.compute_confusion_counts(joined_df, group_cols).select(
        *group_cols,
        Confusion.from_columns().total.alias("examples"),
        *metric_columns("accuracy", *CLASS_METRICS),
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute false positives, precision, recall and F1 across scam thresholds in 1% steps."""
    return curves.sweep_thresholds(_read_valid_outputs(spark, data_dir), EVALUATION_KEY)


def ranking_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact ROC AUC and average precision, both of which are threshold-independent."""
    return curves.compute_ranking_metrics(
        _read_valid_outputs(spark, data_dir), EVALUATION_KEY
    )


def confidence_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted confidence with observed accuracy."""
    return curves.compute_calibration(
        _read_valid_outputs(spark, data_dir), EVALUATION_KEY
    )


def prediction_flips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count predictions that became correct or incorrect since the previous epoch."""
    return runs.count_prediction_flips(_read_valid_outputs(spark, data_dir))


def stream_validation_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the logged outputs as a stream and return the resulting metrics table."""
    output_path = new_scratch_path(spark, "validation-metrics")
    start_validation_metrics(
        spark, table_path(data_dir, "eval_logits"), output_path
    ).awaitTermination()
    return metrics_table(spark, output_path).read()
