"""Compare each query that has a SQL equivalent against it on sample, edge-case and empty tables."""

import pytest

from tests.helpers import assert_matches_sql
from textscreen.operators.frames import BROADCAST_LIMIT_SETTING
from textscreen.queries import (
    corpus,
    corpus_sql,
    encoding,
    encoding_sql,
    evaluation,
    evaluation_sql,
    preparation,
    preparation_sql,
    runs,
    runs_sql,
    screening,
    screening_sql,
    training,
    training_sql,
)

STATEMENTS = {
    preparation.unify_sources: preparation_sql.UNIFIED_SOURCES,
    preparation.source_class_counts: preparation_sql.SOURCE_CLASS_COUNTS,
    preparation.clean_texts: preparation_sql.CLEANED_TEXTS,
    preparation.merge_into_corpus: preparation_sql.MERGED_CORPUS,
    preparation.stream_corpus_intake: preparation_sql.DEDUPLICATED_SOURCES,
    preparation.preparation_funnel: preparation_sql.PREPARATION_FUNNEL,
    preparation.label_conflicts: preparation_sql.LABEL_CONFLICTS,
    corpus.corpus_counts: corpus_sql.CORPUS_COUNTS,
    corpus.dedup_keep_first: corpus_sql.DEDUPLICATED_CORPUS,
    corpus.split_sizes: corpus_sql.SPLIT_SIZES,
    corpus.corpus_csv_roundtrip: corpus_sql.VALID_CSV_ROWS,
    encoding.encode_whole_words: encoding_sql.WHOLE_WORD_IDS,
    encoding.build_vocabulary: encoding_sql.DERIVED_VOCABULARY,
    training.fit_naive_bayes: training_sql.NAIVE_BAYES_WEIGHTS,
    training.fine_tune_saved_model: training_sql.FINE_TUNED_WEIGHTS,
    training.missing_category_effect: training_sql.LEAVE_ONE_CATEGORY_OUT_QUALITY,
    training.tune_smoothing: training_sql.QUALITY_BY_SMOOTHING,
    training.promote_best_checkpoint: training_sql.CHECKPOINT_PROMOTION,
    evaluation.evaluate_on_sources: evaluation_sql.QUALITY_BY_SOURCE,
    evaluation.worst_mistakes: evaluation_sql.TOP_MISCLASSIFICATIONS,
    evaluation.model_roundtrip: evaluation_sql.CORPUS_PREDICTIONS,
    runs.logit_verdicts: runs_sql.LOGIT_VERDICTS,
    runs.confusion_matrices: runs_sql.CONFUSION_MATRICES,
    runs.classification_reports: runs_sql.CLASSIFICATION_REPORTS,
    runs.validation_history: runs_sql.VALIDATION_HISTORY,
    runs.select_best_epoch: runs_sql.BEST_EPOCHS,
    runs.expected_quality_check: runs_sql.EXPECTED_QUALITY,
    runs.quality_by_category: runs_sql.QUALITY_BY_CATEGORY,
    runs.threshold_sweep: runs_sql.THRESHOLD_SWEEP,
    runs.ranking_quality: runs_sql.RANKING_QUALITY,
    runs.confidence_calibration: runs_sql.CONFIDENCE_CALIBRATION,
    runs.prediction_flips: runs_sql.PREDICTION_FLIPS,
    runs.stream_validation_metrics: runs_sql.RUNNING_METRICS,
    screening.predict_messages: screening_sql.PREDICTIONS,
    screening.screen_plain_texts: screening_sql.URL_PREDICTIONS,
    screening.verdict_report: screening_sql.VERDICT_REPORT,
    screening.rescore_after_model_change: screening_sql.RESCORED_VERDICTS,
    screening.daily_verdict_counts: screening_sql.DAILY_VERDICT_COUNTS,
    screening.sender_scam_rates: screening_sql.SENDER_SCAM_RATES,
    screening.cleaning_effect_on_verdicts: screening_sql.CLEANING_EFFECT,
    screening.stream_predictions: screening_sql.PREDICTIONS_WITHOUT_BLANKS,
    screening.stream_hourly_verdicts: screening_sql.HOURLY_VERDICT_COUNTS,
    screening.stream_scam_texts: screening_sql.SCAM_REGISTER,
}


@pytest.mark.parametrize("query", STATEMENTS)
def test_query_matches_reference_sql(spark, data_dir, query):
    assert_matches_sql(query(spark, data_dir), STATEMENTS[query], data_dir)


@pytest.mark.parametrize(
    "query",
    [
        screening.predict_messages,
        screening.stream_scam_texts,
        training.fine_tune_saved_model,
        training.promote_best_checkpoint,
        training.missing_category_effect,
    ],
)
def test_models_too_large_to_broadcast_give_the_same_result(
    spark, odd_dir, setting, query
):
    setting(BROADCAST_LIMIT_SETTING, "0")
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    assert_matches_sql(query(spark, odd_dir), STATEMENTS[query], odd_dir)
