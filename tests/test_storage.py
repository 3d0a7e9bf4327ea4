"""Tests for stored tables, model persistence and the shared working folder."""

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, raise_error

from tests.helpers import to_sorted_tuples, assert_same_rows
from tests.odd_tables import TEXTS, WORD_WEIGHTS
from textscreen.errors import ConfigurationError, ModelNotFoundError
from textscreen.models.loading import load_model
from textscreen.models.network import NetworkModel, SubwordEmbeddings
from textscreen.models.word_model import WordModel
from textscreen.operators.frames import create_literal_df
from textscreen.operators.word_lookup import WordEncoding
from textscreen.plans.selection import promote_best_checkpoint
from textscreen.queries.inputs import examples
from textscreen.sources.commits import CommitLog
from textscreen.sources.files import HadoopPath
from textscreen.sources.stored_table import COMPACTION_FAN_IN, StoredTable
from textscreen.sources.tables import SCHEMAS, read_table
from textscreen.sources.workspace import (
    SHARED_FOLDER_SETTING,
    CheckpointChain,
    materialize,
    get_shared_folder,
)


def inject_failure(df):
    """Return a DataFrame with the same schema that raises an error when evaluated."""
    return df.repartition(2).where(raise_error("failed for the test").isNull())


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    table.replace(spark.range(3))
    for write_fn in (table.add, table.replace):
        with pytest.raises(Exception, match="failed for the test"):
            write_fn(inject_failure(spark.range(10)))
    assert to_sorted_tuples(StoredTable(spark, str(tmp_path)).read()) == [
        (0,),
        (1,),
        (2,),
    ]
    table.add(spark.range(3, 4))
    assert table.read().count() == 4


def test_append_rejects_schema_mismatch(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    table.add(spark.range(3))
    with pytest.raises(ConfigurationError, match="another kind of table"):
        table.add(spark.range(3).toDF("other"))


def test_compaction_preserves_totals_and_reduces_file_count(spark, tmp_path):
    table = StoredTable(
        spark, str(tmp_path), lambda df: df.agg(F.sum("id").alias("id"))
    )
    for _ in range(COMPACTION_FAN_IN + 1):
        table.add(spark.range(3))
    assert to_sorted_tuples(table.read()) == [(3 * (COMPACTION_FAN_IN + 1),)]
    active_files = table.read().inputFiles()
    unused_folders = table.unused_folders()
    assert (len(active_files), len(unused_folders)) == (2, COMPACTION_FAN_IN)
    assert not any(folder in file for folder in unused_folders for file in active_files)


def test_stale_writer_cannot_commit(spark, tmp_path):
    first_writer = CommitLog(spark, str(tmp_path))
    second_writer = CommitLog(spark, str(tmp_path))
    first_writer.commit({"by": "first"})
    with pytest.raises(FileExistsError):
        second_writer.commit({"by": "second"})
    assert CommitLog(spark, str(tmp_path)).current == {"by": "first"}


def test_model_folder_is_overwritten_atomically_and_can_be_moved(spark, tmp_path):
    weights_df = create_literal_df(spark, WORD_WEIGHTS, SCHEMAS["saved_model"])
    path = tmp_path / "model"
    WordModel(weights_df.withColumn("scam_weight", lit(9.0))).save(str(path))
    model = WordModel(weights_df, WordEncoding(2, count_repeats=False), ("ham", "spam"))
    model.save(str(path))
    with pytest.raises(Exception, match="failed for the test"):
        WordModel(inject_failure(weights_df)).save(str(path))

    loaded_model = load_model(spark, path.rename(tmp_path / "elsewhere").as_uri())
    assert (loaded_model.encoding, loaded_model.label_names) == (
        model.encoding,
        model.label_names,
    )
    texts_df = create_literal_df(spark, zip(TEXTS), "text STRING")
    assert to_sorted_tuples(loaded_model.score(texts_df)) == to_sorted_tuples(
        model.score(texts_df)
    )


def test_uncommitted_model_is_treated_as_missing(spark, tmp_path):
    weights_df = create_literal_df(spark, WORD_WEIGHTS, SCHEMAS["saved_model"])
    CommitLog(spark, str(tmp_path)).write(weights_df, "weights")
    with pytest.raises(ModelNotFoundError):
        load_model(spark, str(tmp_path))


def test_network_is_saved_with_its_vocabulary(spark, odd_dir, tmp_path):
    embeddings = SubwordEmbeddings(read_table(spark, odd_dir, "token_vocab"))
    model = NetworkModel(embeddings, read_table(spark, odd_dir, "head_layers"))
    model.save(str(tmp_path))
    texts_df = create_literal_df(spark, zip(TEXTS), "text STRING")
    assert to_sorted_tuples(
        load_model(spark, str(tmp_path)).score(texts_df)
    ) == to_sorted_tuples(model.score(texts_df))


def test_saved_model_matches_promoted_checkpoint(spark, odd_dir, tmp_path):
    checkpoints_df = read_table(spark, odd_dir, "epoch_checkpoints")
    history_df = promote_best_checkpoint(
        checkpoints_df, examples(spark, odd_dir), str(tmp_path)
    )
    promoted_df = checkpoints_df.join(
        history_df.where("promoted"), "epoch", "left_semi"
    ).drop("epoch")
    assert_same_rows(load_model(spark, str(tmp_path)).weights, promoted_df)


def test_materialize_writes_to_shared_folder(spark):
    materialized_df = materialize(spark.range(5))
    assert materialized_df.count() == 5
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert {
        folder.removeprefix("file:") in file for file in materialized_df.inputFiles()
    } == {True}


def test_cluster_requires_configured_shared_folder():
    def make_stub_session(master):
        context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
        return SimpleNamespace(conf={}, sparkContext=context)

    assert get_shared_folder(make_stub_session("local[2]"))
    with pytest.raises(ConfigurationError, match=SHARED_FOLDER_SETTING):
        get_shared_folder(make_stub_session("yarn"))


def test_checkpoint_chain_retains_only_latest_and_external_checkpoints(spark):
    def input_files_exist(df):
        return all(HadoopPath(spark, file).exists() for file in df.inputFiles())

    checkpoints = [materialize(spark.range(5))]
    outer_chain = CheckpointChain()
    for _ in range(2):
        with outer_chain.step():
            inner_chain = CheckpointChain()
            for _ in range(2):
                with inner_chain.step():
                    checkpoints.append(
                        materialize(checkpoints[-1].selectExpr("id + 1 AS id"))
                    )
    with pytest.raises(InterruptedError), outer_chain.step():
        raise InterruptedError
    assert list(map(input_files_exist, checkpoints)) == [
        True,
        False,
        False,
        False,
        True,
    ]
    assert sorted(row.id for row in checkpoints[-1].collect()) == [4, 5, 6, 7, 8]
