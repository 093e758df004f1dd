"""Tests for distributed training on a small synthetic dataset where one keyword sets the label."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark import TaskContext
from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import functions as F

from labelmend.model import summation
from labelmend.model import examples as sharding
from labelmend.model.estimator import TextClassifier
from labelmend.model.examples import prepare_examples
from labelmend.model.metrics import measure
from labelmend.model.settings import Settings
from labelmend.model.store import ModelStore
from labelmend.model.training import (
    EpochResult,
    ResumableTraining,
    train_one_epoch,
    run_epochs,
    train,
    initialize_model,
)
from labelmend.operators import labels
from labelmend.plans import train as jobs
from tests import brute_force, samples

SMALL_SETTINGS = Settings(epochs=2, hidden_units=16, dropout=0.2, learning_rate=0.01)


@pytest.fixture(scope="module")
def training(spark):
    keyword = F.get(F.lit(["steel", "tea", "wool"]), (F.col("id") % 3).cast("int"))
    category = F.get(
        F.lit(["HARDWARE", "Food", "clothes"]), (F.col("id") % 3).cast("int")
    )
    text = F.when(F.col("id") % 100 > 0, F.concat_ws(" ", keyword, F.col("id") % 7))
    df = spark.range(3000)
    return df.select(
        F.col("id").alias("row_id"), text.alias("text"), category.alias("category")
    )


@pytest.fixture(scope="module")
def examples(training):
    with prepare_examples(training) as prepared:
        yield prepared


@pytest.fixture(scope="module")
def model(examples):
    return train(examples, SMALL_SETTINGS)


@pytest.fixture
def store(spark, tmp_path):
    return ModelStore(spark, str(tmp_path))


def has_same_weights(model_a, model_b):
    return np.array_equal(model_a.weights.flatten(), model_b.weights.flatten())


def test_shard_sizes_are_balanced_and_bounded(examples):
    sizes = dict(
        examples.of("fit").groupBy(F.spark_partition_id()).count().collect()
    ).values()
    assert len(sizes) == 3 and sum(sizes) == 2160 and max(sizes) < 1.2 * min(sizes)
    assert 10**12 / SMALL_SETTINGS.shards(10**12) <= SMALL_SETTINGS.large_shard_rows


def test_metrics_match_dense_reference(training, examples, model):
    rows = training.filter("row_id >= 2400").collect()
    features = brute_force.inputs(model, [row.text for row in rows])
    probs = brute_force.predict_probabilities(model.weights, features)
    label_ids = [model.classes.index(row.category.lower()) for row in rows]
    label_probs = probs[np.arange(len(rows)), label_ids]
    expected = (
        600,
        -np.log(label_probs).mean(),
        np.mean(probs.argmax(axis=1) == label_ids),
        label_probs.mean(),
    )
    assert measure(examples, [model], "test")[0]["test"] == pytest.approx(expected)
    assert expected[2] > 0.98


def test_model_is_independent_of_partitioning_and_test_rows(training, model):
    when_test_row = F.when(F.col("row_id") >= 2400, "changed")
    modified_columns = {
        name: when_test_row.otherwise(F.col(name)) for name in ("text", "category")
    }
    with prepare_examples(
        training.withColumns(modified_columns).repartition(7)
    ) as reordered_examples:
        retrained = train(reordered_examples, SMALL_SETTINGS)
    assert (retrained.words, retrained.classes) == (model.words, model.classes)
    assert has_same_weights(retrained, model)


def test_cache_eviction_between_epochs_does_not_change_weights(training, model):
    with prepare_examples(training.repartition(5)) as prepared:
        epochs = run_epochs(
            prepared,
            SMALL_SETTINGS,
            EpochResult(0, initialize_model(prepared, SMALL_SETTINGS)),
        )
        next(epochs)
        prepared.rows.unpersist(blocking=True)
        assert has_same_weights(next(epochs).model, model)


def test_validation_rows_do_not_change_weights(training, model):
    relabelled = F.when(F.col("row_id").between(2160, 2399), "food").otherwise(
        F.col("category")
    )
    with prepare_examples(
        training.withColumn("category", relabelled)
    ) as relabelled_examples:
        assert has_same_weights(train(relabelled_examples, SMALL_SETTINGS), model)


@pytest.mark.parametrize("tasks", [4, 11])
def test_fit_rows_are_summed_exactly_once_despite_task_retries(
    training, configure, monkeypatch, tasks
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 70)
    monkeypatch.setattr(sharding, "MOST_TASKS", tasks)
    monkeypatch.setattr(summation, "FAN_IN", 3)

    def count_rows(shard, bags, label_ids):
        yield np.array([len(bags), 1.0])
        if shard % 4 == 0 and TaskContext.get().attemptNumber() == 0:
            raise OSError("a made-up loss of this task")
        yield np.bincount(label_ids, minlength=4)

    with prepare_examples(
        training, settings=Settings(large_shard_rows=200)
    ) as sharded_examples:
        totals, label_counts = summation.sum_over_shards(
            sharded_examples, count_rows, 2, np.float64
        )
    assert totals.tolist() == [2160, 11]
    assert label_counts.tolist() == [0, 720, 720, 720]


def test_resumed_training_produces_same_weights(examples, model, store):
    ResumableTraining(examples, SMALL_SETTINGS, store).run(until=1)
    resumed = ResumableTraining(examples, SMALL_SETTINGS, store)
    assert has_same_weights(resumed.run(), model)
    assert resumed.epochs_run == 1
    assert ResumableTraining(examples, SMALL_SETTINGS, store).last.number == 2


def test_checkpoint_is_ignored_when_settings_or_data_change(training, examples, store):
    ResumableTraining(examples, SMALL_SETTINGS, store).run(until=1)
    assert (
        ResumableTraining(examples, replace(SMALL_SETTINGS, seed=1), store).last.number
        == 0
    )
    relabelled = F.when(F.col("row_id") == 3, "food").otherwise(F.col("category"))
    with prepare_examples(
        training.withColumn("category", relabelled)
    ) as relabelled_examples:
        assert (
            ResumableTraining(relabelled_examples, SMALL_SETTINGS, store).last.number
            == 0
        )


def test_grid_search_models_train_in_separate_tasks(examples, monkeypatch):
    def record_partition_id(weights, *_, **__):
        partition_mask = np.zeros_like(weights.hidden_bias)
        partition_mask[TaskContext.get().partitionId()] = 1
        return weights._replace(hidden_bias=partition_mask)

    monkeypatch.setattr("labelmend.model.training.adam_pass", record_partition_id)
    models = train_one_epoch(
        examples,
        [initialize_model(examples, SMALL_SETTINGS)] * 4,
        [SMALL_SETTINGS] * 4,
        epoch=1,
    )
    partition_ids = [np.flatnonzero(model.weights.hidden_bias) for model in models]
    assert [len(ids) for ids in partition_ids] == [examples.shards] * 4
    assert len(set(np.concatenate(partition_ids))) == 4 * examples.shards


def test_failed_training_leaves_served_model_unchanged(training, store, monkeypatch):
    store.publish(samples.make_keyword_model(), "old")
    monkeypatch.setattr(jobs, "measure", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        jobs.train_and_store(training, store, SMALL_SETTINGS)
    assert store.names() == ["latest", "old"] and store.describe()["version"] == "old"


def test_promotes_only_strictly_better_model(training, store):
    store.publish(samples.make_keyword_model(), "old")
    improved = jobs.retrain_and_promote(training, store, SMALL_SETTINGS)
    tied = jobs.retrain_and_promote(training, store, SMALL_SETTINGS)
    assert improved.promoted and improved.new_accuracy > improved.old_accuracy
    assert not tied.promoted and tied.new_accuracy == tied.old_accuracy
    assert store.describe()["version"] == improved.version
    assert store.describe(tied.version)["notes"]["promoted"] is False


def test_rejects_too_many_classes_unless_rare_labels_are_excluded(spark, monkeypatch):
    monkeypatch.setattr(labels, "MAX_CLASSES", 5)
    labels_df = spark.range(30).select(
        F.greatest("id", F.lit(20)).cast("string").alias("label")
    )
    with pytest.raises(ValueError, match="least_label_rows"):
        labels.fit_classes(labels_df)
    assert labels.fit_classes(labels_df, least_rows=2) == ["20", "Unknown"]


def test_estimator_works_in_saved_ml_pipeline(training, tmp_path):
    renamed_df = training.toDF("id", "words", "kind").dropna()
    stage = TextClassifier(
        idCol="id", inputCol="words", labelCol="kind", predictionCol="guess"
    )
    Pipeline(stages=[stage]).fit(renamed_df, {stage.maxIter: 1}).save(
        str(tmp_path / "fitted")
    )
    predictions_df = PipelineModel.load(str(tmp_path / "fitted")).transform(renamed_df)
    assert predictions_df.filter(~F.lower("kind").eqNullSafe(F.col("guess"))).isEmpty()


@pytest.mark.parametrize(("rows", "batch_size"), [(500, 32), (3000, 10)])
def test_adam_uses_recorded_learning_rate_at_any_data_size(
    training, store, monkeypatch, rows, batch_size
):
    def record_learning_rate(weights, *_, learning_rate, **__):
        return weights._replace(
            hidden_bias=np.full_like(weights.hidden_bias, learning_rate)
        )

    monkeypatch.setattr("labelmend.model.training.adam_pass", record_learning_rate)
    settings = Settings(batch_size, epochs=1, hidden_units=4, small_shard_rows=500)
    jobs.train_and_store(training.filter(F.col("row_id") < rows), store, settings)
    assert Settings(**store.describe()["notes"]["settings"]) == settings
    assert store.load().weights.hidden_bias == pytest.approx(settings.learning_rate)


def test_estimator_can_exclude_rare_labels(training):
    with_rare_label = F.when(F.col("row_id") < 4, "rare").otherwise(F.col("category"))
    fitted = TextClassifier(maxIter=1, leastLabelRows=5).fit(
        training.withColumn("category", with_rare_label)
    )
    assert fitted.classifier.classes == ["Unknown", "clothes", "food", "hardware"]
