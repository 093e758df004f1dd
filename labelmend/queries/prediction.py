"""Queries that predict the candidates' categories with the stored model."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelmend.core.scratch import new_scratch_path
from labelmend.model.predictions import (
    predict_with_keys,
    predict_segment_texts,
    write_back_labels,
)
from labelmend.model.scoring import predict
from labelmend.model.store import ModelStore
from labelmend.operators import reconcile
from labelmend.operators.prepare import parse_segments
from labelmend.plans import predict as jobs
from labelmend.queries import inputs
from labelmend.queries.sql_terms import PREDICTED_CANDIDATES_CTES, BASE_CTES, scores
from labelmend.schemas import PREDICTION_COLUMNS
from labelmend.sources.segment_folder import SegmentFolder

SEGMENT = "north"
SEGMENT_LIST = "south,east,007,NA,north/east,nowhere,south"
RERUN_SEGMENTS = ("south", "lakes")
FIRST_SEGMENTS = ("north", "south")


def distinct_predictions(spark: SparkSession, tables: str) -> DataFrame:
    """Return the deduplicated predictions for all candidates, with their keys."""
    return predict_with_keys(
        inputs.candidates(spark, tables), inputs.model(spark, tables)
    )


DISTINCT_PREDICTIONS_SQL = f"""{PREDICTED_CANDIDATES_CTES}
SELECT DISTINCT text, prediction, segment, pk FROM predicted"""


def predict_segment(spark: SparkSession, tables: str) -> DataFrame:
    """Score the candidates in ``north`` and write that segment's output."""
    candidates = inputs.candidates(spark, tables)
    model = inputs.model(spark, tables)
    return jobs.predict_segment(
        candidates, model, new_scratch_path(spark, "predictions"), SEGMENT
    )


PREDICT_SEGMENT_SQL = f"{DISTINCT_PREDICTIONS_SQL} WHERE segment = 'north'"


def predict_segments(spark: SparkSession, tables: str) -> DataFrame:
    """Score comma-separated segments in one job, write one output each, and read them back."""
    candidates = inputs.candidates(spark, tables)
    model = inputs.model(spark, tables)
    output_dir = new_scratch_path(spark, "predictions")
    return jobs.predict_segments(
        candidates, model, output_dir, parse_segments(SEGMENT_LIST)
    )


PREDICT_SEGMENTS_SQL = f"""{DISTINCT_PREDICTIONS_SQL}
WHERE segment IN ('south', 'east', '007', 'NA', 'north/east', 'nowhere')"""


def rerun_segment(spark: SparkSession, tables: str) -> DataFrame:
    """Partition previous predictions by segment, rescore two segments, and return all rows."""
    output_dir = new_scratch_path(spark, "predictions")
    outputs = SegmentFolder(spark, output_dir)
    outputs.replace(inputs.load_stored_predictions(spark, tables))
    candidates = inputs.candidates(spark, tables)
    model = inputs.model(spark, tables)
    jobs.predict_segments(candidates, model, output_dir, RERUN_SEGMENTS)
    return outputs.read()


RERUN_SEGMENT_SQL = f"""{DISTINCT_PREDICTIONS_SQL} WHERE segment IN ('south', 'lakes')
UNION ALL
SELECT text, prediction, segment, pk FROM filed
WHERE segment IS NULL OR segment NOT IN ('south', 'lakes')"""


def resume_prediction_run(spark: SparkSession, tables: str) -> DataFrame:
    """Score all segments in a run that stops after ``north`` and ``south`` and then resumes."""
    candidates = inputs.candidates(spark, tables)
    model = inputs.model(spark, tables)
    output_dir = new_scratch_path(spark, "predictions")
    # The second attempt detects the remaining segments, and the third has nothing left to write.
    for stop_after in (FIRST_SEGMENTS, None, None):
        jobs.ResumablePrediction(spark, output_dir).run(candidates, model, stop_after)
    return jobs.ResumablePrediction(spark, output_dir).read()


RESUME_PREDICTION_RUN_SQL = f"""
SELECT *, CASE WHEN segment IN ('north', 'south') THEN 1 ELSE 2 END AS attempt
FROM ({DISTINCT_PREDICTIONS_SQL})"""


def refresh_stale_predictions(spark: SparkSession, tables: str) -> DataFrame:
    """Reuse predictions that are still valid, and score new, changed or conflicting rows."""
    prediction_table = jobs.PredictionTable(
        spark, new_scratch_path(spark, "prediction-table")
    )
    prediction_table.load(inputs.load_stored_predictions(spark, tables))
    return prediction_table.refresh(
        inputs.candidates(spark, tables), inputs.model(spark, tables)
    )


REFRESH_STALE_PREDICTIONS_SQL = f"""{PREDICTED_CANDIDATES_CTES}
SELECT DISTINCT pk, text, coalesce(earlier, prediction) AS prediction,
    CASE WHEN earlier IS NOT NULL THEN 'kept' WHEN pk IN (SELECT pk FROM filed) THEN 'replaced'
        ELSE 'added' END AS outcome
FROM predicted LEFT JOIN (
    SELECT pk, text, min(prediction) AS earlier FROM filed GROUP BY pk, text
    HAVING count(DISTINCT prediction) = 1) USING (pk, text)
WHERE pk IS NOT NULL"""


def label_writeback(spark: SparkSession, tables: str) -> DataFrame:
    """Return the candidates with each category overwritten by the predicted class."""
    return write_back_labels(
        inputs.candidates(spark, tables), inputs.model(spark, tables)
    )


LABEL_WRITEBACK_SQL = f"""{PREDICTED_CANDIDATES_CTES}
SELECT text, predicted AS category, segment, pk FROM predicted"""


def assemble_predictions(spark: SparkSession, tables: str) -> DataFrame:
    """Return the predicted category of each segment's distinct candidate texts, without keys."""
    texts_df = inputs.candidates(spark, tables).select("text", "segment").distinct()
    labeled_df = write_back_labels(texts_df, inputs.model(spark, tables))
    return labeled_df.select("text", "category", "segment")


ASSEMBLE_PREDICTIONS_SQL = f"""{PREDICTED_CANDIDATES_CTES}
SELECT DISTINCT text, predicted AS category, segment FROM predicted"""


def segment_stamp(spark: SparkSession, tables: str) -> DataFrame:
    """Score the distinct texts in ``north`` and add that segment as a constant column."""
    candidates = inputs.candidates(spark, tables)
    model = inputs.model(spark, tables)
    return predict_segment_texts(candidates, model, SEGMENT)


_STAMPED = f"""{BASE_CTES},
north AS (SELECT DISTINCT coalesce(text, 'nan') AS text FROM candidates WHERE segment = 'north'),
{scores("scored", "north")},
stamped AS (SELECT text, upper(predicted) AS prediction, 'north' AS segment FROM scored_rows)"""

SEGMENT_STAMP_SQL = f"{_STAMPED} SELECT * FROM stamped"


def reattach_keys(spark: SparkSession, tables: str) -> DataFrame:
    """Left join the ``north`` predictions to the candidates of all segments on text."""
    return reconcile.join_keys_by_text(
        segment_stamp(spark, tables), inputs.candidates(spark, tables)
    )


REATTACH_KEYS_SQL = f"""{_STAMPED}
SELECT DISTINCT stamped.*, pk, candidates.segment AS own_segment,
    if(row_id IS NULL, 'left_only', 'both') AS matched
FROM stamped LEFT JOIN candidates USING (text)"""


def prediction_projection(spark: SparkSession, tables: str) -> DataFrame:
    """Project the joined ``north`` predictions to the prediction file schema and deduplicate."""
    return reattach_keys(spark, tables).select(*PREDICTION_COLUMNS).distinct()


PREDICTION_PROJECTION_SQL = f"""
SELECT DISTINCT text, prediction, segment, pk FROM ({REATTACH_KEYS_SQL})"""


def artifact_load(spark: SparkSession, tables: str) -> DataFrame:
    """Import the latest model into a store, load it by serving alias and count its predictions."""
    store = inputs.create_serving_store(spark, tables)
    return _count_predictions(inputs.candidates(spark, tables), store, store.fixed_name)


ARTIFACT_LOAD_SQL = f"""{PREDICTED_CANDIDATES_CTES}
SELECT 'latest' AS saved_name, prediction, count(*) AS candidates FROM predicted GROUP BY ALL"""


def publish_model(spark: SparkSession, tables: str) -> DataFrame:
    """Publish two models, partially write a third, and count predictions per available name."""
    old_model = inputs.model(spark, tables, "v1")
    new_model = inputs.model(spark, tables, "v2")
    store = ModelStore(spark, new_scratch_path(spark, "models"), fixed_name="current")
    store.publish(old_model, "first")
    store.publish(new_model, "second")
    store.begin("third").write_dictionaries(old_model)
    candidates = inputs.candidates(spark, tables)
    count_dfs = (_count_predictions(candidates, store, name) for name in store.names())
    return reduce(DataFrame.union, count_dfs)


PUBLISH_MODEL_SQL = f"""{BASE_CTES},
{scores("v1", "candidates", "v1")}, {scores("v2", "candidates", "v2")}
SELECT saved_name, upper(predicted) AS prediction, count(*) AS candidates
FROM (SELECT 'first' AS saved_name, predicted FROM v1_rows
    UNION ALL SELECT unnest(['second', 'current']), predicted FROM v2_rows)
GROUP BY ALL"""


def _count_predictions(
    candidates: DataFrame, store: ModelStore, name: str
) -> DataFrame:
    predictions_df = predict(candidates, store.load(name)).withColumn(
        "saved_name", F.lit(name)
    )
    return predictions_df.groupBy("saved_name", "prediction").agg(
        F.count("*").alias("candidates")
    )
