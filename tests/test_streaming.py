"""Tests that streaming jobs match batch results across micro-batches, crashes and restarts."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from labelmend.core.frames import create_small_df
from labelmend.model.settings import Settings
from labelmend.model.store import ModelStore
from labelmend.queries import streams
from labelmend.schemas import LINE_SCHEMA
from labelmend.sources.tables import load_table
from labelmend.streaming.audits import StreamingAudit, StreamingReconciliation
from labelmend.streaming.feeds import (
    read_file_stream,
    read_csv_line_stream,
    read_prediction_file_stream,
    read_revision_stream,
)
from labelmend.streaming.monitoring import DailyDiscrepancyJob
from labelmend.streaming.online_training import OnlineTrainingJob
from labelmend.streaming.predictions import CandidatePredictionJob, TextScoringJob
from labelmend.streaming.prepare import IncrementalPrepareJob
from tests import samples
from tests.comparison import (
    assert_matches_sql,
    assert_rows_equal,
    get_physical_plan,
    collect_rows,
)

MODEL = samples.make_keyword_model()


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "in box").mkdir()
    return tmp_path / "in box"


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "out")


@pytest.fixture
def deliver(spark, inbox):
    """Return a function that writes revisions to a new inbox file and returns the stream."""

    def write_revisions(revisions):
        table = pa.Table.from_pylist(revisions, samples.REVISION_SCHEMA)
        pq.write_table(table, inbox / ".arriving")
        (inbox / ".arriving").rename(inbox / f"{len(list(inbox.iterdir()))}.parquet")
        return read_revision_stream(spark, str(inbox), files_per_batch=1)

    return write_revisions


def crash_before_commit(job, stream_df):
    """Fail the job after it writes a micro-batch but before Spark commits it, forcing a replay."""
    original_process = job.process

    def process_then_crash(batch_df, batch_id):
        original_process(batch_df, batch_id)
        raise InterruptedError("a made-up crash")

    job.process = process_then_crash
    with pytest.raises(StreamingQueryException, match="a made-up crash"):
        job.catch_up(stream_df)


@pytest.mark.parametrize(
    ("job_class", "sql"),
    [
        (CandidatePredictionJob, streams.STREAM_PREDICT_CANDIDATES_SQL),
        (TextScoringJob, streams.STREAM_NEW_TEXTS_SQL),
        (StreamingAudit, streams.STREAM_AUDIT_UPSERT_SQL),
        (DailyDiscrepancyJob, streams.STREAM_DAILY_DISCREPANCIES_SQL),
    ],
    ids=["predictions", "texts", "audit", "daily"],
)
def test_revision_jobs_tolerate_reordering_redelivery_and_crashes(
    spark, deliver, output, odd_tables, job_class, sql
):
    job_class(spark, output, MODEL).catch_up(deliver(samples.REVISIONS[1::2]))
    crash_before_commit(
        job_class(spark, output, MODEL), deliver(samples.REVISIONS[::2])
    )
    result_df = job_class(spark, output, MODEL).catch_up(deliver(samples.REVISIONS))
    assert_matches_sql(result_df, sql, odd_tables)


def test_running_job_processes_new_files(spark, deliver, output, odd_tables):
    job = StreamingAudit(spark, output, MODEL)
    query = job.start(deliver(samples.REVISIONS[:5]), every="100 milliseconds")
    try:
        query.processAllAvailable()
        assert job.read().count() == 1
        deliver(samples.REVISIONS[5:])
        query.processAllAvailable()
    finally:
        query.stop()
    assert_matches_sql(job.read(), streams.STREAM_AUDIT_UPSERT_SQL, odd_tables)


def test_previously_scored_text_is_not_rescored(spark, deliver, output):
    TextScoringJob(spark, output, MODEL).catch_up(
        deliver([samples.revision(1, "1", category=None)])
    )
    new_revisions = [
        samples.revision(2, "2", flagged=1),
        samples.revision(3, "3", flagged=1, note="M9"),
    ]
    scored_df = TextScoringJob(spark, output, samples.MODELS["v1"]).catch_up(
        deliver(new_revisions)
    )
    expected = [("Steel bolt_M8", "HARDWARE", 2), ("Steel bolt_M9", "FOOD", 1)]
    assert_rows_equal(scored_df.select("text", "prediction", "revisions"), expected)


def test_late_early_and_undated_revisions_are_quarantined_with_reason(
    spark, deliver, output
):
    job = DailyDiscrepancyJob(spark, output, MODEL)
    job.catch_up(deliver(samples.REVISIONS))
    expected = [(4, "late"), (5, "undated"), (8, "early"), (10, "undated")]
    assert_rows_equal(job.set_aside.read().select("revision_id", "timing"), expected)


def test_out_of_order_revisions_are_not_dropped(spark, deliver, output):
    for day in (20, 10, 0):
        received_at = samples.NOON + 24 * day * samples.HOUR
        stream_df = deliver(
            [samples.revision(day, "1", category=None, received_at=received_at)] * 2
        )
        job = CandidatePredictionJob(spark, output, MODEL)
        query = job.start(stream_df)
        query.awaitTermination()
    (state_operator,) = query.lastProgress["stateOperators"]
    assert "rocksdbPutCount" in state_operator["customMetrics"]
    assert_rows_equal(job.read().select("revision_id"), [(0,), (10,), (20,)])


def test_stateful_batch_is_cached_and_uses_adaptive_execution(spark, deliver, output):
    job = TextScoringJob(spark, output, MODEL)
    plans = []
    job.process = lambda batch_df, _: plans.append(
        get_physical_plan(batch_df.groupBy("text").count())
    )
    job.catch_up(deliver(samples.REVISIONS))
    assert "InMemoryTableScan" in plans[0] and "AdaptiveSparkPlan" in plans[0]
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_prepares_datasets_incrementally_from_directory(
    spark, inbox, output, odd_tables
):
    files = list(samples.EXPORT_FILES.items())
    stream_df = read_file_stream(
        spark, samples.write_files(inbox, dict(files[::2])), files_per_batch=4
    )
    crash_before_commit(IncrementalPrepareJob(spark, output), stream_df)
    samples.write_files(inbox, dict(files[1::2]))
    job = IncrementalPrepareJob(spark, output)
    assert_rows_equal(
        job.catch_up(stream_df), streams.stream_prepare_sets(spark, odd_tables)
    )
    assert job.quarantine.read().filter("record_no > 0").count() == 22


def test_reports_files_skipped_by_file_stream(spark, inbox, output):
    input_dir = samples.write_files(inbox, {"_late.csv": b"shop", "zero.csv": b""})
    IncrementalPrepareJob(spark, output, inbox=input_dir).start(
        read_file_stream(spark, input_dir)
    ).awaitTermination()
    skipped_df = load_table(spark, output, "overlooked").select("file_name", "reason")
    assert_rows_equal(skipped_df, [("_late.csv", "hidden_name"), ("zero.csv", "empty")])


def test_later_conflicting_file_retracts_earlier_prediction(
    spark, inbox, output, odd_tables
):
    def create_job():
        return StreamingReconciliation(spark, output, samples.create_listings_df(spark))

    def deliver_files(file_names):
        samples.write_files(
            inbox, {name: samples.encode_prediction_file(name) for name in file_names}
        )
        return read_prediction_file_stream(spark, str(inbox))

    first_file, *remaining_files = samples.PREDICTION_FILES
    initial_df = create_job().catch_up(deliver_files([first_file]))
    assert collect_rows(
        initial_df.filter("pk = 'A_7'").select("answers", "prediction")
    ) == [(1, "FOOD")]
    crash_before_commit(create_job(), deliver_files(remaining_files))
    final_df = create_job().catch_up(deliver_files([]))
    assert collect_rows(
        final_df.filter("pk = 'A_7'").select("answers", "prediction")
    ) == [(2, None)]
    assert_matches_sql(final_df, streams.STREAM_RECONCILE_SQL, odd_tables)


def test_csv_lines_use_header_from_earlier_batch_or_are_quarantined(
    spark, inbox, output
):
    batches = [
        [
            ("cat_predicted_a.csv", 0, "pk,prediction"),
            ("cat_predicted_a.csv", 1, "A_5,FOOD"),
        ],
        [
            ("cat_predicted_a.csv", 2, "A_6,TOYS"),
            ("cat_predicted_b.csv", 1, "A_7,TOYS"),
        ],
    ]
    source_df = samples.create_listings_df(spark)
    job = StreamingReconciliation(spark, output, source_df)
    for lines in batches:
        create_small_df(spark, lines, LINE_SCHEMA).write.parquet(
            str(inbox), mode="append"
        )
        audit_df = job.catch_up(read_csv_line_stream(spark, str(inbox)))
    assert_rows_equal(
        audit_df.select("pk", "prediction").distinct(),
        [("A_5", "FOOD"), ("A_6", "TOYS")],
    )
    quarantined_df = job.quarantine.read().select("file_name", "reason")
    assert_rows_equal(quarantined_df, [("cat_predicted_b.csv", "missing_header")])
    with pytest.raises(ValueError, match="another source"):
        StreamingReconciliation(spark, output, source_df.limit(3)).start(
            read_csv_line_stream(spark, str(inbox))
        )


def test_online_training_updates_served_model_from_new_labels(spark, deliver, output):
    store = ModelStore(spark, f"{output}/models")
    store.publish(MODEL, "start")

    def create_job():
        return OnlineTrainingJob(
            spark, output, store, Settings(4, epochs=1, learning_rate=0.05)
        )

    relabelled = [
        samples.revision(revision_id, "1", category="FOOD")
        for revision_id in range(100, 300)
    ]
    crash_before_commit(
        create_job(), deliver([samples.revision(1, "1", category=None), *relabelled])
    )
    result_df = create_job().catch_up(
        deliver([samples.revision(2, "2", category=None), *relabelled])
    )
    expected = [(1, "HARDWARE", "start"), (2, "FOOD", "online-000000")]
    assert_rows_equal(
        result_df.select("revision_id", "prediction", "model_version"), expected
    )
    (entry,) = create_job().history.read().collect()
    assert (entry.fit_rows, entry.accuracy_before, entry.accuracy_after) == (180, 0, 1)
    assert store.names() == ["latest", "online-000000", "start"]


def test_model_that_regresses_on_holdout_is_not_promoted(spark, deliver, output):
    store = ModelStore(spark, f"{output}/models")
    store.publish(MODEL, "start")
    conflicting_revisions = [
        samples.revision(1, "1", category="FOOD"),
        samples.revision(2, "2"),
    ]
    OnlineTrainingJob(spark, output, store).catch_up(deliver(conflicting_revisions))
    assert store.has("online-000000") and store.describe()["version"] == "start"
