"""Tests for batch job outputs, reruns and recovery from interruptions."""

import pytest
from pyspark.sql import functions as F

from labelmend.model.predictions import predict_with_keys
from labelmend.model.settings import Settings
from labelmend.operators.prepare import build_candidate_set, build_training_set
from labelmend.plans import end_to_end
from labelmend.plans.audit import apply_repairs, audit_source
from labelmend.plans.predict import (
    PredictionTable,
    ResumablePrediction,
    predict_segment,
    predict_segments,
)
from labelmend.plans.prepare import read_candidates, read_training_set, write_sets
from labelmend.plans.reconcile import consolidate_predictions, reconcile
from labelmend.queries.reconciliation import AUDIT_WITH_STORED_MODEL_SQL, RECONCILE_SQL
from labelmend.sources import prediction_files
from labelmend.sources.delimited import read_csv, write_csv_file
from labelmend.sources.prediction_files import NameRule, describe_files, read_folder
from labelmend.sources.segment_folder import SegmentFolder, write_segment_files
from labelmend.sources.tables import load_table
from tests import samples
from tests.comparison import assert_matches_sql, assert_rows_equal, collect_rows

MODEL = samples.make_keyword_model()


@pytest.fixture
def source(spark):
    return samples.create_listings_df(spark)


@pytest.fixture
def candidates(source):
    return build_candidate_set(source)


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "out put")


@pytest.fixture
def prediction_folder(tmp_path):
    contents = {
        name: samples.encode_prediction_file(name) for name in samples.PREDICTION_FILES
    }
    return samples.write_files(tmp_path / "earlier run+1", contents)


def get_file_mtimes(folder, pattern="**/part-*"):
    return {
        path: path.stat().st_mtime_ns for path in folder.glob(pattern) if path.is_file()
    }


def test_prepared_sets_round_trip_and_are_overwritten_on_rerun(
    spark, source, candidates, output
):
    write_sets(source.union(source), output, trusted_only=False)
    write_sets(source, output)
    assert_rows_equal(read_training_set(spark, output), build_training_set(source))
    assert_rows_equal(read_candidates(spark, output), candidates)
    unsegmented_df = read_csv(spark, f"{output}/training_without_segment")
    assert unsegmented_df.columns == ["row_id", "text", "category"]
    assert unsegmented_df.count() + candidates.count() == source.count()


def test_reads_prepared_set_from_single_file(spark, source, candidates, output):
    training_df = build_training_set(source)
    assert_rows_equal(
        read_training_set(spark, write_csv_file(training_df, output, "a.csv.gz")),
        training_df,
    )
    assert_rows_equal(
        read_candidates(spark, write_csv_file(candidates, output, "b.csv")), candidates
    )


def test_missing_source_column_fails_before_writing(source, output, tmp_path):
    for job in (write_sets, end_to_end.repair_labels):
        with pytest.raises(ValueError, match="item"):
            job(source.drop("item"), output)
    assert not list(tmp_path.iterdir())


def test_does_not_overwrite_unrelated_directory(source, tmp_path):
    samples.write_files(tmp_path / "training", {"notes.txt": b"keep me"})
    with pytest.raises(FileExistsError, match="not the output of an earlier run"):
        write_sets(source, str(tmp_path))
    assert (tmp_path / "training/notes.txt").read_bytes() == b"keep me"


def test_job_does_not_overwrite_its_input(source, output):
    repaired_df = apply_repairs(source, MODEL, output)
    with pytest.raises(FileExistsError, match="is an input of this job"):
        apply_repairs(repaired_df, MODEL, output)
    assert repaired_df.count() == source.count()


def test_segment_partitions_are_distinct_on_case_insensitive_file_system(
    candidates, output, tmp_path
):
    assert_rows_equal(
        predict_segments(candidates, MODEL, output),
        predict_with_keys(candidates, MODEL),
    )
    partition_names = {path.parent.name.lower() for path in get_file_mtimes(tmp_path)}
    assert len(partition_names) == candidates.select("segment").distinct().count()
    assert {"cat_predicted_for=north", "cat_predicted_for=007"} <= partition_names


def test_rerun_overwrites_listed_segments_even_when_empty(
    spark, candidates, output, tmp_path
):
    predict_segments(candidates, MODEL, output)
    mtimes_before = get_file_mtimes(tmp_path)
    subset_df = candidates.filter(F.col("pk") == "A_7")
    predict_segments(subset_df, MODEL, output, ["north", "south", "nowhere"])
    unlisted_df = candidates.filter(
        ~F.col("segment").isin("north", "south").eqNullSafe(True)
    )
    assert_rows_equal(
        SegmentFolder(spark, output).read(),
        predict_with_keys(unlisted_df.union(subset_df), MODEL),
    )
    changed_partitions = {
        path.parent.name
        for path, _ in mtimes_before.items() ^ get_file_mtimes(tmp_path).items()
    }
    assert changed_partitions == {"cat_predicted_for=north", "cat_predicted_for=south"}


def test_predict_segment_logs_deduplication_counts(candidates, output, caplog):
    with caplog.at_level("INFO", "labelmend"):
        predict_segment(candidates, MODEL, output, "north")
    assert "3 candidates, 2 after removing repeats" in caplog.text


def test_resumed_run_recomputes_only_unfinished_segments(
    spark, candidates, output, tmp_path
):
    failing_job = ResumablePrediction(spark, output, steps=4)
    original_replace = failing_job.outputs.replace

    def fail_after_partial_write(predictions, segments):
        if not failing_job.finished():
            return original_replace(predictions, segments)
        original_replace(predictions.limit(1), segments)
        raise InterruptedError

    failing_job.outputs.replace = fail_after_partial_write
    with pytest.raises(InterruptedError):
        failing_job.run(candidates, MODEL)
    finished_segments = set(failing_job.finished())
    finished_files = set(failing_job.outputs.read(list(finished_segments)).inputFiles())

    resumed_job = ResumablePrediction(spark, output)
    with pytest.raises(ValueError, match="another model"):
        resumed_job.run(candidates, samples.MODELS["v1"])
    assert len(finished_segments) == 3 and finished_segments.isdisjoint(
        resumed_job.run(candidates, MODEL)
    )
    assert_rows_equal(
        resumed_job.read().drop("attempt"), predict_with_keys(candidates, MODEL)
    )
    assert finished_files <= set(resumed_job.read().inputFiles())

    mtimes_before = get_file_mtimes(tmp_path, "**/*")
    assert resumed_job.run(candidates, MODEL) == []
    assert get_file_mtimes(tmp_path, "**/*") == mtimes_before


def test_refresh_keeps_valid_predictions_and_drops_former_candidates(
    spark, candidates, output
):
    table = PredictionTable(spark, output)
    assert {row.outcome for row in table.refresh(candidates, MODEL).collect()} == {
        "added"
    }
    updated_text = F.when(F.col("pk") == "A_6", "green tea").otherwise(F.col("text"))
    updated_df = candidates.filter(F.col("pk").isin("A_5", "A_6")).withColumn(
        "text", updated_text
    )
    expected = [
        ("A_5", "Steel bolt_M8", "HARDWARE", "kept"),
        ("A_6", "green tea", "FOOD", "replaced"),
    ]
    assert_rows_equal(table.refresh(updated_df, samples.MODELS["v1"]), expected)
    assert_rows_equal(table.read(), [row[:3] for row in expected])


def test_filters_files_by_name_prefix_and_length(spark, prediction_folder):
    assert_rows_equal(
        describe_files(read_folder(spark, prediction_folder)),
        [
            ("cat_predicted_north.csv", "text,prediction,segment,pk", 7),
            ("cat_predicted_south.csv", "pk,scored_at,prediction,extra,segment", 4),
            ("cat_predicted_none.csv", "text,prediction,segment,pk", 0),
            ("cat_pred/part-0.csv", "prediction,pk", 1),
        ],
    )
    short_names_df = prediction_files.discover_files(
        spark, prediction_folder, NameRule("cat_pred_", 15)
    )
    assert collect_rows(short_names_df.select("file_name")) == [("cat_pred_15.csv",)]
    with pytest.raises(FileNotFoundError, match="dog_pred"):
        read_folder(spark, prediction_folder, NameRule("dog_pred"))


def test_reconciles_prediction_folder_and_quarantines_invalid_records(
    spark, source, prediction_folder, output, odd_tables
):
    predictions_df = consolidate_predictions(
        read_folder(spark, prediction_folder), output
    )
    audited_df = reconcile(source, predictions_df, output)
    assert_matches_sql(audited_df, RECONCILE_SQL, odd_tables)
    assert all(name.endswith(".csv.gz") for name in audited_df.inputFiles())
    malformed_df = load_table(spark, f"{output}/quarantine", "malformed_records")
    assert_rows_equal(malformed_df.select("record_no"), [(6,), (7,)])
    conflicts_df = load_table(spark, f"{output}/quarantine", "conflicting_keys")
    assert_rows_equal(conflicts_df, [("A_7", "FOOD", "HARDWARE")])


def test_quarantines_entire_unreadable_prediction_file(spark, tmp_path, output):
    # A synthetic file in the wrong encoding.
    files = {"cat_predicted_latin.csv": "pk,prediction\nA_1,DÉCOR\n".encode("latin-1")}
    records_df = read_folder(spark, samples.write_files(tmp_path / "in", files))
    assert consolidate_predictions(records_df, output).isEmpty()
    quarantined_df = load_table(spark, f"{output}/quarantine", "malformed_records")
    assert_rows_equal(quarantined_df.select("record_no", "reason"), [(0, "unreadable")])


def test_reconcile_fails_when_join_changes_row_count(
    source, candidates, output, monkeypatch
):
    previous_df = reconcile(source, predict_with_keys(candidates, MODEL), output)
    monkeypatch.setattr("labelmend.plans.reconcile.audit", lambda df, *_: df.union(df))
    with pytest.raises(RuntimeError, match="48 audited rows for 24"):
        reconcile(source, predict_with_keys(candidates, MODEL), output)
    assert previous_df.count() == 24


@pytest.mark.parametrize("segments", [["north", "south"], None])
def test_rerun_writes_header_only_flat_file_for_empty_segment(
    spark, candidates, output, tmp_path, segments
):
    for df in (candidates, candidates.filter("segment = 'north'")):
        predict_segments(df, MODEL, output, segments)
        SegmentFolder(spark, output).deliver(str(tmp_path / "flat"), segments)
    south_path = tmp_path / "flat/cat_predicted_south.csv"
    assert south_path.read_text() == "text,prediction,segment,pk\n"


@pytest.mark.parametrize("flat", [False, True])
def test_prediction_job_output_is_valid_reconcile_input(
    spark, source, candidates, output, odd_tables, flat
):
    folder = f"{output}/predictions"
    predictions_df = predict_segments(candidates, MODEL, folder)
    if flat:
        folder = f"{output}/flat"
        write_segment_files(predictions_df, folder)
    audited_df = reconcile(
        source, consolidate_predictions(read_folder(spark, folder), output), output
    )
    columns = ["row_id", "pk", "category", "segment", "prediction", "discrepancy"]
    assert_matches_sql(
        audited_df.select(columns), AUDIT_WITH_STORED_MODEL_SQL, odd_tables
    )


def test_audit_quarantines_invalid_join_keys_and_is_idempotent(spark, source, output):
    audited_df = audit_source(source, MODEL, output, ignore_case=True)
    missing_keys_df = load_table(spark, f"{output}/quarantine", "keyless_candidates")
    assert_rows_equal(missing_keys_df.select("segment"), [("007",), ("North",)])
    conflicts_df = load_table(spark, f"{output}/quarantine", "conflicting_keys")
    assert_rows_equal(conflicts_df, [("a_b_c", "FOOD", "HARDWARE")])
    assert_rows_equal(
        audited_df.filter("row_id = 16").select("prediction", "discrepancy"),
        [("HARDWARE", 0)],
    )
    assert_rows_equal(
        audit_source(audited_df, MODEL, f"{output} again", ignore_case=True), audited_df
    )


def test_uncertain_repairs_are_written_to_review_table(spark, source, output):
    repaired_df = apply_repairs(source, MODEL, output)
    outcomes = dict(collect_rows(repaired_df.select("row_id", "outcome")))
    expected = {1: "kept", 5: "replaced", 6: "filled", 7: "review", 16: "confirmed"}
    assert expected.items() <= outcomes.items()
    assert_rows_equal(
        load_table(spark, output, "review"), repaired_df.filter("outcome = 'review'")
    )


def test_resumed_repair_skips_completed_stages(source, output, monkeypatch):
    settings = Settings(epochs=1, hidden_units=8)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(end_to_end, "predict_segments", lambda *_: 1 / 0)
        end_to_end.repair_labels(source, output, settings=settings)
    result = end_to_end.repair_labels(source, output, settings=settings)
    assert result.stages_run == ["predict", "reconcile"]
    assert_rows_equal(result.audited.select(source.columns), source)
    assert end_to_end.repair_labels(source, output, settings=settings).stages_run == []
    with pytest.raises(ValueError, match="other roles or settings"):
        end_to_end.repair_labels(source, output)
    with pytest.raises(ValueError, match="another source"):
        end_to_end.repair_labels(source.replace("M8", "M9"), output, settings=settings)
