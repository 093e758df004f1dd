"""End-to-end CLI tests that read and write files on disk."""

import csv
import gzip

import pytest

from labelmend.cli import main
from labelmend.model.store import ModelStore
from labelmend.plans.prepare import read_training_set
from labelmend.queries import streams
from labelmend.queries.revisions import MERGE_REVISIONS_SQL
from labelmend.sources.delimited import read_csv
from labelmend.sources.tables import load_table
from tests import samples
from tests.comparison import assert_matches_sql, assert_rows_equal

COLUMN_ROLE_ARGS = "--key-fields sku --text-fields name --label kind --flag wrong --segment region".split()
FAST_TRAINING_ARGS = "--hidden-units 16 --learning-rate 0.05".split()


@pytest.fixture
def run(spark):
    return lambda *args: main(list(map(str, args)), spark)


@pytest.fixture
def articles(tmp_path):
    """Write a gzipped CSV with custom column names, no order column, one missing and one wrong label."""
    labeled_texts = [("steel; bolt", "TOOL"), ('green "tea"\nloose', "FOOD")]
    rows = [[f"{i:04d}", *labeled_texts[i % 2], 0, "007"] for i in range(200)]
    rows += [["0200", "Steel nut", "", 0, "007"], ["0201", "tea", "TOOL", 1, "NA"]]
    path = tmp_path / "articles.csv.gz"
    with gzip.open(path, "wt", newline="") as file:
        writer = csv.writer(file, delimiter=";")
        writer.writerows([["sku", "name", "kind", "wrong", "region"], *rows])
    return path


@pytest.fixture
def prepared(run, articles, tmp_path):
    run("prepare", articles, tmp_path / "sets", *COLUMN_ROLE_ARGS)
    return tmp_path / "sets"


@pytest.fixture
def models(run, odd_tables, tmp_path):
    run(
        "import-model", f"{odd_tables}/stored_models.parquet", "v2", tmp_path / "models"
    )
    return tmp_path / "models"


def test_pipeline_stages_run_individually(run, articles, prepared, tmp_path):
    models_dir, predictions_dir, output_dir = (
        tmp_path / name for name in ("models", "predictions", "out")
    )
    run(
        "train",
        prepared,
        models_dir,
        *FAST_TRAINING_ARGS,
        "--targets",
        "007",
        "--shuffle",
    )
    run("predict", prepared, models_dir, predictions_dir, "--segments", "007")
    run("predict", prepared, models_dir, predictions_dir, "--segments", "NA,nowhere")
    run(
        "reconcile",
        articles,
        predictions_dir,
        output_dir,
        *COLUMN_ROLE_ARGS,
        "--single-file",
        "final.csv.gz",
    )
    with gzip.open(output_dir / "final.csv.gz", "rt", newline="") as file:
        rows = {row["sku"]: row for row in csv.DictReader(file, delimiter=";")}
    results = {
        sku: (row["prediction"], row["discrepancy"]) for sku, row in rows.items()
    }
    assert (results.pop("0200"), results.pop("0201")) == (("TOOL", "0"), ("FOOD", "1"))
    assert len(results) == 200 and set(results.values()) == {("", "0")}


def test_evaluate_reproduces_test_metrics_from_training(spark, run, prepared, tmp_path):
    models_dir = tmp_path / "models"
    reports_dir = tmp_path / "reports"
    run("train", prepared, models_dir, "--epochs", 1, "--shuffle")
    run("evaluate", prepared, models_dir, reports_dir, "--shuffle")
    stored_metrics = ModelStore(spark, str(models_dir)).describe()["notes"]["test"]
    metrics_df = load_table(spark, reports_dir, "metrics").select(
        "test_rows", "loss", "accuracy"
    )
    assert_rows_equal(
        metrics_df,
        [(stored_metrics["rows"], stored_metrics["loss"], stored_metrics["accuracy"])],
    )
    assert load_table(spark, reports_dir, "spot_check").count() == 20
    assert load_table(spark, reports_dir, "class_report").count() == 3


def test_calibrate_and_cross_validate_do_not_change_served_model(
    spark, run, prepared, tmp_path
):
    models_dir = tmp_path / "models"
    reports_dir = tmp_path / "reports"
    run("train", prepared, models_dir, "--epochs", 1, "--version", "first")
    run("calibrate", prepared, models_dir, "calibrated")
    run("cross-validate", prepared, reports_dir, "--folds", 2, *FAST_TRAINING_ARGS)
    store = ModelStore(spark, str(models_dir))
    notes = store.describe("calibrated")["notes"]
    assert (
        notes["loss_after"] < notes["loss_before"]
        and store.describe()["version"] == "first"
    )
    assert store.names() == ["calibrated", "first", "latest"]
    assert (
        sum(row.test_rows for row in load_table(spark, reports_dir, "folds").collect())
        == 200
    )


def test_repair_runs_full_pipeline(spark, run, articles, tmp_path):
    run("repair", articles, tmp_path / "out", *COLUMN_ROLE_ARGS, *FAST_TRAINING_ARGS)
    audited_df = read_csv(spark, str(tmp_path / "out/audited")).dropna(
        subset="prediction"
    )
    assert dict(audited_df.select("sku", "prediction").collect()) == {
        "0200": "TOOL",
        "0201": "FOOD",
    }


def test_fill_stores_model_under_column_name(spark, run, articles, models, tmp_path):
    run(
        "fill",
        articles,
        models,
        tmp_path / "out",
        *COLUMN_ROLE_ARGS,
        *FAST_TRAINING_ARGS,
        "--flag",
        "",
    )
    filled_df = load_table(spark, tmp_path / "out", "filled").filter(
        "role = 'candidate'"
    )
    assert filled_df.select("sku", "prediction").collect() == [("0200", "tool")]
    assert ModelStore(spark, str(models), "kind").has("latest")
    assert ModelStore(spark, str(models)).names() == ["latest", "v2"]


def test_model_versioning_commands(spark, run, prepared, models, capsys):
    store = ModelStore(spark, str(models))
    run(
        "experiment", prepared, "--batch-sizes", 16, "--epochs", 1, 2, "--dropouts", 0.4
    )
    assert capsys.readouterr().out.count("(chosen)") == 1
    run("fine-tune", prepared, models, "tuned", "--steps", 1)
    assert (
        store.names() == ["latest", "tuned", "v2"]
        and store.describe()["version"] == "v2"
    )
    for command in ("retrain", "train-until-best"):
        run(command, prepared, models, *FAST_TRAINING_ARGS, "--epochs", 2)
        assert store.load().classes == ["Unknown", "food", "tool"]
        run("promote", models, "v2")
        assert store.describe()["version"] == "v2"


def test_invalid_arguments_fail_before_training(
    run, articles, prepared, models, caplog
):
    with pytest.raises(SystemExit, match="lacks the columns"):
        run("prepare", articles, prepared)
    with pytest.raises(SystemExit, match="'v2' is already taken"):
        run("train", prepared, models, "--version", "v2")
    assert "loss" not in caplog.text


def test_batch_commands_on_listing_tables(spark, run, odd_tables, models, tmp_path):
    listings_path = f"{odd_tables}/listings.parquet"
    exports_dir = samples.write_files(tmp_path / "files", samples.EXPORT_FILES)
    run("audit", listings_path, models, tmp_path / "audit")
    assert read_csv(spark, str(tmp_path / "audit/audited")).count() == len(
        samples.LISTINGS
    )
    flat_file_args = ["--all-segments", "--resume", "--flat-files", tmp_path / "flat"]
    run(
        "predict", tmp_path / "audit", models, tmp_path / "predictions", *flat_file_args
    )
    assert (tmp_path / "flat/cat_predicted_north.csv").is_file()
    run("apply-repairs", listings_path, models, tmp_path / "repairs", "--threshold", 0)
    assert load_table(spark, tmp_path / "repairs", "review").isEmpty()
    run("audit-files", exports_dir, models, tmp_path / "raw")
    assert read_csv(spark, str(tmp_path / "raw/audited")).count() == 12
    run("ingest", exports_dir, tmp_path / "loaded")
    assert spark.read.parquet(str(tmp_path / "loaded/records")).count() == 12
    run(
        "merge",
        listings_path,
        f"{odd_tables}/listing_revisions.parquet",
        tmp_path / "merged",
    )
    merged_df = load_table(spark, tmp_path / "merged", "current")
    assert_matches_sql(merged_df, MERGE_REVISIONS_SQL, odd_tables)
    run("query", "key_audit", odd_tables, "--output", tmp_path)
    assert load_table(spark, tmp_path, "key_audit").count() == 4


@pytest.mark.parametrize(
    ("command", "sql"),
    [
        ("stream-predict", streams.STREAM_PREDICT_CANDIDATES_SQL),
        ("stream-texts", streams.STREAM_NEW_TEXTS_SQL),
        ("stream-audit", streams.STREAM_AUDIT_UPSERT_SQL),
        ("stream-monitor", streams.STREAM_DAILY_DISCREPANCIES_SQL),
    ],
    ids=["predict", "texts", "audit", "monitor"],
)
def test_revision_streams_match_reference_sql(
    spark, run, odd_tables, models, tmp_path, command, sql
):
    revisions_path = f"{odd_tables}/listing_revisions.parquet"
    run(command, revisions_path, models, tmp_path / "out", "--export", tmp_path)
    assert_matches_sql(load_table(spark, tmp_path, "result"), sql, odd_tables)


def test_prepare_reconcile_and_train_streams(spark, run, odd_tables, models, tmp_path):
    def run_and_count_rows(command, *inputs):
        run(command, *inputs, tmp_path / command, "--export", tmp_path)
        return load_table(spark, tmp_path, "result").count()

    exports_dir = samples.write_files(tmp_path / "files", samples.EXPORT_FILES)
    file_name = "cat_predicted_north.csv"
    landing_dir = samples.write_files(
        tmp_path / "landed", {file_name: samples.encode_prediction_file(file_name)}
    )
    assert run_and_count_rows("stream-prepare", exports_dir) == 12
    assert (
        run_and_count_rows(
            "stream-reconcile", f"{odd_tables}/listings.parquet", landing_dir
        )
        == 3
    )
    assert (
        run_and_count_rows(
            "stream-train", f"{odd_tables}/listing_revisions.parquet", models
        )
        == 6
    )


def test_external_file_columns_are_resolved_by_header_name(
    spark, run, articles, tmp_path
):
    files = {
        "plain/b.csv": b"text;category\n" + b'"green\ntea";FOOD\nsteel;TOOL\n' * 30,
        "plain/a.csv": b"category;text\n" + b'TOOL;steel\n"";\n',
        "todo.csv": b"key;segment;text\n0200;007;Steel nut\n0201;NA;tea\n",
        "made/cat_predicted_na.csv": b"guess,key\nFOOD,0201\n",
        "made/cat_predicted_old.csv": b"pk,guess\n0001,TOOL\n",
    }
    samples.write_files(tmp_path, files)
    training_dir = tmp_path / "plain"
    candidates_path = tmp_path / "todo.csv"
    predictions_dir = tmp_path / "made"
    models_dir = tmp_path / "models"
    output_dir = tmp_path / "out"
    first_rows_df = (
        read_training_set(spark, str(training_dir)).filter("row_id < 4").drop("segment")
    )
    assert_rows_equal(
        first_rows_df,
        [(1, "steel", "TOOL"), (2, None, None), (3, "green\ntea", "FOOD")],
    )

    run("train", training_dir, models_dir, *FAST_TRAINING_ARGS)
    column_args = ("--key-column", "key", "--prediction-column", "guess")
    run(
        "finish",
        articles,
        candidates_path,
        predictions_dir,
        models_dir,
        output_dir,
        "--segments",
        "007",
        *column_args,
        *COLUMN_ROLE_ARGS,
    )
    predicted_df = read_csv(spark, f"{output_dir}/audited").dropna(subset="prediction")
    assert_rows_equal(
        predicted_df.select("sku", "prediction"), [("0200", "TOOL"), ("0201", "FOOD")]
    )
    quarantined_df = load_table(spark, f"{output_dir}/quarantine", "malformed_records")
    expected = [("cat_predicted_old.csv", "missing_column: key")]
    assert_rows_equal(quarantined_df.select("file_name", "reason"), expected)

    with pytest.raises(SystemExit, match="todo.csv lacks the column pk$"):
        run("predict", candidates_path, models_dir, output_dir)
    with pytest.raises(SystemExit, match="missing_column: category$"):
        run("train", candidates_path, models_dir)
