"""End-to-end tests of the CLI, covering typical sequences of jobs."""

import json
import random

import pytest

from featurelab.cli import EXIT_BAD_INPUT, EXIT_GATE_FAILED, main
from featurelab.schemas import FLOWER_MEASURES
from tests.awkward import make_flower_measures
from tests.support import append_parquet_file, tuples, utc


@pytest.fixture
def run(spark, capsys):
    """Run a CLI command, assert its exit code, and return its output (parsed if JSON)."""

    def run_command(command, exit_code=0):
        assert main(command.split(), spark) == exit_code
        captured = capsys.readouterr()
        if captured.out.startswith(("{", "[")):
            return json.loads(captured.out)
        return captured.out + captured.err

    return run_command


def test_generated_clicks_can_be_previewed_and_cleaned(run, tmp_path):
    run(f"generate --output {tmp_path}/raw --rows 400 --partitions 4 --skew-ratio 0.5")
    assert len(list(tmp_path.glob("raw/*.snappy.parquet"))) == 4
    assert "total_rows" in run(f"preview --input {tmp_path}/raw")
    report = run(f"clean --input {tmp_path}/raw --output {tmp_path}/clean")
    assert 390 <= report["output_rows"] <= 400
    assert (
        run(f"rewrite even --input {tmp_path}/clean --output {tmp_path}/even") == report
    )


def test_builds_features_from_published_events(run, sample_dir, tmp_path):
    topic_args = f"--broker {tmp_path}/broker --topic shop"
    publish_cmd = f"publish --source {sample_dir}/click_events.parquet {topic_args} --progress {tmp_path}/p"
    assert [run(publish_cmd)["published"] for _ in range(2)] == [600, 0]
    run(
        f"consume {topic_args} --as-clicks --output {tmp_path}/landed --progress {tmp_path}/c"
    )
    track_args = f"--source {tmp_path}/broker/shop --output {tmp_path}/rate --progress {tmp_path}/t"
    assert "|       600|" in run(f"track bursts {track_args}")
    assert "|       600|" in run(f"show bursts --input {tmp_path}/rate")
    output_args = f"--output {tmp_path}/features --metrics {tmp_path}/metrics.json"
    report = run(f"features --input {tmp_path}/landed/clicks {output_args}")
    assert (
        report["removed_rows"] == 0
        and 400 < report["output_rows"] <= report["kept_rows"] < 600
    )


def test_refreshes_features_from_topic_and_scores_events_with_saved_model(
    spark, run, tmp_path
):
    def make_click(user_id, amount):
        timestamps = dict.fromkeys(("click_ts", "business_ts"), utc("2024-01-01"))
        measures = {"click_duration": 1.0, "page_views": 1, "purchase_amt": amount}
        return {"user_id": user_id, "product_id": 1, **timestamps, **measures}

    history_path = append_parquet_file(
        tmp_path / "history", "click_log", [make_click(1, 2.0), make_click(2, 9.0)]
    )
    events_path = append_parquet_file(
        tmp_path / "events", "click_events", [make_click(2, 4.0), make_click(3, 5.0)]
    )
    run(
        f"publish --source {events_path} --broker {tmp_path}/broker --progress {tmp_path}/p"
    )
    path_args = (
        f"--broker {tmp_path}/broker --output {tmp_path}/fresh --progress {tmp_path}/r"
    )
    for _ in range(2):
        assert run(f"refresh --history {history_path} {path_args}") == {
            "output_rows": 3
        }

    model_args = f"--model {tmp_path}/model"
    score_cmd = f"score-clicks --source {events_path} {model_args} --output {tmp_path}/o --progress {tmp_path}/s"
    assert "not found" in run(score_cmd, EXIT_BAD_INPUT)
    run(f"train-spend --input {history_path} {model_args} --before 2024-06-01")
    run(score_cmd)
    assert (
        spark.read.parquet(f"{tmp_path}/o/scores")
        .filter("score BETWEEN 0 AND 1")
        .count()
        == 2
    )


def test_staging_model_that_fails_gate_is_not_promoted(run, awkward_dir, tmp_path):
    input_args = (
        f"--input {awkward_dir}/flower_samples.parquet --registry {awkward_dir}"
    )
    promote_cmd = f"promote-staging {input_args} --output {tmp_path} --description new --execution a"
    report = run(promote_cmd, EXIT_GATE_FAILED)
    assert report["decision"] == "failed_gate" and report["failures"][0].endswith(
        "below 0.9"
    )


def test_trains_and_serves_model_from_csv(spark, run, tmp_path):
    # Synthetic flower samples, and a scoring request at the centroid of class 2.
    rng = random.Random(5)
    lines = [
        [*FLOWER_MEASURES, "target"],
        *[[*make_flower_measures(rng, k).values(), k] for k in [0, 1, 2] * 99],
    ]
    (tmp_path / "flowers.csv").write_text(
        "\n".join(",".join(map(str, line)) for line in lines)
    )
    bodies = [
        json.dumps(dict(zip(FLOWER_MEASURES, (6.9, 3.2, 5.8, 2.2)))),
        '{"data": [1,2,3]}',
    ]
    requests = [
        {"request_id": request_id, "received_ts": utc("2025-02-01"), "body": body}
        for request_id, body in enumerate(bodies)
    ]
    source = append_parquet_file(tmp_path / "requests", "scoring_requests", requests)

    assert run(
        f"check-csv --input {tmp_path}/flowers.csv --output {tmp_path}/check"
    ) == {"ok": 297}
    project = f"{tmp_path}/project"
    prepare_report = run(f"prepare --input {tmp_path}/flowers.csv --project {project}")
    [train_report] = run(f"train --project {project} --reg-c 10")
    assert (train_report["data_version"], train_report["reg_c"]) == (
        prepare_report["data_version"],
        10,
    )
    run_args = f"--project {project} --run-id {train_report['run_id']}"
    assert run(f"gate {run_args}")["failures"] == []
    assert (
        "below 1.1"
        in run(f"gate {run_args} --min-auc-ovr 1.1", EXIT_GATE_FAILED)["failures"][0]
    )
    assert run(f"register {run_args}") == {"model_version": 1}

    score_cmd = f"score --input {source} --model {project} --output {tmp_path}/scored"
    assert "no model in Production" in run(score_cmd, EXIT_BAD_INPUT)
    run(f"promote --project {project} --model-version 1")
    assert run(score_cmd) == {"requests": 2, "rejected": 1}
    stream_args = f"--output {tmp_path}/live --progress {tmp_path}/progress"
    run(f"serve --source {source} --model {project} {stream_args}")
    responses = tuples(spark.read.parquet(f"{tmp_path}/live/answers"))
    assert [response[:3] for response in responses] == [(0, True, 2), (1, False, None)]


def test_both_model_families_train_from_sample_files(run, awkward_dir, tmp_path):
    input_args = f"--input {awkward_dir}/flower_samples.parquet"
    report = run(
        f"workflow {input_args} --project {tmp_path}/project --execution a --solver lbfgs"
    )
    assert (report["solver"], report["model_version"]) == ("lbfgs", 1)
    run(f"train-forest {input_args} --model {tmp_path}/forest --trees 2 --max-depth 2")
    assert (tmp_path / "forest" / "forest.json").exists()


def test_predictions_preserve_text_labels_from_csv(spark, run, tmp_path):
    # Synthetic plant samples with labels that differ in case, whitespace and quoting.
    labels = {" fern": " fern", "Fern": "Fern", 'oak, "red"': '"oak, ""red"""'}
    lines = [
        f"{(k == 0) * 9 + n / 50},{(k == 1) * 9},{csv_label}"
        for k, csv_label in enumerate(labels.values())
        for n in range(40)
    ]
    (tmp_path / "plants.csv").write_text(
        "\n".join(["x,y,target", *lines, "1,1,NA", "1,1,"])
    )
    bodies = ['{"x": 9, "y": 0}', '{"x": 0, "y": 9}', '{"x": 0, "y": 0}']
    requests = [
        {"request_id": request_id, "body": body}
        for request_id, body in enumerate(bodies)
    ]
    source = append_parquet_file(tmp_path / "in", "scoring_requests", requests)
    project = tmp_path / "project"
    run(f"prepare --input {tmp_path}/plants.csv --project {project} --text-labels")
    assert "more than 2" in run(
        f"train --project {project} --max-classes 2", EXIT_BAD_INPUT
    )
    [train_report] = run(f"train --project {project}")
    assert (
        train_report["n_train"] + train_report["n_test"],
        train_report["accuracy"],
    ) == (120, 1)
    model_path = f"{project}/models/{train_report['run_id']}"
    run(f"score --input {source} --model {model_path} --output {tmp_path}/scored")
    responses = spark.read.parquet(f"{tmp_path}/scored/answers")
    assert [row[2] for row in tuples(responses)] == list(labels)


def test_query_command_writes_result_to_parquet(spark, run, sample_dir, tmp_path):
    run(f"query column_ranges --data {sample_dir} --output {tmp_path}")
    assert spark.read.parquet(str(tmp_path)).count() == 3


def test_invalid_input_prints_error_and_exits_nonzero(run, sample_dir, tmp_path):
    assert "not found" in run(f"preview --input {tmp_path}/nothing", EXIT_BAD_INPUT)
    assert "skew ratio" in run(
        f"generate --output {tmp_path}/raw --skew-ratio 2", EXIT_BAD_INPUT
    )
    assert "unknown run id" in run(
        f"gate --project {sample_dir} --run-id -1", EXIT_BAD_INPUT
    )
    assert "overwrite" in run(
        f"clean --input {tmp_path}/raw --output {tmp_path}", EXIT_BAD_INPUT
    )
