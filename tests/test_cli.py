"""End-to-end CLI tests that run jobs on raw input files, as a new user would."""

import csv

import pytest

from fitmill.cli import main
from fitmill.sinks.models import load_model
from fitmill.sinks.run_folder import RunFolder
from tests import made_up
from tests.helpers import collect_by_key, read_input_rows


def run_job(*args):
    main([str(arg) for arg in args])


def test_fleet_load_train_and_score_from_csv(spark, small_tables, tmp_path, capsys):
    cars = [
        list(car.values())[1:]
        for car in read_input_rows(small_tables, "fleet_cars")[:300]
    ]
    (tmp_path / "in").mkdir()
    with open(tmp_path / "in/cars.csv", "w", newline="", encoding="utf-8") as file:
        csv.writer(file).writerows([made_up.FLEET_HEADER.split(","), *cars])
    run_job("fleet-load", "--folder", tmp_path / "in", "--out", tmp_path / "loaded")
    valid_cars = [
        car for car in cars if not {"nan", "inf", "-inf"} & set(map(str, car[4:-1]))
    ]
    assert f"|ok|{len(valid_cars)}|" in capsys.readouterr().out.replace(" ", "")
    run_job(
        "fleet-train",
        "--csv",
        tmp_path / "in",
        "--rounds",
        3,
        "--out",
        tmp_path / "trained",
    )
    assert "weighted avg" in capsys.readouterr().out
    run_job(
        "fleet-score",
        "--tables",
        small_tables,
        "--model",
        tmp_path / "trained/model",
        "--out",
        tmp_path / "scored",
    )
    assert (
        RunFolder(spark, f"{tmp_path}/scored").table("predictions").read().count()
        == 5000
    )


@pytest.mark.parametrize("source", ["csv", "archives"])
def test_signs_train_from_plain_or_zipped_csv(spark, tmp_path, source):
    content = "\n".join(
        [
            made_up.SIGN_HEADER,
            *(made_up.sign_line(str(label % 3), str(label)) for label in range(12)),
            "1,2",
        ]
    )
    (tmp_path / "zips").mkdir()
    for split in ("train", "test"):
        (tmp_path / f"{split}.csv").write_text(content)
        (tmp_path / f"zips/{split}.zip").write_bytes(
            made_up.make_zip({"signs.csv": content})
        )
    paths = (
        [tmp_path / "train.csv", tmp_path / "test.csv"]
        if source == "csv"
        else [tmp_path / "zips"]
    )
    run_job(
        "signs-train",
        f"--{source}",
        *paths,
        "--epochs",
        1,
        "--stop-on",
        "auc",
        "--test",
        "--out",
        tmp_path / "out",
    )
    assert (
        RunFolder(spark, f"{tmp_path}/out").table("test_predictions").read().count()
        == 12
    )


def test_xray_train_on_sample_then_predict(spark, odd_tables, tmp_path, capsys):
    run_job(
        "xray-train",
        "--tables",
        odd_tables,
        "--sample",
        20,
        "--epochs",
        1,
        "--out",
        tmp_path / "trained",
    )
    model_path = tmp_path / "trained/version_0/best"
    assert load_model(spark, str(model_path)).description["epoch"] == 0
    run_job(
        "xray-predict",
        "--tables",
        odd_tables,
        "--model",
        model_path,
        "--out",
        tmp_path / "scored",
    )
    assert "error: empty file" in capsys.readouterr().out


def test_xray_fine_tune_from_prepared_tables(spark, odd_tables, tmp_path):
    (tmp_path / "store/images").mkdir(parents=True)
    image_names = [f"_DSC{i}.png" for i in range(10)]
    for seed, name in enumerate(image_names):
        (tmp_path / "store/images" / name).write_bytes(
            made_up.png(made_up.random_image(seed))
        )
    (tmp_path / "entries.csv").write_text(
        "\nMass,".join(["Finding Labels,Image Index", *image_names[:5]])
    )
    (tmp_path / "list.txt").write_text("\n".join(image_names))
    input_paths = [
        tmp_path / name for name in ("store", "entries.csv", "list.txt", "list.txt")
    ]
    run_job("xray-prepare", "--files", *input_paths, "--out", tmp_path / "prepared")
    (prepared_path,) = (
        RunFolder(spark, f"{tmp_path}/prepared").table("train_val").paths()
    )
    options = (
        "--fine-tune",
        "--transformer",
        f"{odd_tables}/backbone_weights.parquet",
        "--epochs",
        1,
    )
    run_job(
        "xray-train",
        "--prepared",
        input_paths[0],
        prepared_path,
        *options,
        "--out",
        tmp_path / "tuned",
    )
    assert load_model(spark, f"{tmp_path}/tuned/version_0/state").description[
        "sizes"
    ] == {"train": 8, "valid": 2}


def test_metrics_load_reads_all_files_matching_glob(spark, tmp_path, capsys):
    for version, content in enumerate(["epoch,valid_f1\n0,0.5\n1,0.6\n", "step\nx\n"]):
        (tmp_path / f"version_{version}").mkdir()
        (tmp_path / f"version_{version}/metrics.csv").write_text(content)
    run_job(
        "metrics-load",
        "--files",
        tmp_path / "version_*/metrics.csv",
        "--out",
        tmp_path / "out",
    )
    stdout = capsys.readouterr().out.replace(" ", "")
    assert "|ok|2|" in stdout and "|bad_line|1|" in stdout


@pytest.mark.parametrize(
    ("source", "below"), [("--inbox", "/scalar_*"), ("--backfill", "")]
)
def test_stream_processes_available_data(
    spark, odd_tables, tmp_path, capsys, source, below
):
    run_job("stream", "series-overview", source, odd_tables + below, "--out", tmp_path)
    assert "last_reading" in capsys.readouterr().out


def test_backfill_is_idempotent(spark, odd_tables, tmp_path):
    for _ in range(2):
        run_job(
            "stream",
            "xray-scores",
            "--backfill",
            odd_tables,
            "--tables",
            odd_tables,
            "--out",
            tmp_path,
        )
    assert collect_by_key(
        spark.read.parquet(f"{tmp_path}/scores/results/*-*"), "file_path"
    )


def test_job_requires_input_source(tmp_path):
    with pytest.raises(SystemExit):
        run_job("fleet-train", "--out", tmp_path)
