"""Test loading CSV folders from disk and training on files with an unknown schema."""

import csv
import json

import numpy as np
import pandas as pd
import pytest
from tests.compare import list_report_files
from twofold.cli import main
from twofold.operators.scoring import score_rows
from twofold.queries import csv_deliveries
from twofold.sources.committed import CommittedTable
from twofold.sources.model_store import describe_model, load_model


def write_folder(folder, **files):
    folder.mkdir(exist_ok=True)
    for name, text in files.items():
        (folder / f"{name}.csv").write_bytes(text.encode())
    return str(folder)


def test_reloading_folder_overwrites_only_its_rows(spark, tmp_path):
    def load(*folders):
        exams_df = csv_deliveries.csv_load_exams(spark, "", f"{tmp_path}/out", folders)
        quarantine = CommittedTable(
            spark, f"{tmp_path}/out/quarantine", "line string", "xxhash64(folder)"
        )
        return sorted(row.age for row in exams_df.collect()), sorted(
            quarantine.read().collect()
        )

    north = write_folder(tmp_path / "north", train="age,target\n1,0\n2,1\n3,9\n")
    south = write_folder(tmp_path / "south", train="condition,age\n1,4\n,5\n")
    assert load(north, south) == ([1, 2, 4], [(",5",), ("3,9",)])
    write_folder(tmp_path / "north", train="age,target\n3,1\n")
    assert load(north) == ([3, 4], [(",5",)])


def test_cli_trains_on_and_scores_csv_files(spark, tmp_path, capsys):
    numbers = np.random.default_rng(0).normal(size=120)
    lines = [
        f"{x:.3f},{'ab'[i % 2]},{i % 3},7,NA,{int(x > 0)}"
        for i, x in enumerate(numbers)
    ]
    header = "score,a.b,A.B,${unit},empty,the outcome"
    folder = write_folder(
        tmp_path / "in",
        train="\n".join([header, *lines[:90], 'broken"line']),
        test="\n".join([header, *lines[90:]]),
    )
    out_dir = tmp_path / "out"
    options = [
        "--label",
        "the outcome",
        "--model",
        "logreg_l2",
        "--out-dir",
        str(out_dir),
    ]
    with pytest.raises(SystemExit):
        main(["baseline", "--csv", folder, "--test", folder, *options])
    main(["baseline", "--csv", folder, *options])
    input_schema = describe_model(spark, f"{out_dir}/best_model")["input_schema"]
    assert sorted(input_schema) == ["${unit}", "A.B", "a.b", "score"]
    assert "logreg_l2" in capsys.readouterr().out
    assert (
        json.loads((out_dir / "baseline_summary.json").read_text())["logreg_l2"][
            "roc_auc"
        ]
        > 0.95
    )
    assert list(
        pd.read_parquet(list_report_files(spark, out_dir, "rejected_lines")).line_no
    ) == [92]
    main(
        [
            "score",
            "--csv",
            folder,
            "--model",
            f"{out_dir}/best_model",
            "--out-dir",
            str(out_dir),
        ]
    )
    assert len(pd.read_parquet(list_report_files(spark, out_dir, "scored"))) == 120


def test_trains_when_non_numeric_value_creates_high_cardinality_categorical(
    spark, tmp_path
):
    lines = [f"{i / 7:.4f},{i % 10},{int(i % 10 > 6)}" for i in range(70_100)]
    folder = write_folder(
        tmp_path / "in",
        train="\n".join(["level,dose,target", "?,1,0", *lines[:70_000]]),
        test="\n".join(["level,dose,target", *lines[70_000:]]),
    )
    (result,) = csv_deliveries.baseline_from_csv(
        spark, "", f"{tmp_path}/out", [folder]
    ).collect()
    assert (result.n_train, result.n_categorical, result.roc_auc) == (70_001, 1, 1)
    model = load_model(spark, str(next(tmp_path.glob("out/folders/*/model"))))
    input_df = spark.createDataFrame(
        [("?", 0.0), ("new", 9.0)], "level string, dose double"
    )
    assert model.encoding.width == 70_002
    assert [row.prediction for row in score_rows(input_df, model).collect()] == [0, 1]
