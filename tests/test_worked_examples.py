"""Test queries against hand-computed results on small synthetic tables with ties and nulls."""

import json
import math

import pytest
from twofold.queries import evaluation, rankings, scoring
from twofold.runtime import create_local_dataframe
from twofold.sources.reports import ReportStore

PREDICTION_SCHEMA = "label int, score double, margin double, prediction int"
TIED_SCORE_ROWS = [
    (1, 0.9, None, 1),
    (1, 0.5, None, 0),
    (0, 0.5, None, 1),
    (0, 0.1, None, 0),
]
MARGIN_ONLY_ROWS = [
    (1, None, 3.0, 1),
    (0, None, -1.0, 0),
    (1, None, -1.0, 0),
    (0, None, math.inf, 1),
]
RIGHT = [(1, 0.8, None, 1), (0, 0.2, None, 0)]
ALL_ONES = [(1, None, 1.0, 1), (0, None, 1.0, 1)]
RUN_PREDICTIONS = {
    1: [*TIED_SCORE_ROWS, (None, 0.3, None, 1)],
    2: TIED_SCORE_ROWS,
    3: MARGIN_ONLY_ROWS,
    4: [(1, None, None, 1)],
}
FOLD_PREDICTIONS = {
    (0, 0): RIGHT,
    (0, 1): ALL_ONES,
    (1, 0): ALL_ONES,
    (1, 1): RIGHT,
    (2, 0): RIGHT,
}
NODES = [
    (0, 0, 0, 0.0, 1, 2, 8.0, 0.5, 0.0),
    (0, 1, -1, 0.0, -1, -1, 4.0, 0.0, 0.0),
    (0, 2, 1, 0.5, 3, 4, 4.0, 0.25, 0.0),
    (0, 3, -1, 0.0, -1, -1, 2.0, 0.0, 1.0),
    (0, 4, -1, 0.0, -1, -1, 2.0, 0.0, 0.8),
    (1, 0, -1, 0.0, -1, -1, 8.0, 0.5, 0.5),
]
TABLES = {
    "logged_scores": (
        f"run_id long, row_id long, {PREDICTION_SCHEMA}",
        [
            (run, i, *row)
            for run, rows in RUN_PREDICTIONS.items()
            for i, row in enumerate(rows)
        ],
    ),
    "logged_cv_scores": (
        f"run_id long, candidate int, fold int, row_id long, {PREDICTION_SCHEMA}",
        [
            (3, candidate, fold, 2 * fold + i, *row)
            for (candidate, fold), rows in FOLD_PREDICTIONS.items()
            for i, row in enumerate(rows)
        ],
    ),
    "model_runs": (
        """run_id long, session_id long, flow string, model string, model_order int,
           grid array<string>""",
        [
            (1, 7, "baseline", "second", 2, None),
            (2, 7, "baseline", "first", 1, None),
            (3, 8, "tuning", "SVC", 1, ["a", "b"]),
            (4, 8, "tuning", "RF", 2, []),
        ],
    ),
    "exams_train": (
        "row_id long, age long, clinic string, target double",
        [(0, 10, "b", 1.0), (1, 30, "a", 0.0), (2, 50, None, 1.0), (3, None, "c", 0.0)],
    ),
    "exams_val": (
        "row_id long, age long, clinic string, target double",
        [(0, 70, "a", 1.0)],
    ),
    "exams_test": (
        "row_id long, age long, clinic string, target double",
        [(0, 60, None, 1.0), (1, 70, "a", 1.0), (2, None, "a", 0.0), (9, 20, "a", 5.0)],
    ),
    "exam_feed": (
        "exam_id long, revision int, age long, clinic string",
        [(1, 2, 60, None), (1, 1, 20, "b"), (1, 2, 60, None), (2, 1, None, "b")],
    ),
    "saved_models": (
        """model_name string, kind string, model_order int, intercept double, sigmoid_slope double,
           sigmoid_shift double, background array<array<double>>""",
        [
            ("line", "linear", 2, 0.0, 1.0, 0.0, []),
            ("woods", "forest", 1, 0.0, 1.0, 0.0, []),
        ],
    ),
    "model_features": (
        """model_name string, feature_no int, feature string, source_column string,
           is_numeric boolean, coefficient double, fill_number double, center double,
           spread double, fill_text string, category string""",
        [
            (name, *feature)
            for name in ("line", "woods")
            for feature in (
                (0, "num__age", "age", True, 1.0, 50.0, 50.0, 10.0, "", ""),
                (1, "cat__clinic_a", "clinic", False, 0.0, 0.0, 0.0, 1.0, "a", "a"),
            )
        ],
    ),
    "tree_nodes": (
        """model_name string, tree_no int, node_no int, feature_no int, threshold double,
           left_no int, right_no int, weight double, impurity double, leaf_value double""",
        [("woods", *node) for node in NODES],
    ),
    "csv_files": (
        "file_id long, folder string, file_name string, header string",
        [
            (1, "good", "train.csv", "x,condition,target"),
            (2, "good", "test.csv", "target"),
            (3, "mixed", "train.csv", "condition"),
            (4, "mixed", "test.csv", "Condition"),
            (5, "lone", "train.csv", " "),
        ],
    ),
    "csv_lines": (
        "file_id long, line_no long, line string",
        [
            (1, *line)
            for line in enumerate(["1.,?,1", 'NA,"2",0', "3", " ", "1,2,3,4", 'a"b'])
        ],
    ),
}


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("worked")
    for name, (schema, rows) in TABLES.items():
        create_local_dataframe(spark, rows, schema).coalesce(1).write.parquet(
            f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


def test_curve_plot_points_cover_all_thresholds(spark, tables):
    rows = (
        evaluation.curve_plot_points(spark, tables)
        .filter("run_id = 1")
        .sort("step")
        .collect()
    )
    assert [row.step for row in rows] == list(range(101))
    assert [rows[step][2:] for step in (0, 60, 100)] == [
        (4, 0.9, 0, 0.5, 1),
        (4, 0.5, 0.5, 1, 2 / 3),
        (4, 0.1, 1, 1, 0.5),
    ]


def test_session_summaries_and_signatures_are_written(spark, tables, tmp_path):
    reports = ReportStore(spark, str(tmp_path))
    rankings.best_model(spark, tables, str(tmp_path))
    summary = reports.read(
        "summary", "json", "model string, place int, session_id long"
    )
    assert sorted(summary.collect()) == [("first", 1, 7), ("second", 2, 7)]
    assert reports.read("best_model", "text", "value string").collect() == [("first",)]

    scoring.input_examples(spark, tables, str(tmp_path))
    signature = json.loads((tmp_path / "signatures.json").read_text())["line"]
    assert signature["input_schema"] == {"age": "double", "clinic": "string"}
    assert signature["input_examples"] == [
        {"age": 10, "clinic": "b"},
        {"age": 30, "clinic": "a"},
        {"age": 50, "clinic": None},
    ]
