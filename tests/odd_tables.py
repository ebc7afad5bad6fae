"""Build a copy of the small tables with edge-case rows added. All added values are synthetic."""

import math
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

TABLE_NAMES = (
    "exams_train exams_val exams_test exam_feed csv_files csv_lines model_runs logged_scores "
    "logged_cv_scores saved_models model_features tree_nodes"
).split()

EDGE_CASE_NUMBERS = [None, math.nan, math.inf, -math.inf, -0.0, 1e6]
EDGE_CASE_TARGETS = [
    None,
    math.nan,
    math.inf,
    -1.0,
    -0.5,
    0.5,
    1.9,
    2.0,
    1.0,
    0.0,
    1e30,
]
EDGE_CASE_TEXTS = [
    None,
    "",
    " male",
    "Male",
    "é",
    "é",
    "\U0001f600",
    "￿",
    'a,"b"\n`c`',
    "'",
]
BASE_TIMESTAMP = datetime(2025, 2, 1, 12)

CSV_HEADER = "vessels,age,sex,chest_pain,cholesterol,max_rate,exercise_angina,st_depression,target"
EDGE_CASE_CSV_LINES = [
    "",
    "   ",
    "\t",
    ",,,,,,,,",
    "1",
    CSV_HEADER,
    '"1"," 50 ","ma""le","a,b","NA","",TRUE,"1.","1"',
    "1,5e1,male,silent,-.5,+7,True,2.1e+02,-0.9",
    "1,1e999,male,silent,200,150,true,1,1",
    "1,0x10,male,silent,1d,Infinity, true,1f,1.999",
    "1,٥٠,male,silent,200,150\t,yes,1,0",
    "1,50,male,silent,200,150,false,1,2",
    "1,50,male,silent,200,150,false,1,-1",
    "1,50,male,silent,200,150,false,1, 1 ",
    "1,50,male,silent,200,150,false,1,n/a",
    "1,50,male,silent,200,150,false,1,1,",
    '1,50,ma"le,silent,200,150,false,1,1',
    '1,50,"male" ,silent,200,150,false,1,1',
    '1,50,"male,silent,200,150,false,1,1',
    '1,50,"""",NA ,200,150,false,1,1',
    '1,50,"' + 'long "" text, ' * 5000 + '",silent,200,150,false,1,1',
]


def _make_exam_rows():
    return [
        {
            "row_id": -i,
            "target": EDGE_CASE_TARGETS[i % len(EDGE_CASE_TARGETS)],
            "cholesterol": EDGE_CASE_NUMBERS[i % len(EDGE_CASE_NUMBERS)],
            "st_depression": EDGE_CASE_NUMBERS[(i + 1) % 5],
            "sex": EDGE_CASE_TEXTS[i % len(EDGE_CASE_TEXTS)],
            "clinic": EDGE_CASE_TEXTS[(i + 3) % len(EDGE_CASE_TEXTS)],
        }
        for i in range(1, 34)
    ]


def _make_logged_score_rows(**key_fields):
    scores = [*EDGE_CASE_NUMBERS, 0.0, 1.0, 0.5, 0.5, 0.25, -0.1, 5e-324]
    return [
        {
            **key_fields,
            "row_id": -(i % 40),
            "scored_at": BASE_TIMESTAMP.replace(year=2020 + i % 3),
            "label": [0, 1, 1, None, 0, 2, 1][i % 7],
            "prediction": [1, 0, None, 1, -1][i % 5],
            "score": scores[i % len(scores)],
            "margin": EDGE_CASE_NUMBERS[i % len(EDGE_CASE_NUMBERS)],
        }
        for i in range(200)
    ]


def _make_edge_case_rows():
    messages = [
        {
            **exam,
            "exam_id": exam["row_id"] // 3,
            "revision": exam["row_id"] % 3,
            "sent_at": BASE_TIMESTAMP,
        }
        for exam in _make_exam_rows()
    ]
    base_run = {
        "session_id": 1,
        "model": "SVC",
        "model_order": 1,
        "started_at": datetime(2020, 1, 1),
    }
    return {
        "exams_train": _make_exam_rows(),
        "exams_val": _make_exam_rows(),
        "exams_test": [
            {**exam, "chest_pain": "never seen", "troponin": 3.0}
            for exam in _make_exam_rows()
        ],
        "exam_feed": messages * 2,
        "csv_files": [
            {
                "file_id": 1,
                "folder": "odd/..",
                "file_name": "train.csv",
                "header": CSV_HEADER,
            },
            {
                "file_id": 2,
                "folder": "odd/..",
                "file_name": "test.csv",
                "header": CSV_HEADER,
            },
            {
                "file_id": 3,
                "folder": "odd/..",
                "file_name": "notes.csv",
                "header": "  ",
            },
            {
                "file_id": 4,
                "folder": "",
                "file_name": "Train.csv",
                "header": "condition",
            },
        ],
        "csv_lines": [
            {"file_id": file_id, "line_no": line_no, "line": line}
            for file_id in range(1, 6)
            for line_no, line in enumerate(EDGE_CASE_CSV_LINES)
        ],
        "model_runs": [
            {**base_run, "run_id": 1, "flow": "baseline"},
            {**base_run, "run_id": 2, "flow": "Tuning", "grid": [None, '{"C": 1.0}']},
        ],
        "logged_scores": [
            *(
                row
                for run_id in (1, 2, 3)
                for row in _make_logged_score_rows(run_id=run_id)
            ),
            *({**row, "score": None} for row in _make_logged_score_rows(run_id=4)),
            *({**row, "label": 0} for row in _make_logged_score_rows(run_id=5)),
        ],
        "logged_cv_scores": [
            {**row, "row_id": row["row_id"] % 15 - 10 * fold - 15}
            for run_id in (2, 3)
            for candidate, fold in (
                (-1, 0),
                (-1, 1),
                (0, 0),
                (1, 0),
                (1, 1),
                (7, 0),
                (7, 1),
            )
            for row in _make_logged_score_rows(
                run_id=run_id, candidate=candidate, fold=fold
            )
        ],
    }


def write_edge_case_tables(source_dir, target_dir):
    rows_by_table = _make_edge_case_rows()
    for name in TABLE_NAMES:
        table = pq.read_table(Path(source_dir, f"{name}.parquet"))
        edge_cases = pa.Table.from_pylist(rows_by_table.get(name, []), table.schema)
        pq.write_table(
            pa.concat_tables([edge_cases, table]), Path(target_dir, f"{name}.parquet")
        )
