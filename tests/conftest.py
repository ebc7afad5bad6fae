import os

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import SparkSession

from tests.odd_tables import write_edge_case_tables
from twofold.learners.training_data import TrainingData
from twofold.operators.splits import Splits
from twofold.queries.exams import load_exam_splits


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .appName("twofold-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        .config("spark.python.unix.domain.socket.enabled", "true")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_tables():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_tables():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_tables(small_tables, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("odd_tables")
    write_edge_case_tables(small_tables, data_dir)
    return str(data_dir)


@pytest.fixture(scope="session")
def folded_exams(spark, odd_tables):
    """Exam training data with edge-case rows, split into three folds."""
    return TrainingData.prepare(load_exam_splits(spark, odd_tables, "train"), n_folds=3)


@pytest.fixture(scope="session")
def made_up_rows(spark):
    """Synthetic training data in two folds, with one categorical and three numeric features."""
    rng, n_rows = np.random.default_rng(0), 600
    a, b, c, noise = rng.normal(size=(4, n_rows))
    category_codes = rng.integers(9, size=n_rows)
    target = 2 * (a > -0.8) + b + (category_codes == 3) + noise / 2 > 1.2
    features = {
        "a": a,
        "b": b,
        "c": c,
        "kind": [f"kind_{code}" for code in category_codes],
    }
    table = pa.table(
        {"row_id": np.arange(n_rows), **features, "target": target.astype(float)}
    )
    return TrainingData.prepare(
        Splits.of(train=spark.createDataFrame(table)), "train", n_folds=2
    )


@pytest.fixture
def as_if_large(monkeypatch):
    """Lower the size thresholds to force the large-table code paths."""
    monkeypatch.setattr("twofold.operators.joins.BROADCAST_BYTES", -1)
    monkeypatch.setattr("twofold.operators.joins.HOT_KEYS", 3)
    monkeypatch.setattr("twofold.operators.batch_sums.FAN_IN", 3)
