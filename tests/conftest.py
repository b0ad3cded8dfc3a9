import os
import sys
import tempfile

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if ROOT not in sys.path:
    sys.path.insert(0, ROOT)


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    s = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    s.sparkContext.setLogLevel("ERROR")
    if not s.conf.get("spark.checkpoint.dir", None):
        s.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="snaplake-test-ckpt-"))
    yield s


@pytest.fixture(scope="session")
def tables_root():
    """The folder holding the sample table folders (sf0.001, sf0.01, sf0.1, and the odd sample)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(tables_root):
    return os.path.join(tables_root, "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(tables_root):
    path = os.path.join(tables_root, "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd sample next to the scale folders")
    return path


def lines_frame(spark, texts, snapshot_date="2026-01-05", source_file="f.zip", landed_at="2026-01-05 06:00:00"):
    """A lines table (the extracted-lines layout) holding `texts` in order."""
    import datetime as dt

    day = dt.date.fromisoformat(snapshot_date)
    landed = dt.datetime.fromisoformat(landed_at)
    rows = [(source_file, "f.txt", i + 1, day, 1, 1, landed, t) for i, t in enumerate(texts)]
    return spark.createDataFrame(
        rows,
        "source_file string, member string, line_no bigint, snapshot_date date, part int, total_parts int, "
        "landed_at timestamp_ntz, value string",
    )
