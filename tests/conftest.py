"""Shared Spark session and snapshot fixtures."""

import pytest

from tests import odd_snapshot
from tests.support import HOT, get_sample_dir
from tickwatch.session import build_session, temporary_conf
from tickwatch.sources.output_root import OutputFolder
from tickwatch.sources.snapshot import Snapshot
from tickwatch.sources.warehouse import Warehouse
from tickwatch.streaming.replay import REPLAY_BATCH_ROWS


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.driver.memory": "4g",
        # On inputs this small, the JVM's optimizing JIT compiler costs more time than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "4",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
    }
    session = build_session("local[4]", conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def output(spark, tmp_path):
    return OutputFolder(spark, str(tmp_path / "output"))


@pytest.fixture
def land(tmp_path):
    """Return a helper that writes the given lines to a file in the `output` directory."""

    def write_file(name, *lines):
        path = tmp_path / "output" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text("".join(f"{line}\n" for line in lines))
        return path

    return write_file


@pytest.fixture(params=["ordinary", "hot"])
def either_plan(request, spark):
    """Run a test twice: with the default config, and with large groups treated as hot keys."""
    with temporary_conf(spark, HOT if request.param == "hot" else {}):
        yield


@pytest.fixture(scope="session")
def odd_folder(tmp_path_factory):
    return odd_snapshot.write(tmp_path_factory.mktemp("odd"))


@pytest.fixture
def snapshot(spark, odd_folder):
    return Snapshot(spark, odd_folder)


@pytest.fixture(scope="module", params=["sample", "odd"])
def folder(request, spark):
    """Yield the directory of the sample snapshot or the edge-case snapshot.

    The edge-case run also uses hot-key handling, stream restarts and a non-default time zone.
    """
    if request.param == "sample":
        yield get_sample_dir("sf0.01")
        return
    stress_conf = {
        **HOT,
        REPLAY_BATCH_ROWS: "800",
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    with temporary_conf(spark, stress_conf):
        yield request.getfixturevalue("odd_folder")
