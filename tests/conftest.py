import os
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import pytest

from tests import odd_portfolio, steady_portfolio
from tests.tables import write_input_tables
from wattledger import Portfolio, build_session
from wattledger.sources.namespace import StoredTable, scratch_namespace

# JVM options tuned for many small jobs, each of which triggers its own code generation.
FAST_JVM_OPTIONS = (
    "-XX:+IgnoreUnrecognizedVMOptions",
    "-XX:ReservedCodeCacheSize=512m",
    "-XX:+UseParallelGC",
    "-XX:+UseTransparentHugePages",
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": " ".join(FAST_JVM_OPTIONS),
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.ui.retainedExecutions": "10",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
        # Results must not depend on the session time zone, so use a half-hour offset with DST.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(settings):
        for key, value in settings.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture(scope="module")
def stopping():
    """Provide a context manager that fails a job just before it writes to the named table."""
    failing_tables = set()
    original_write = StoredTable._write

    def write_or_fail(table, *args, **kwargs):
        if {table.name, table.name.rpartition(".")[2]} & failing_tables:
            raise RuntimeError("stopped for the test")
        original_write(table, *args, **kwargs)

    @contextmanager
    def fail_before_write(name):
        failing_tables.add(name)
        try:
            with pytest.raises(Exception, match="stopped for the test"):
                yield
        finally:
            failing_tables.remove(name)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(StoredTable, "_write", write_or_fail)
        yield fail_before_write


@pytest.fixture(scope="module")
def side_by_side(request):
    """Run a task concurrently for each `name` parameter of this module's selected tests.

    Small queries are dominated by planning time, so running a few at once is much faster.
    """
    names = dict.fromkeys(
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module and "name" in item.fixturenames
    )

    def run_concurrently(task):
        with ThreadPoolExecutor(max_workers=5) as pool:
            return {name: pool.submit(task, name) for name in names}

    return run_concurrently


@pytest.fixture
def namespace(spark):
    with scratch_namespace(spark) as scratch:
        yield scratch


@pytest.fixture(scope="session")
def data_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_folder(data_dir):
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def odd_tables():
    return odd_portfolio.tables()


@pytest.fixture(scope="session")
def odd_folder(odd_tables, tmp_path_factory):
    return write_input_tables(tmp_path_factory.mktemp("odd"), odd_tables)


@pytest.fixture(scope="module", params=["sample_folder", "odd_folder"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory):
    return write_input_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def steady_folder(tmp_path_factory):
    return write_input_tables(
        tmp_path_factory.mktemp("steady"), steady_portfolio.tables()
    )


@pytest.fixture(scope="session")
def steady(spark, steady_folder):
    return Portfolio.load(spark, steady_folder)
