import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from postsieve import Store, get_spark, scratch
from postsieve.plans import ingest
from tests.support.awkward import write_edge_case_tables
from tests.support.builders import write_tables
from tests.support.compare import collect_rows


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        # A zone far from UTC, with daylight saving time, exposes results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.sql.ui.retainedExecutions": "10",
        "spark.driver.memory": "3g",
    }
    session = get_spark("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session", params=["sample", "awkward", "empty"])
def data_dir(request):
    """Parametrize over the realistic sample, edge-case and empty datasets."""
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture(scope="session")
def results(request, spark, data_dir):
    """Map each selected test's ``query`` to a future of its rows. Small queries mostly idle, so run them in a pool."""
    tests = (
        test
        for test in request.session.items
        if {"results", "query"} <= set(test.fixturenames)
    )
    queries = {test.callspec.params["query"] for test in tests}
    with ThreadPoolExecutor(max_workers=4) as pool:
        return {
            query: pool.submit(
                lambda query_fn=query: collect_rows(query_fn(spark, data_dir))
            )
            for query in queries
        }


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def configure(spark):
    """Yield a function that overrides session settings for the duration of a test."""
    original_settings = {}

    def apply_settings(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield apply_settings
    for key, value in original_settings.items():
        spark.conf.set(key, value)


@pytest.fixture
def many_partitions(configure, monkeypatch):
    """Simulate large inputs by keeping small data in multiple partitions after shuffling and decoding."""
    monkeypatch.setattr(scratch, "LEAST_TASK_BYTES", 1)
    monkeypatch.setattr(ingest, "FEW_ARRIVALS", 0)
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


@pytest.fixture
def crash(monkeypatch):
    """Return a function that injects a failure just before or just after an upcoming commit takes effect."""
    original_commit = Store.commit

    def inject_failure(commits_to_pass: int = 0, after: bool = False) -> None:
        countdown = iter(range(commits_to_pass, -1, -1))

        def failing_commit(*args) -> None:
            should_fail = next(countdown, None) == 0
            if after or not should_fail:
                original_commit(*args)
            if should_fail:
                raise ConnectionAbortedError("staged crash")

        monkeypatch.setattr(Store, "commit", failing_commit)

    return inject_failure
