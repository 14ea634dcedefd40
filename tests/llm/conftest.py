"""Shared fixtures for the corpus tests: sample documents and a concurrent Spark job runner."""

import pytest

from tests.llm import made_up


@pytest.fixture(scope="session")
def rows():
    return made_up.documents()


@pytest.fixture(scope="session")
def docs(spark, rows):
    return made_up.frame(spark, rows)


@pytest.fixture(scope="session")
def no_docs(spark):
    return made_up.frame(spark, [])


@pytest.fixture(scope="module")
def start(pool):
    """Provide a function that submits named jobs and returns a blocking lookup of their collected rows by name."""

    def submit_jobs(**jobs):
        futures = {
            name: pool.submit(lambda job=job: job().collect())
            for name, job in jobs.items()
        }
        return lambda name: futures[name].result()

    return submit_jobs
