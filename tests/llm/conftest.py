from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.helpers import collect_rows


@pytest.fixture(params=["awkward_corpus", "empty_corpus", "small_warehouse"])
def corpus(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def finished_reports(spark, request):
    """Run the selected tests' reports concurrently, since one report on small tables leaves most cores idle."""

    def run_report(report, folder):
        return collect_rows(report(spark, folder))

    tests = [test for test in request.session.items if "reported" in test.fixturenames]
    cases = [(test.module.REPORT, test.callspec.params["corpus"]) for test in tests]
    with ThreadPoolExecutor(max_workers=4) as pool:
        return {
            (report, name): pool.submit(
                run_report, report, request.getfixturevalue(name)
            )
            for report, name in cases
        }


@pytest.fixture
def reported(finished_reports, corpus, request):
    """Return the sorted rows produced by the test module's ``REPORT`` for ``corpus``."""
    return finished_reports[
        request.module.REPORT, request.node.callspec.params["corpus"]
    ].result()
