"""Every job whose result SQL can state is compared with that SQL run by
DuckDB over the same tables, on the small example data and on the copy with
NULLs, repeated rows and repeated keys."""

from __future__ import annotations

import pytest

from adpulse.plans import area_reports, audiences, documents, line_jobs, log_reports, partials, text_reports
from adpulse.streaming import log_streams
from tests.conftest import data_root
from tests.helpers import assert_matches_sql, duck

MODULES = (log_reports, audiences, line_jobs, area_reports, partials, documents, text_reports)

# Streaming jobs end in the same table as their batch counterparts.
STREAMS = {
    "daily_metrics_stream": log_reports.DAILY_METRICS_SQL,
    "terminal_report_stream": log_reports.TERMINAL_REPORT_SQL,
    "area_report_stream": log_reports.AREA_ACTIVITY_SQL,
    "ad_log_ingest_stream": line_jobs.AD_LOG_INGEST_SQL,
    "advertiser_detail_stream": line_jobs.ADVERTISER_DETAIL_EXTRACT_SQL,
}


def _cases():
    cases = []
    for mod in MODULES:
        for name in dir(mod):
            if name.endswith("_SQL") and not name.startswith("_"):
                job = name[: -len("_SQL")].lower()
                if callable(getattr(mod, job, None)):
                    cases.append((getattr(mod, job), getattr(mod, name)))
    for job, sql in STREAMS.items():
        cases.append((getattr(log_streams, job), sql))
    return cases


CASES = _cases()


def test_every_job_with_sql_is_found():
    assert len(CASES) >= 45


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, folder, job, sql):
    data_dir = f"{data_root()}/{folder}"
    assert_matches_sql(job(spark, data_dir), duck(data_dir), sql)
