"""History reports give the same rows whatever the session time zone."""

import pytest

from syncledger.plans import reporting


@pytest.mark.parametrize("report", [reporting.rerun_family_timeline, reporting.run_states_by_day, reporting.current_features,
                                    reporting.closure_latency])
def test_reports_ignore_the_session_time_zone(spark, data_root, report):
    rows = []
    for zone in ("UTC", "America/New_York"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        try:
            rows.append(sorted(map(tuple, report(spark, f"{data_root}/sf0.01").collect()), key=repr))
        finally:
            spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert rows[0] == rows[1] and rows[0]
