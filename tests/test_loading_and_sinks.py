"""Jobs that write managed tables, relational tables or text folders."""

import os
from clickflow.plans import page_flow as PF
from helpers import assert_same, duck


def _without_task(df):
    return df.drop("task_id")


def test_conversion_report_lines_written(spark, sf_dir, tmp_path):
    out = str(tmp_path / "report")
    got = PF.conversion_report_lines_job(spark, sf_dir, output=out)
    assert_same(got, duck(sf_dir), PF.CONVERSION_REPORT_LINES_SQL)
    assert any(f.startswith("part-") for f in os.listdir(out))


def test_action_time_is_utc_in_any_session_zone(spark):
    from clickflow.functions.actions import action_ms

    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        # 02:30 does not exist in New York on 2026-03-08; as UTC it does.
        df = spark.createDataFrame(
            [("2026-03-08 02:30:00",), ("2026-11-01 01:30:00",), ("2026-02-30 00:00:00",),
             ("2026-03-01 24:00:00",), ("2026-03-01T00:00:00",), ("2026-03-01 00:00:00\n",), (" ",), (None,)],
            "action_time string",
        )
        got = [r[0] for r in df.select(action_ms()).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert got == [1772937000000, 1793496600000, None, None, None, None, None, None]
