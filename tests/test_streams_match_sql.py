"""Stream jobs drained over the archived topic equal their batch definitions."""

import pytest

from clickflow.plans import ad_clicks as AC
from helpers import assert_same, duck


def test_ad_log_quarantine_is_stored(spark, odd_dir):
    got = AC.ad_log_quarantine_job(spark, odd_dir, database="t_ad_quarantine")
    assert_same(got, duck(odd_dir), AC.AD_LOG_QUARANTINE_SQL)
