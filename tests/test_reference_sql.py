"""Each query against its reference SQL, on the sf0.01 tables and on the odd tables."""

from __future__ import annotations

import pytest

from docland.plans import  loads, mailings
from tests.oracle import assert_same_rows, duck


def test_enrich_join_is_salted_when_adaptive_skew_handling_is_off(spark, sf001):
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "false")
    try:
        df = mailings.mailing_campaign_enrich(spark, sf001)
        assert "_salt" in df._jdf.queryExecution().optimizedPlan().toString()
        assert_same_rows(df, duck(sf001), mailings.MAILING_CAMPAIGN_ENRICH_SQL)
    finally:
        spark.conf.unset("spark.sql.adaptive.skewJoin.enabled")
