import os

import pytest

from homeledger.plans import trends as TR
from homeledger.sources.tables import open_tables

from .compare import assert_matches_sql


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_trends_match_sql(spark, duck, folder):
    path = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    db = open_tables(spark, path)
    assert_matches_sql(TR.listing_funnel_by_month(db), duck(path), TR.LISTING_FUNNEL_BY_MONTH_SQL)
    assert_matches_sql(TR.neighborhood_sale_price_trend(db), duck(path), TR.NEIGHBORHOOD_SALE_PRICE_TREND_SQL)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_agent_workload_matches_sql(spark, duck, folder):
    path = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_matches_sql(TR.agent_workload_balance(open_tables(spark, path)), duck(path), TR.AGENT_WORKLOAD_BALANCE_SQL)
