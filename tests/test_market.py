import os

import numpy as np
import pytest

from homeledger.plans import market as M
from homeledger.sources.tables import open_tables

from .compare import assert_matches_sql

CASES = [
    ("price_outliers", M.price_outliers, M.PRICE_OUTLIERS_SQL),
    ("sale_reconciliation", M.sale_reconciliation, M.SALE_RECONCILIATION_SQL),
    ("neighborhood_scorecard", M.neighborhood_scorecard, M.NEIGHBORHOOD_SCORECARD_SQL),
    ("agent_leaderboard", M.agent_leaderboard, M.AGENT_LEADERBOARD_SQL),
    ("buyer_match_digest", M.buyer_match_digest, M.BUYER_MATCH_DIGEST_SQL),
    ("days_on_market", M.days_on_market, M.DAYS_ON_MARKET_SQL),
    ("mortgage_ltv_report", M.mortgage_ltv_report, M.MORTGAGE_LTV_REPORT_SQL),
    ("sales_by_agent_month", M.sales_by_agent_month, M.SALES_BY_AGENT_MONTH_SQL),
    ("resale_history", M.resale_history, M.RESALE_HISTORY_SQL),
    ("price_per_sqft_by_neighborhood", M.price_per_sqft_by_neighborhood, M.PRICE_PER_SQFT_BY_NEIGHBORHOOD_SQL),
    ("inspection_to_sale_conversion", M.inspection_to_sale_conversion, M.INSPECTION_TO_SALE_CONVERSION_SQL),
    ("favorite_to_sale_conversion", M.favorite_to_sale_conversion, M.FAVORITE_TO_SALE_CONVERSION_SQL),
    ("one_active_listing_violations", M.one_active_listing_violations, M.ONE_ACTIVE_LISTING_VIOLATIONS_SQL),
    ("request_arrival_lag", M.request_arrival_lag, M.REQUEST_ARRIVAL_LAG_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, duck, name, fn, sql, folder):
    path = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_matches_sql(fn(open_tables(spark, path)), duck(path), sql)


def test_repeat_sales_index_matches_dense_least_squares(spark, duck):
    path = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    got = {r["month"]: (r["index_value"], r["n_pairs"]) for r in M.repeat_sales_price_index(open_tables(spark, path)).collect()}
    pairs = M.repeat_sales_pairs(open_tables(spark, path)).collect()
    months = sorted({p["m0"] for p in pairs} | {p["m1"] for p in pairs})
    idx = {m: i for i, m in enumerate(months)}
    x = np.zeros((len(pairs), len(months)))
    y = np.array([p["y"] for p in pairs])
    for r, p in enumerate(pairs):
        x[r, idx[p["m1"]]] += 1
        x[r, idx[p["m0"]]] -= 1
    b = np.zeros(len(months))
    b[1:] = np.linalg.lstsq(x[:, 1:], y, rcond=None)[0]
    assert len(got) == len(months)
    for m, i in idx.items():
        assert abs(got[m][0] - 100 * np.exp(b[i])) < 1e-6 * max(1.0, got[m][0])
    assert got[months[0]][0] == pytest.approx(100.0)


def test_price_outliers_with_another_factor(spark, duck):
    path = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    sql = M.PRICE_OUTLIERS_SQL.replace("med.med * 3", "med.med * 2").replace("med.med / 3", "med.med / 2")
    assert_matches_sql(M.price_outliers(open_tables(spark, path), factor=2.0), duck(path), sql)
