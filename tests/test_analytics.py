import pytest

from homeledger.plans import analytics as A
from homeledger.sources.tables import open_tables

from .compare import assert_matches_sql

CASES = [
    ("expensive_neighborhoods", A.expensive_neighborhoods, A.EXPENSIVE_NEIGHBORHOODS_SQL),
    ("neighborhood_price_rank", A.neighborhood_price_rank, A.NEIGHBORHOOD_PRICE_RANK_SQL),
    ("favorite_counts", A.favorite_counts, A.FAVORITE_COUNTS_SQL),
    ("most_favorited", A.most_favorited, A.MOST_FAVORITED_SQL),
    ("idle_agents_strict", A.idle_agents_strict, A.IDLE_AGENTS_STRICT_SQL),
    ("monthly_sales_growth", A.monthly_sales_growth, A.MONTHLY_SALES_GROWTH_SQL),
    ("affordable_listings", A.affordable_listings, A.AFFORDABLE_LISTINGS_SQL),
    ("unlisted_properties", A.unlisted_properties, A.UNLISTED_PROPERTIES_SQL),
    ("property_card", A.property_card, A.PROPERTY_CARD_SQL),
    ("table_counts", A.table_counts, A.TABLE_COUNTS_SQL),
    ("agent_portfolio", A.agent_portfolio, A.AGENT_PORTFOLIO_SQL),
    ("sale_records", A.sale_records, A.SALE_RECORDS_SQL),
    ("active_listing_count", A.active_listing_count, A.ACTIVE_LISTING_COUNT_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
def test_report_matches_sql(spark, duck, name, fn, sql, folder):
    import os
    path = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_matches_sql(fn(open_tables(spark, path)), duck(path), sql)


@pytest.mark.parametrize("name,fn,sql", [
    ("monthly_sales_growth", A.monthly_sales_growth, A.MONTHLY_SALES_GROWTH_SQL),
    ("expensive_neighborhoods", A.expensive_neighborhoods, A.EXPENSIVE_NEIGHBORHOODS_SQL),
    ("most_favorited", A.most_favorited, A.MOST_FAVORITED_SQL),
], ids=lambda v: v if isinstance(v, str) else "")
def test_ordered_reports_keep_their_order(spark, duck, name, fn, sql):
    import os
    path = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    assert_matches_sql(fn(open_tables(spark, path)), duck(path), sql, ordered=True)


@pytest.mark.parametrize("k", [3, 25])
def test_affordable_listings_for_larger_k(spark, duck, k):
    import os
    path = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    sql = A.AFFORDABLE_LISTINGS_SQL.replace("WHERE rn <= 1", f"WHERE rn <= {k}")
    assert sql != A.AFFORDABLE_LISTINGS_SQL
    assert_matches_sql(A.affordable_listings(open_tables(spark, path), k=k), duck(path), sql)
