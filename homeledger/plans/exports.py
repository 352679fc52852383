"""Writing report results as headed CSV, one folder per report."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from ..session import job_folder
from ..sources.csv_io import write_csv
from ..sources.tables import Tables, open_tables
from . import analytics as A

REPORTS: dict[str, Callable[[Tables], DataFrame]] = {
    "top_family_homes": A.top_family_homes,
    "expensive_neighborhoods": A.expensive_neighborhoods,
    "neighborhood_price_rank": A.neighborhood_price_rank,
    "high_budget_buyers": A.high_budget_buyers,
    "undervalued_homes": A.undervalued_homes,
    "priciest_per_neighborhood": A.priciest_per_neighborhood,
    "most_favorited": A.most_favorited,
    "idle_agents": A.idle_agents,
    "buyer_leads": A.buyer_leads,
    "monthly_sales_growth": A.monthly_sales_growth,
    "mortgage_history": A.mortgage_history,
}


def export_report_results(db: Tables, folder: str, reports: Sequence[str] | None = None,
                          mode: str = "overwrite") -> DataFrame:
    """Write each report to ``folder/<name>`` as headed CSV and list the rows written.

    Each report is checkpointed once, then written and counted from the same
    materialized rows, so the count is of exactly what was written.
    """
    spark = db["homes"].sparkSession
    names = list(reports) if reports is not None else list(REPORTS)
    written = []
    for name in names:
        result = REPORTS[name](db).checkpoint(eager=True)
        write_csv(result, f"{folder}/{name}", mode)
        # One small integer per report comes back to the driver.
        written.append((name, result.count()))
    return spark.createDataFrame(written, "report_name string, rows_written bigint")


def export_report_results_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return export_report_results(open_tables(spark, data_dir), job_folder(spark, "export_report_results", data_dir))
