"""The whole analysis in one job: every report over one state of the customers.

The job first stores the current record of every customer, cut down to what reports
need: one row each instead of the history.  All reports then read that copy, so
they describe the same customers even if batches land meanwhile.  Their tables go to one
new folder, which a single marker makes visible once the last one is complete.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from clientele.operators.current import latest_per_key
from clientele.operators.profile import table_shape
from clientele.plans import campaigns, distributions, inference, models, profile, reports
from clientele.plans.customers import CURRENT_ORDER, records_with_batches
from clientele.session import run_path, table_path
from clientele.sources.commit_log import EpochLog
from clientele.sources.tables import RECORD_COLUMNS, read_batches, read_campaigns, read_records, table_location

Report = Callable[[SparkSession, str], DataFrame]

REPORTS: dict[str, Report] = {
    "cleaned_profile": profile.cleaned_profile,
    "null_counts": profile.null_counts,
    "value_counts": profile.value_counts,
    "describe_numeric": profile.describe_numeric,
    "numeric_histograms": distributions.numeric_histograms,
    "spend_density": distributions.spend_density,
    "box_stats": distributions.box_stats,
    "threshold_outliers": profile.threshold_outliers,
    "enrollments_by_year": reports.enrollments_by_year,
    "rolling_enrollments": reports.rolling_enrollments,
    "income_by_country": reports.income_by_country,
    "income_age_trend": distributions.income_age_trend,
    "income_by_education": reports.income_by_education,
    "channel_share": reports.channel_share,
    "purchases_by_country": reports.purchases_by_country,
    "product_share": reports.product_share,
    "mean_wallet_share": reports.mean_wallet_share,
    "campaign_conversion": campaigns.campaign_conversion,
    "acceptor_age_histogram": distributions.acceptor_age_histogram,
    "acceptance_by_country": campaigns.acceptance_by_country,
    "campaign_rates_by_country": campaigns.campaign_rates_by_country,
    "store_driver_report": models.store_driver_report,
    "feature_elimination": models.feature_elimination,
    "store_purchases_box_by_group": distributions.store_purchases_box_by_group,
    "mean_ci": distributions.mean_ci,
    "purchase_histogram_by_country": distributions.purchase_histogram_by_country,
    "purchase_stats_by_country": reports.purchase_stats_by_country,
    "baseline_z_test": inference.baseline_z_test,
    "married_phd_fish_comparison": reports.married_phd_fish_comparison,
    "target_correlations": inference.target_correlations,
    "fish_spend_box_by_group": distributions.fish_spend_box_by_group,
}
AT_ONCE = 4                                        # reports run side by side, to keep the cluster busy


def freeze_input(records: DataFrame, batches: DataFrame, campaign_table: DataFrame, folder: str) -> None:
    """Store the current record of every customer, uncleaned, with the manifest and the campaigns."""
    current = latest_per_key(records_with_batches(records, batches), ["id"], CURRENT_ORDER,
                             columns=["id", *CURRENT_ORDER]).select(*RECORD_COLUMNS)
    for name, table in (("customer_records", current), ("record_batches", batches), ("campaigns", campaign_table)):
        table.write.parquet(table_location(folder, name))


def publish_analysis(spark: SparkSession, data_dir: str, root: str,
                     chosen: Mapping[str, Report] = REPORTS) -> DataFrame:
    """Run the reports and publish their tables together under ``root``.

    Returns report and rows for each table.  ``table_shape``, which describes the landed
    table, is always among them.  If a report fails, the job fails and readers keep
    the previous set; each run publishes a set of its own.
    """
    records = read_records(spark, data_dir)            # lists the files once, for all that follows
    frozen = run_path(spark, "analysis_input", data_dir)
    freeze_input(records, read_batches(spark, data_dir), read_campaigns(spark, data_dir), frozen)
    log = EpochLog(spark, root)
    attempt = log.new_attempt(log.next_epoch())

    def write(name: str) -> tuple[str, int]:
        table = table_shape(records, "id") if name == "table_shape" else chosen[name](spark, frozen)
        path = f"{attempt}/{name}"
        table.write.parquet(path)
        return name, spark.read.schema(table.schema).parquet(path).count()

    with ThreadPoolExecutor(AT_ONCE) as pool:
        written = list(pool.map(write, ["table_shape", *chosen]))
    log.commit(attempt)
    return spark.createDataFrame(written, "report string, rows long")


def read_report(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One table of the set published last."""
    done = EpochLog(spark, root).committed()
    if not done:
        raise LookupError(f"nothing has been published under {root}")
    return spark.read.parquet(f"{done[max(done)]}/{name}")


def full_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every report over one state of the customers; see :func:`publish_analysis`."""
    return publish_analysis(spark, data_dir, table_path(spark, "full_analysis", data_dir))
