"""Loading the control tables that stand in for catalogs and servers.

`source_catalog` lists sources, `listing_pages` holds every fetch of a
directory page, `remote_files` every logged download attempt (with its body)
and `run_requests` the runs users ask for.  Helpers here deduplicate the
logged-twice rows without ever shuffling file bodies.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.functions import names as N


@dataclass
class Tables:
    """Lazy handles on the control tables of one folder."""

    spark: SparkSession
    base: str

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.base.rstrip('/')}/{name}.parquet")

    @property
    def source_catalog(self) -> DataFrame:
        return self.table("source_catalog")

    @property
    def listing_pages(self) -> DataFrame:
        return self.table("listing_pages")

    @property
    def remote_files(self) -> DataFrame:
        return self.table("remote_files")

    @property
    def run_requests(self) -> DataFrame:
        return self.table("run_requests")


def catalog_sources(catalog: DataFrame) -> DataFrame:
    """Catalog rows with the URL trimmed and its kind: source_id, dataset, url, role, kind."""
    url = N.strip_blanks("url")
    return catalog.select(
        "source_id",
        "dataset",
        url.alias("url"),
        "role",
        N.source_kind(url).alias("kind"),
    )


def requests_once(run_requests: DataFrame) -> DataFrame:
    """One row per run_id (repeated rows are copies)."""
    return run_requests.dropDuplicates(["run_id"])


def page_fetches(listing_pages: DataFrame) -> DataFrame:
    """One row per distinct fetch (page_url, fetched_at); copies removed."""
    return listing_pages.dropDuplicates(["page_url", "fetched_at"])


def page_captures(listing_pages: DataFrame) -> DataFrame:
    """Distinct status-200 (page_url, content_type, body) captures with their first fetch time."""
    return (
        listing_pages.filter(F.col("status") == 200)
        .groupBy("page_url", "content_type", "body")
        .agg(F.min("fetched_at").alias("captured_at"), F.countDistinct("fetched_at").alias("n_fetches"))
    )
