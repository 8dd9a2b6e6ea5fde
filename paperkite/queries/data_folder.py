"""Accessors for a data folder's input tables and the derived tables shared across queries."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from paperkite.plans import creators, orders, payees, payouts, promotions
from paperkite.sources import captures, layouts, tables, web_pages


@dataclass(frozen=True)
class DataFolder:
    """A folder containing each input table as a NAME.parquet file or directory."""

    spark: SparkSession
    location: str

    def path(self, layout: layouts.Layout) -> str:
        return f"{self.location}/{layout.name}.parquet"

    def table(self, layout: layouts.Layout) -> DataFrame:
        return tables.read_parquet(self.spark, self.path(layout), layout)

    def posts(self) -> DataFrame:
        return payouts.clean_posts(self.table(layouts.SUBMISSIONS))

    def roster(self) -> DataFrame:
        return self.table(layouts.AGENCY_ROSTER)

    def earnings(self) -> DataFrame:
        return payouts.compute_creator_earnings(self.posts(), self.roster())

    def post_amounts(self) -> DataFrame:
        return payouts.post_amounts(self.posts(), self.roster())

    def payees(self) -> DataFrame:
        return payees.current_payees(self.table(layouts.PAYEE_REGISTRATIONS))

    def page_heads(self) -> DataFrame:
        return captures.page_heads(self.table(layouts.API_PAGES))

    def order_sightings(self) -> DataFrame:
        pages = captures.get_accepted_pages(self.table(layouts.API_PAGES), "tasks")
        return orders.order_sightings(pages)

    def orders(self) -> DataFrame:
        return orders.get_current_orders(self.order_sightings())

    def heat_records(self) -> DataFrame:
        pages = captures.get_accepted_pages(self.table(layouts.API_PAGES), "heat")
        return captures.extract_page_records(pages, "heat")

    def promotions(self) -> DataFrame:
        return promotions.current_promotions(
            promotions.parse_promotion_snapshots(self.heat_records())
        )

    def creator_sightings(self) -> DataFrame:
        pages = self.table(layouts.API_PAGES)
        details = self.table(layouts.CREATOR_DETAILS)
        return creators.creator_sightings(pages, details)

    def creators(self) -> DataFrame:
        return creators.current_creators(self.creator_sightings())

    def notes(self) -> DataFrame:
        return web_pages.parse_note_pages(self.table(layouts.WEB_CAPTURES))
