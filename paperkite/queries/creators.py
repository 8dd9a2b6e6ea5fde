"""Queries for the creator catalogue."""

from pyspark.sql import DataFrame, SparkSession

from paperkite.jobs.merges import merge_creators, merge_price_history
from paperkite.plans import creators
from paperkite.queries.data_folder import DataFolder
from paperkite.session import new_scratch_folder
from paperkite.sources.layouts import API_PAGES, CREATOR_DETAILS, LINK_LINES

DEFAULT_SEARCH = creators.CreatorSearchCriteria(
    keyword="探店 cos", picture_price=(None, 1500), video_price=(None, 1500)
)


def build_creator_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one catalogue row per creator from the accepted pages of all searches.

    Use :func:`paperkite.jobs.exports.build_creator_catalogue` to export the rows as workbooks.
    """
    return creators.build_catalogue(DataFolder(spark, data_dir).table(API_PAGES))


def lookup_creator_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalogue row for each profile link in the lookup lists.

    Use :func:`paperkite.jobs.exports.lookup_creator_profiles` to export the rows as workbooks.
    """
    data = DataFolder(spark, data_dir)
    return creators.resolve_profile_links(
        data.table(LINK_LINES), data.table(CREATOR_DETAILS)
    )


def upsert_creator_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest record for each creator and return the master table."""
    data = DataFolder(spark, data_dir)
    location = new_scratch_folder(spark, "creators")
    return merge_creators(
        spark, data.path(API_PAGES), data.path(CREATOR_DETAILS), location
    )


def creator_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persist and return the effective-dated history of each creator's list prices."""
    data = DataFolder(spark, data_dir)
    location = new_scratch_folder(spark, "price-history")
    return merge_price_history(
        spark, data.path(API_PAGES), data.path(CREATOR_DETAILS), location
    )


def search_creators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return creators matching the default keyword and price filters, highest read count first.

    Use :func:`paperkite.jobs.exports.shortlist_creators` for custom search criteria.
    """
    return creators.search_creators(
        DataFolder(spark, data_dir).creators(), DEFAULT_SEARCH
    )


def top_creators_by_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 creators by read count in each content category."""
    return creators.get_top_creators(DataFolder(spark, data_dir).creators())
