"""Extract URLs from free text, parse IDs from URLs and build URLs from IDs."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from paperkite.functions.text import is_non_empty, regexp_extract_or_null
from paperkite.settings import Site

CREATOR_ID = "[a-z0-9]{24}"
PROFILE_PATH = "user/profile/"


def first_url(text: Column | str) -> Column:
    """Extract the first HTTP(S) URL, up to the next whitespace, or return null if there is none."""
    return regexp_extract_or_null(text, r"(?U)https?://\S+")


def _strip_trailing_slashes(url: Column) -> Column:
    return F.rtrim(url, F.lit("/"))


def last_path_segment(url: Column | str) -> Column:
    """Return a URL's last path segment. Strips from '?' onward but does not split on '#'."""
    return F.substring_index(
        _strip_trailing_slashes(F.substring_index(url, "?", 1)), "/", -1
    )


def canonical_url(url: Column | str) -> Column:
    """Strip the query string, fragment and trailing slashes, which vary between shared links."""
    return _strip_trailing_slashes(F.regexp_extract(url, r"\A[^?#]*", 0))


def profile_id(url: Column | str) -> Column:
    """Extract the creator ID from a profile URL, or return null if there is none."""
    return regexp_extract_or_null(url, f"{PROFILE_PATH}({CREATOR_ID})", group=1)


def _build_user_url(prefix: str, user_id: Column | str) -> Column:
    return F.when(is_non_empty(user_id), F.concat(F.lit(prefix), user_id)).otherwise("")


def site_home_url(user_id: Column | str, site: Site = Site()) -> Column:
    """Build a creator's public profile URL, or return '' if the ID is null or empty."""
    return _build_user_url(f"{site.host}/{PROFILE_PATH}", user_id)


def market_home_url(user_id: Column | str, site: Site = Site()) -> Column:
    """Build a creator's marketplace URL, or return '' if the ID is null or empty."""
    return _build_user_url(
        f"{site.market_host}/solar/pre-trade/blogger-detail/", user_id
    )


def note_url(note_id: Column | str, token: Column | str, site: Site = Site()) -> Column:
    """Build the URL of a note in a feed, or return null if its ID or access token is null."""
    return F.concat(
        F.lit(f"{site.host}/explore/"), note_id, F.lit("?xsec_token="), token
    )
