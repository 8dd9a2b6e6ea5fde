"""Input table schemas and their column-to-spreadsheet-header mappings."""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace, replace


@dataclass(frozen=True)
class Layout:
    """Schema definition of an input table.

    ``headers`` maps column names to the headers of the source sheet, and ``row_id`` names the
    column that records row order.
    """

    name: str
    types: Mapping[str, str]
    headers: Mapping[str, str] = field(default_factory=dict)
    row_id: str | None = None

    @property
    def schema(self) -> str:
        return ", ".join(
            f"{column} {data_type}" for column, data_type in self.types.items()
        )

    def narrowed_to(self, *columns: str) -> "Layout":
        """Return a copy of the layout with only the given columns, for jobs that need a subset."""
        return replace(
            self,
            types={column: self.types[column] for column in columns},
            headers={
                column: self.headers[column]
                for column in columns
                if column in self.headers
            },
        )


def _texts(*columns: str) -> dict[str, str]:
    return dict.fromkeys(columns, "string")


# Headers of the form creators use to submit a post. The last three engagement counts have the same
# headers as the first three, and get a numeric suffix when the sheet is read.
_SUBMISSION_HEADERS = {
    "submitter": "提交者（自动）",
    "submission_time": "提交时间（自动）",
    "nickname": "平台名称（必填）",
    "fans": "粉丝量（必填）",
    "note_url": "视频链接（必填）",
    "like_number": "点赞",
    "collect_number": "收藏",
    "comment_number": "评论",
    "douyin_name": "抖音名称（必填）",
    "douyin_url": "抖音链接",
    "like_number_1": "点赞_1",
    "collect_1": "收藏_1",
    "comment_1": "评论_1",
}

# Headers of the form creators use to register their payment details.
_REGISTRATION_HEADERS = {
    "red_id": "平台ID（必填）",
    "nickname": "平台账号（有几个账号就需要填几份登记链接）（必填）",
    "cloud_name": "云账户绑定姓名（必填）",
    "cloud_phone": "云账户绑定电话（必填）",
    "cloud_bank_number": "云账户绑定银行卡号（必填）",
    "cloud_id_number": "云账户绑定身份证号码（必填）",
    "submitted_at": "提交时间（自动）",
}

# Accepted headers for a roster's nickname column, in priority order. A roster with the first one
# is an export of the registration form, which lists the creators of all agencies.
ROSTER_NICKNAME_HEADERS = (
    "平台账号（有几个账号就需要填几份登记链接）（必填）",
    "nickname",
    "平台账号",
    "平台名称",
    "账号昵称",
    "昵称",
    "账号名称",
)
ROSTER_AGENCY_HEADER = "机构"

SUBMISSIONS = Layout(
    "submissions",
    {
        "submission_id": "bigint",
        "campaign_id": "bigint",
        **_texts(*_SUBMISSION_HEADERS),
    },
    _SUBMISSION_HEADERS,
    row_id="submission_id",
)
PAYEE_REGISTRATIONS = Layout(
    "payee_registrations",
    {"registration_id": "bigint", **_texts(*_REGISTRATION_HEADERS)},
    _REGISTRATION_HEADERS,
    row_id="registration_id",
)
AGENCY_ROSTER = Layout("agency_roster", _texts("nickname", "agency"))
PUBLISHED_POSTS = Layout(
    "published_posts",
    {
        "campaign_id": "bigint",
        "account_name": "string",
        "fans": "string",
        "likes": "bigint",
        "post_link": "string",
    },
    {
        "account_name": "平台名称",
        "fans": "粉丝量",
        "likes": "点赞",
        "post_link": "发布链接",
    },
)
COST_SHEET = Layout(
    "cost_sheet",
    {
        "campaign_id": "bigint",
        "account_name": "string",
        "cost_date": "date",
        "likes": "bigint",
        "cost": "double",
        "total_cost": "double",
    },
    {
        "account_name": "一类账号",
        "cost_date": "日期",
        "likes": "点评藏",
        "cost": "加热费用",
        "total_cost": "账号消费总金额",
    },
)
CAMPAIGNS = Layout(
    "campaigns",
    {
        "campaign_id": "bigint",
        **_texts("brand_id", "brand_name", "product_name", "keywords"),
        "publish_start": "date",
        "publish_end": "date",
        **_texts("invite_content", "contact_info"),
    },
)
RATE_CARDS = Layout(
    "rate_cards", {**_texts("card", "basis"), "threshold": "double", "reward": "bigint"}
)
LINK_LINES = Layout(
    "link_lines",
    {"line_id": "bigint", "campaign_id": "bigint", **_texts("list_kind", "line_text")},
    row_id="line_id",
)
SHEET_FILES = Layout(
    "sheet_files",
    {
        "file_id": "bigint",
        "campaign_id": "bigint",
        **_texts("sheet_kind", "file_name"),
        "file_bytes": "binary",
    },
    row_id="file_id",
)
API_PAGES = Layout(
    "api_pages",
    {
        "capture_id": "bigint",
        "endpoint": "string",
        "page_num": "int",
        "fetched_at": "timestamp_ntz",
        "body": "string",
    },
)
CREATOR_DETAILS = Layout(
    "creator_details",
    {
        "detail_id": "bigint",
        "user_id": "string",
        "fetched_at": "timestamp_ntz",
        "body": "string",
    },
    row_id="detail_id",
)
WEB_CAPTURES = Layout(
    "web_captures",
    {
        "fetch_id": "bigint",
        "url": "string",
        "fetched_at": "timestamp_ntz",
        **_texts("fetch_status", "html"),
    },
    row_id="fetch_id",
)
# Scheduled fetches of newly published notes.
WATCH_CAPTURES = replace(WEB_CAPTURES, name="watch_captures")

# Target table for each kind of uploaded sheet. Rosters are omitted: they have no fixed headers.
UPLOAD_KINDS = {
    "submissions": SUBMISSIONS,
    "accounts": PAYEE_REGISTRATIONS,
    "costs": COST_SHEET,
}
