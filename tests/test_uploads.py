"""Test sheet uploads with synthetic files and check stored uploads against a Python reference."""

import io
import re
import zipfile
from datetime import date, timedelta
from functools import cache
from xml.dom import minidom

import pytest

from paperkite.queries import streams
from paperkite.queries import uploads as queries
from paperkite.sources import sheets, uploads
from paperkite.sources.layouts import (
    AGENCY_ROSTER,
    COST_SHEET,
    ROSTER_NICKNAME_HEADERS,
    SHEET_FILES,
    SUBMISSIONS,
    UPLOAD_KINDS,
)
from tests.helpers import (
    assert_same_rows,
    collect_dicts,
    save,
    run_named_sql,
    read_stored_table,
    table,
    collect_sorted_tuples,
)
from tests.plain_python import group_by

SPREADSHEET_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
RELATIONSHIPS_NAMESPACE = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)


def build_workbook(rows, strings="", styles="", book_settings=""):
    """Build an XLSX workbook whose first tab is stored as sheet2.xml and return its bytes."""

    def build_relationships_xml(*targets):
        items = "".join(
            f'<Relationship Id="r{index}" Type="{RELATIONSHIPS_NAMESPACE}/{kind}" Target="{target}"/>'
            for index, (kind, target) in enumerate(targets)
        )
        return f"<Relationships>{items}</Relationships>"

    sheets_xml = (
        '<sheets><sheet name="b" r:id="r1"/><sheet name="a" r:id="r0"/></sheets>'
    )
    parts = {
        "_rels/.rels": build_relationships_xml(("officeDocument", "xl/workbook.xml")),
        "xl/workbook.xml": f'<workbook {SPREADSHEET_XMLNS} xmlns:r="{RELATIONSHIPS_NAMESPACE}">{book_settings}{sheets_xml}</workbook>',
        "xl/_rels/workbook.xml.rels": build_relationships_xml(
            ("worksheet", "worksheets/sheet1.xml"),
            ("worksheet", "/xl/worksheets/sheet2.xml"),
            ("sharedStrings", "sharedStrings.xml"),
            ("styles", "styles.xml"),
        ),
        "xl/worksheets/sheet1.xml": f"<worksheet {SPREADSHEET_XMLNS}><sheetData/></worksheet>",
        "xl/worksheets/sheet2.xml": f"<worksheet {SPREADSHEET_XMLNS}><sheetData>{rows}</sheetData></worksheet>",
        "xl/sharedStrings.xml": f"<sst {SPREADSHEET_XMLNS}>{strings}</sst>",
        "xl/styles.xml": f"<styleSheet {SPREADSHEET_XMLNS}>{styles}</styleSheet>",
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in parts.items():
            archive.writestr(name, text)
    return buffer.getvalue()


def make_sheet_files_df(spark, files, kind="other"):
    rows = [
        {"sheet_kind": kind, "file_name": name, "file_bytes": data}
        for name, data in files
    ]
    return table(spark, SHEET_FILES, rows)


def test_csv_encodings_are_tried_in_order(spark):
    # Synthetic data: the last file contains bytes that are invalid in every supported encoding.
    contents = [
        "名\n甲".encode("utf-8-sig"),
        "名\n甲".encode("gbk"),
        "名\n𠮷".encode("gb18030"),
    ]
    files = [
        ("a.CSV", content) for content in [*contents, "名\n甲".encode() + b"\xff\xff"]
    ]
    cells_df = sheets.extract_sheet_cells(
        sheets.decode_sheets(make_sheet_files_df(spark, files))
    )
    assert collect_sorted_tuples(
        cells_df, "file_id", "encoding", "header", "cell_text"
    ) == [
        (1, "utf-8", "名", "甲"),
        (2, "gbk", "名", "甲"),
        (3, "gb18030", "名", "𠮷"),
        (4, "utf-8-lossy", "名", "甲" + "\N{REPLACEMENT CHARACTER}" * 2),
    ]


def test_csv_parsing_preserves_cell_position_and_text(spark):
    long_text = "x" * 200_000
    text = f'\na,b,a,a\r\n 007 ,"x\r\n""y""",,1\n\n,,\nlone\rreturn,{long_text}'
    cells_df = sheets.extract_sheet_cells(
        sheets.decode_sheets(make_sheet_files_df(spark, [("a.csv", text.encode())]))
    )
    assert collect_sorted_tuples(
        cells_df, "row_num", "col_num", "header", "cell_text"
    ) == [
        (1, 1, "a", " 007 "),
        (1, 2, "b", 'x\r\n"y"'),
        (1, 4, "a_2", "1"),
        (3, 1, "a", "lone\rreturn"),
        (3, 2, "b", long_text),
    ]


def test_large_file_is_split_into_chunks(spark):
    text = "n\n" + "\n".join(map(str, range(1, 5001)))
    chunks_df = sheets.decode_sheets(
        make_sheet_files_df(spark, [("a.csv", text.encode())])
    )
    assert chunks_df.count() > 1
    rows_df = sheets.extract_sheet_rows(chunks_df, [], {"n": "n"})
    assert collect_sorted_tuples(rows_df) == [(n, str(n)) for n in range(1, 5001)]


def test_parses_all_workbook_cell_types(spark):
    strings = "<si><t>h</t></si><si><r><t>ri</t></r><r><t>ch </t></r><rPh><t>hint</t></rPh></si>"
    styles = """<numFmts><numFmt numFmtId="164" formatCode="yyyy&quot;年&quot;m"/>
        <numFmt numFmtId="165" formatCode="[Red]0.0&quot;d&quot;"/></numFmts>
        <cellStyleXfs><xf numFmtId="14"/></cellStyleXfs>
        <cellXfs><xf/><xf numFmtId="14"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs>"""
    rows = """<row><c t="s"><v>0</v></c><c t="s"><v>0</v></c><c r="AA1"><v>7</v></c></row>
        <row r="3"><c r="B3" t="s"><v>1</v></c><c><v>no header</v></c>
            <c r="AA3" t="inlineStr"><is><t> a_x000D_b</t></is></c></row>
        <row><c s="1"><v>45890.9</v></c><c s="2"><v>1</v></c><c r="AA4" s="3"><v>1.50</v></c></row>
        <row><c t="b" s="1"><v>1</v></c><c t="str"><f>A1</f><v>h</v></c><c r="AA5" s="1"/></row>"""
    files = [("a.XLSM", build_workbook(rows, strings, styles))]
    cells_df = sheets.extract_sheet_cells(
        sheets.decode_sheets(make_sheet_files_df(spark, files))
    )
    assert collect_sorted_tuples(
        cells_df, "row_num", "col_num", "header", "cell_text"
    ) == [
        (2, 2, "h_1", "rich "),
        (2, 27, "7", " a\rb"),
        (3, 1, "h", "2025-08-21"),
        (3, 2, "h_1", "1899-12-31"),
        (3, 27, "7", "1.50"),
        (4, 1, "h", "1"),
        (4, 2, "h_1", "h"),
    ]


def test_every_upload_gets_a_validation_result(spark):
    # Synthetic data: files covering the ways an upload can be malformed.
    valid_header = ",".join(COST_SHEET.headers.values()).encode()
    files = [
        ("a.v1.csv", "日期,一类账号\n1".encode()),
        ("a.v1.csv", valid_header + b"\nx\n,\ny"),
        ("a.v1.txt", b""),
        ("a", b""),
        ("a.v1.XLS", b""),
        ("empty.csv", b"\n"),
        ("quote.csv", valid_header + b'\n"x'),
        ("long.csv", b"a\n1,2"),
        ("cut.xlsx", build_workbook("")[:-30]),
        ("index.xlsx", build_workbook('<row><c t="s"><v>9</v></c></row>')),
        ("blank.xlsx", build_workbook("")),
    ]
    validation_df = uploads.get_validation_results(
        uploads.check_uploads(make_sheet_files_df(spark, files, "costs"))
    )
    assert collect_sorted_tuples(validation_df.drop("campaign_id", "sheet_kind")) == [
        (1, 1, "missing_columns", ["点评藏", "加热费用", "账号消费总金额"], 1),
        (2, 2, "ok", [], 2),
        (3, 2, "ok", [], 2),
        (4, None, "not_found", None, None),
        (5, None, "unsupported", None, None),
        *((file_id, file_id, "unreadable", None, None) for file_id in range(6, 11)),
        (11, 11, "missing_columns", list(COST_SHEET.headers.values()), 0),
    ]


def parse_csv_reference(content):
    """Return a CSV file's encoding and its cells keyed by (row, column); the header is row 0."""
    for encoding in ("utf-8", "gbk", "gb18030"):
        try:
            text = content.decode(encoding)
            break
        except UnicodeDecodeError:
            encoding, text = "utf-8-lossy", content.decode(errors="replace")
    remaining = text.removeprefix("\N{ZERO WIDTH NO-BREAK SPACE}") + "\n"
    lines, fields = [], []
    while remaining:
        match = re.match(r'(?:"((?:[^"]|"")*)"|(?!")([^,\n]*?))(,|\r?\n)', remaining)
        if not match:
            return encoding, None
        fields.append(match[2] if match[1] is None else match[1].replace('""', '"'))
        if match[3] != ",":
            lines += [fields] if fields != [""] or match[1] is not None else []
            fields = []
        remaining = remaining[match.end() :]
    if not lines or max(map(len, lines)) > len(lines[0]):
        return encoding, None
    return encoding, {
        (r, c): v for r, line in enumerate(lines) for c, v in enumerate(line, 1)
    }


def parse_workbook_reference(content):
    """Return the first sheet's cells keyed by (row, column); the header is row 0."""
    if not zipfile.is_zipfile(io.BytesIO(content)):
        return None
    archive = zipfile.ZipFile(io.BytesIO(content))

    def find_elements(part, tag):
        exists = part in archive.namelist()
        return (
            minidom.parseString(archive.read(part)).getElementsByTagName(tag)
            if exists
            else []
        )

    def get_text(node, tag):
        return "".join(
            child.data for t in node.getElementsByTagName(tag) for child in t.childNodes
        )

    first_sheet_rel_id = find_elements("xl/workbook.xml", "sheet")[0].getAttribute(
        "r:id"
    )
    relationships = find_elements("xl/_rels/workbook.xml.rels", "Relationship")
    target = next(
        rel.getAttribute("Target")
        for rel in relationships
        if rel.getAttribute("Id") == first_sheet_rel_id
    )
    shared_strings = [
        get_text(item, "t") for item in find_elements("xl/sharedStrings.xml", "si")
    ]
    format_ids = [
        style.getAttribute("numFmtId") for style in find_elements("xl/styles.xml", "xf")
    ]
    cells = {}
    for cell in find_elements("xl/" + target.removeprefix("/xl/"), "c"):
        value = get_text(cell, "v") + get_text(cell, "t")
        if cell.getAttribute("t") == "s":
            value = shared_strings[int(value)]
        elif format_ids[int(cell.getAttribute("s") or 0)] != "0":
            value = str(date(1899, 12, 30) + timedelta(int(float(value))))
        address = cell.getAttribute("r")
        if value:
            cells[int(address[1:]) - 1, ord(address[0]) - ord("A") + 1] = value
    return cells


@cache
def plain_uploads(data_dir):
    """Return every stored upload with its cells, header-keyed rows and validation result."""
    files = read_stored_table(data_dir, SHEET_FILES)
    for file in files:
        file["suffix"] = file["file_name"].lower().rpartition(".")[2]
        file["encoding"], grid = None, None
        if file["suffix"] == "csv":
            file["encoding"], grid = parse_csv_reference(file["file_bytes"])
        elif file["suffix"] in ("xlsx", "xlsm"):
            grid = parse_workbook_reference(file["file_bytes"])
        seen_headers, headers = [], {}
        for (row, column), value in sorted((grid or {}).items()):
            if row == 0:
                headers[column] = (
                    f"{value}_{seen_headers.count(value)}"
                    if value in seen_headers
                    else value
                )
                seen_headers.append(value)
        file["headers"] = None if grid is None else list(headers.values())
        file["cells"] = [
            (row, column, headers[column], value)
            for (row, column), value in (grid or {}).items()
            if row and value and column in headers
        ]
    for file in files:
        file.update(compute_expected_file_result(file, files))
    return sorted(files, key=lambda file: file["file_id"])


def compute_expected_file_result(file, files):
    source = file
    empty_result = {"read": None, "missing": None, "rows": None}
    if file["suffix"] == "xls":
        return {**empty_result, "status": "unsupported"}
    if file["suffix"] not in ("csv", "xlsx", "xlsm"):
        fallback_key = file["campaign_id"], file["file_name"].rsplit(".", 1)[0] + ".csv"
        fallback_files = [
            other
            for other in files
            if (other["campaign_id"], other["file_name"]) == fallback_key
        ]
        if not fallback_files:
            return {**empty_result, "status": "not_found"}
        source = max(fallback_files, key=lambda candidate: candidate["file_id"])
    if source["headers"] is None:
        return {**empty_result, "read": source["file_id"], "status": "unreadable"}
    layout = UPLOAD_KINDS.get(file["sheet_kind"])
    required = list(layout.headers.values()) if layout else []
    if (
        file["sheet_kind"] == "roster"
        and ROSTER_NICKNAME_HEADERS[0] in source["headers"]
    ):
        required = ["机构"]
    missing = [header for header in required if header not in source["headers"]]
    cells_by_row = group_by(source["cells"], lambda cell: cell[0])
    return {
        "read": source["file_id"],
        "read_headers": source["headers"],
        "status": "missing_columns" if missing else "ok",
        "missing": missing,
        "rows": {
            row: {cell[2]: cell[3] for cell in cells}
            for row, cells in cells_by_row.items()
        },
    }


def get_valid_files(data_dir, kind):
    files = plain_uploads(data_dir)
    return [
        file for file in files if (file["sheet_kind"], file["status"]) == (kind, "ok")
    ]


def compute_expected_rosters(data_dir):
    rosters = {
        file["campaign_id"]: (None, None, 1, []) for file in plain_uploads(data_dir)
    }
    for file in get_valid_files(data_dir, "roster"):
        header = next(
            (h for h in ROSTER_NICKNAME_HEADERS if h in file["read_headers"]), None
        )
        nicknames = {
            row[header].strip()
            for row in file["rows"].values()
            if header in row
            and (header != ROSTER_NICKNAME_HEADERS[0] or row.get("机构") == "雾桥纸鸢")
        }
        rosters[file["campaign_id"]] = (
            file["file_id"],
            header,
            int(not header),
            sorted(nicknames),
        )
    return rosters


def test_csv_cells_match_reference(spark, data_dir):
    expected = [
        (file["file_id"], row, column, file["encoding"], header, value)
        for file in plain_uploads(data_dir)
        for row, column, header, value in file["cells"]
        if file["suffix"] == "csv"
    ]
    assert_same_rows(
        collect_dicts(queries.ingest_csv_sheets(spark, data_dir)), expected
    )


def test_workbook_cells_match_reference(spark, data_dir):
    workbooks = [file for file in plain_uploads(data_dir) if file["suffix"] != "csv"]
    expected = [
        (file["file_id"], *cell) for file in workbooks for cell in file["cells"]
    ]
    assert_same_rows(
        collect_dicts(queries.ingest_workbook_sheets(spark, data_dir)), expected
    )


def test_validation_results_match_reference(spark, data_dir):
    fields = ("file_id", "campaign_id", "sheet_kind", "read", "status", "missing")
    expected = [
        (
            *(file[field] for field in fields),
            None if file["rows"] is None else len(file["rows"]),
        )
        for file in plain_uploads(data_dir)
    ]
    assert_same_rows(
        collect_dicts(queries.validate_sheet_uploads(spark, data_dir)), expected
    )


def test_rosters_match_reference(spark, data_dir):
    expected = [
        (campaign_id, *roster)
        for campaign_id, roster in compute_expected_rosters(data_dir).items()
    ]
    assert_same_rows(
        collect_dicts(queries.roster_from_uploads(spark, data_dir)), expected
    )


def test_streamed_submissions_match_reference(spark, data_dir):
    expected = [
        (file["file_id"], row_num, file["campaign_id"], *cells)
        for file in get_valid_files(data_dir, "submissions")
        for row_num, row in file["rows"].items()
        if any(cells := [row.get(header) for header in SUBMISSIONS.headers.values()])
        and file["read"] == file["file_id"]
    ]
    assert_same_rows(
        collect_dicts(streams.stream_submission_uploads(spark, data_dir)), expected
    )


def test_each_campaign_is_settled_from_its_own_files(spark, data_dir, tmp_path):
    kinds = ("submissions", "accounts")
    latest_files = {
        kind: {f["campaign_id"]: f for f in get_valid_files(data_dir, kind)}
        for kind in kinds
    }
    result_df = queries.settle_uploaded_sheets(spark, data_dir)
    output_columns = ["submission_id", "registration_id", *result_df.columns[3:]]
    expected = []
    for campaign_id in (
        latest_files["submissions"].keys() & latest_files["accounts"].keys()
    ):
        campaign_dir = tmp_path / str(campaign_id)
        for kind in kinds:
            layout = UPLOAD_KINDS[kind]
            rows = [
                {layout.row_id: row_num}
                | {name: row.get(h) for name, h in layout.headers.items()}
                for row_num, row in latest_files[kind][campaign_id]["rows"].items()
            ]
            save(campaign_dir / f"{layout.name}.parquet", layout, rows)
        _, _, all_in_agency, nicknames = compute_expected_rosters(data_dir)[campaign_id]
        members = [{"nickname": name, "agency": "雾桥纸鸢"} for name in nicknames]
        save(campaign_dir / "agency_roster.parquet", AGENCY_ROSTER, members)
        posts = run_named_sql(campaign_dir, "ranked_posts").to_pylist()
        agency_rates = {post["submission_id"]: post["agency_rate"] for post in posts}
        for row in run_named_sql(campaign_dir, "settle_payouts").to_pylist():
            if all_in_agency:
                row.update(is_mcn=1, base_reward=agency_rates[row["submission_id"]])
            expected.append((campaign_id, *(row[name] for name in output_columns)))
    assert_same_rows(collect_dicts(result_df), expected)


def test_uploaded_costs_replace_stored_entries(spark, data_dir):
    def try_parse(text, pattern, convert):
        try:
            return (
                convert(text) if re.fullmatch(pattern, text or "", re.ASCII) else None
            )
        except ValueError:
            return None

    def get_merge_key(row):
        return row[:3]

    merged = group_by(
        [(*row.values(), None) for row in read_stored_table(data_dir, COST_SHEET)],
        get_merge_key,
    )
    for file in get_valid_files(data_dir, "costs"):
        rows = []
        for cells in file["rows"].values():
            account_name, cost_date, likes, *costs = (
                cells.get(header) for header in COST_SHEET.headers.values()
            )
            values = [
                account_name,
                try_parse(cost_date, r"\d{4}-\d\d-\d\d", date.fromisoformat),
            ]
            values += [try_parse(likes, r"[+-]?\d+", int)]
            values += [try_parse(cost, r"[+-]?\d+(\.\d+)?", float) for cost in costs]
            if values != [None] * 5:
                rows.append((file["campaign_id"], *values, file["file_id"]))
        merged.update(group_by(rows, get_merge_key))
    expected = [row for rows in merged.values() for row in rows]
    assert_same_rows(
        collect_dicts(queries.merge_cost_uploads(spark, data_dir)), expected
    )


@pytest.mark.parametrize("flag, day", [("0", "1900-04-09"), ("true", "1904-04-10")])
def test_supports_1904_date_system(spark, flag, day):
    rows = '<row><c><v>1</v></c></row><row><c s="0"><v>100</v></c></row>'
    styles = '<cellXfs><xf numFmtId="14"/></cellXfs>'
    content = build_workbook(
        rows, styles=styles, book_settings=f'<workbookPr date1904="{flag}"/>'
    )
    cells_df = sheets.extract_sheet_cells(
        sheets.decode_sheets(make_sheet_files_df(spark, [("a.xlsx", content)]))
    )
    assert collect_sorted_tuples(cells_df, "cell_text") == [(day,)]
