"""Tests for workbook ingestion. All files, including the corrupt ones, are generated by the tests."""

import datetime as dt
import io
import json
import zipfile
from xml.sax.saxutils import escape

import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st

from lapsewise.plans.preparation import prepare_from_workbooks
from lapsewise.schemas import ACTIVITY_SCHEMA, WORKBOOKS_SCHEMA
from lapsewise.sources import workbooks, xlsx
from tests.support import activity, make_df, month, collect_sorted_rows

SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
RELATIONSHIPS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def make_workbook(rows, share_text=False):
    """Return XLSX bytes with `rows` in the first sheet, which is stored in the archive after an empty second sheet."""
    shared_strings = []

    def render_cell(cell_ref, value):
        if isinstance(value, dt.date):
            value = (value - dt.date(1899, 12, 30)).days
        if isinstance(value, bool):
            return f'<c r="{cell_ref}" t="b"><v>{int(value)}</v></c>'
        if not isinstance(value, str):
            return "" if value is None else f'<c r="{cell_ref}"><v>{value}</v></c>'
        if not share_text:
            return (
                f'<c r="{cell_ref}" t="inlineStr"><is><t>{escape(value)}</t></is></c>'
            )
        shared_strings.append(
            f"<r><t>{escape(value[:1])}</t></r><r><t>{escape(value[1:])}</t></r><rPh><t>hint</t></rPh>"
        )
        return f'<c r="{cell_ref}" t="s"><v>{len(shared_strings) - 1}</v></c>'

    def render_relationships(*relationships):
        entries = (
            f'<Relationship Id="r{i}" Type="{RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
            for i, (rel_type, target) in enumerate(relationships)
        )
        return f"<Relationships>{''.join(entries)}</Relationships>"

    column_letters = ["Y", "Z", *(f"A{letter}" for letter in "ABCDEFGHIJKLMN")]
    rows_xml = "".join(
        f'<row r="{row_no}">{"".join(render_cell(f"{letter}{row_no}", value) for letter, value in zip(column_letters, row))}</row>'
        for row_no, row in enumerate(rows, start=1)
    )
    sheets_xml = '<sheet name="data" sheetId="2" r:id="r1"/><sheet name="draft" sheetId="1" r:id="r0"/>'
    parts = {
        "_rels/.rels": render_relationships(("officeDocument", "xl/workbook.xml")),
        "xl/workbook.xml": f'<workbook xmlns="{SPREADSHEET_NS}" xmlns:r="{RELATIONSHIPS_NS}"><sheets>{sheets_xml}</sheets></workbook>',
        "xl/_rels/workbook.xml.rels": render_relationships(
            ("worksheet", "sheet1.xml"),
            ("worksheet", "/xl/sheet2.xml"),
            ("sharedStrings", "strings.xml"),
        ),
        "xl/sheet1.xml": f'<worksheet xmlns="{SPREADSHEET_NS}"><sheetData/></worksheet>',
        "xl/sheet2.xml": f'<worksheet xmlns="{SPREADSHEET_NS}"><sheetData>{rows_xml}</sheetData></worksheet>',
        "xl/strings.xml": f'<sst xmlns="{SPREADSHEET_NS}">{"".join(f"<si>{item}</si>" for item in shared_strings)}</sst>',
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as package:
        for name, text in parts.items():
            package.writestr(name, text)
    return buffer.getvalue()


def export(rows, columns=ACTIVITY_SCHEMA.names, **options):
    return make_workbook(
        [columns, *([row.get(name) for name in columns] for row in rows)], **options
    )


def ingest_workbooks(spark, *contents):
    return workbooks.ingest(
        make_df(
            spark,
            [(i, f"{i}.xlsx", content) for i, content in enumerate(contents)],
            WORKBOOKS_SCHEMA,
        )
    )


def test_rows_round_trip_with_any_column_order_and_inline_or_shared_strings(spark):
    rows = [
        activity(2**53 + 1, month(1), state=" <Hül> & 宝 ", total_ngr=-0.1),
        activity(2, month(2), qp_date=None),
    ]
    result = ingest_workbooks(
        spark,
        export(rows),
        export(rows, ["extra", *reversed(ACTIVITY_SCHEMA.names)], share_text=True),
    )
    assert collect_sorted_rows(result.rows) == [
        (file_id, row_no, *(row[name] for name in ACTIVITY_SCHEMA.names))
        for file_id in (0, 1)
        for row_no, row in enumerate(rows, start=2)
    ]


def test_type_mismatches_become_null_and_blank_rows_are_skipped(spark):
    sheet = [
        ["account_id", "activity_month", "total_ngr", "state", "remark"],
        ["1.0E1", "2024-02-30", "n/a", 7],
        [10.0, "2024-03-01", 5, ""],
        [None, "", None],
        [1.5, 45292.9, True, " "],
        [None, None, None, None, "only an unknown column"],
        [1e30, 1e30, "5", None],
        [3, "2024-3-1", None, None],
    ]
    result_df = ingest_workbooks(spark, make_workbook(sheet)).rows
    assert collect_sorted_rows(
        result_df,
        "row_no",
        "account_id",
        "activity_month",
        "total_ngr",
        "state",
        "brand_id",
    ) == [
        (2, None, None, None, None, None),
        (3, 10, month(3), 5.0, None, None),
        (5, None, month(1), None, " ", None),
        (6, None, None, None, None, None),
        (7, None, None, None, None, None),
        (8, 3, None, None, None, None),
    ]


def test_invalid_files_are_rejected_entirely(spark):
    valid_workbook = export([activity(1, month(1))])
    result = ingest_workbooks(
        spark,
        valid_workbook,
        valid_workbook[:-40],
        b"not a workbook",
        make_workbook([["account_id"], [1]]),
        export([]),
    )
    assert collect_sorted_rows(result.rows, "file_id") == [(0,)]
    reasons = dict(result.rejected.collect())
    assert sorted(reasons) == [1, 2, 3, 4]
    assert (reasons[3], reasons[4]) == (
        "missing header: activity_month",
        "no data rows",
    )


@hypothesis_settings(deadline=None, max_examples=400)
@given(st.data())
def test_corrupt_byte_never_raises_an_unexpected_error(data):
    content = bytearray(export([activity(1, month(1))], share_text=True))
    content[data.draw(st.integers(0, len(content) - 1))] = data.draw(
        st.integers(0, 255)
    )
    try:
        assert (
            len(
                xlsx.read_columns(bytes(content), ACTIVITY_SCHEMA.names, ["account_id"])
            )
            == 1
        )
    except xlsx.InvalidWorkbookError as exc:
        assert str(exc)


def test_workbook_files_are_cleaned_as_a_single_dataset(spark, tmp_path):
    first_workbook = export([activity(1, month(1)), activity(2, month(1))])
    second_workbook = export(
        [
            activity(1, month(6)),
            activity(2, month(1), brand_id="B"),
            activity(3, month(1)),
        ]
    )
    for name, content in {
        "a": first_workbook,
        "a-again": first_workbook,
        "b": second_workbook,
        "cut": first_workbook[:99],
    }.items():
        (tmp_path / f"{name}.xlsx").write_bytes(content)
    output_dir = tmp_path / "output"
    cleaned_df = prepare_from_workbooks(spark, f"{tmp_path}/*.xlsx", str(output_dir))
    assert collect_sorted_rows(cleaned_df, "account_id", "activity_frequency") == [
        (1, 1),
        (1, 2),
        (3, 1),
    ]
    assert (
        json.loads((output_dir / "raw_profile.json").read_text())[
            "distinct_rows_with_account"
        ]
        == 5
    )
    assert json.loads((output_dir / "amount_caps.json").read_text()) == {
        "total_deposit": 10,
        "total_handle": 20,
    }
    assert spark.read.parquet(str(output_dir / "rejected_files")).count() == 1
    assert spark.read.parquet(
        str(output_dir / "retention_curve")
    ).first().survival_prob == pytest.approx(0.5)
