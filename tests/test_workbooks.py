"""Tests for reading Excel exports. All workbooks built here, including corrupt ones, are synthetic."""

import html
import io
import re
import zipfile
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from tests.odd_tables import AS_OF, hours
from tests.support import read_output, to_pandas, collect_sorted_rows, utc, write_tables
from tillcast import cli
from tillcast.jobs import single_site
from tillcast.plans import history, sales
from tillcast.sources.inputs import Inputs

ROW_SCHEMA = """file_name string, row_no int,
         receipt_no bigint, date_text string, apd string, price double, remark string"""
MAIN_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
RELATIONSHIPS_NAMESPACE = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)


def make_workbook(rows_xml: str, shared_strings_xml: str = "") -> bytes:
    """Build an XLSX workbook whose first tab is stored as ``sheet2.xml``."""

    def make_relationships(**targets: tuple[str, str]) -> str:
        items = (
            f'<Relationship Id="{i}" Type="{RELATIONSHIPS_NAMESPACE}/{k}" Target="{t}"/>'
            for i, (k, t) in targets.items()
        )
        return f"<Relationships>{''.join(items)}</Relationships>"

    sheets_xml = (
        '<sheet name="Z" sheetId="9" r:id="b"/><sheet name="A" sheetId="1" r:id="a"/>'
    )
    parts = {
        "_rels/.rels": make_relationships(a=("officeDocument", "xl/workbook.xml")),
        "xl/workbook.xml": f'<workbook {MAIN_XMLNS} xmlns:r="{RELATIONSHIPS_NAMESPACE}"><sheets>{sheets_xml}</sheets></workbook>',
        "xl/_rels/workbook.xml.rels": make_relationships(
            a=("worksheet", "worksheets/sheet1.xml"),
            b=("worksheet", "/xl/worksheets/sheet2.xml"),
            c=("sharedStrings", "strings.xml"),
        ),
        "xl/strings.xml": f"<sst {MAIN_XMLNS}>{shared_strings_xml}</sst>",
        "xl/worksheets/sheet1.xml": "never read",
        "xl/worksheets/sheet2.xml": f"<worksheet {MAIN_XMLNS}><sheetData>{rows_xml}</sheetData></worksheet>",
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, xml in parts.items():
            archive.writestr(name, xml)
    return buffer.getvalue()


def make_text_cells(*values: str) -> str:
    return "".join(f'<c t="inlineStr"><is><t>{value}</t></is></c>' for value in values)


@pytest.fixture(scope="module")
def sample_files(sample_dir) -> dict[str, bytes]:
    table = pq.read_table(f"{sample_dir}/export_workbooks.parquet").to_pydict()
    return dict(zip(table["file_name"], table["file_bytes"]))


def test_builds_single_site_training_table_from_raw_files(spark, tmp_path):
    transactions = [
        ("5/1/2025, 3:10:00 AM", "JA-01", 5),
        ("5/8/2025, 3:58:00 AM", "WEB", 26),
        ("5/8/2025, 3:30:00 AM", "RAJA", 5),
        ("5/9/2025, 9:00:00 AM", "JA-01", 5),
    ]
    rows = [make_text_cells(" Date ", " APD ", " Price ")]
    rows += [
        f"{make_text_cells(sold_at, location)}<c><v>{price}</v></c>"
        for sold_at, location, price in transactions
    ]
    (tmp_path / "Details.xlsx").write_bytes(
        make_workbook("".join(f"<row>{r}</row>" for r in rows))
    )
    (tmp_path / "trends.csv").write_text(
        "times,trend\n2025-04-27,40\n2025-05-04,60\n2025-05-11,9"
    )
    for name, header, values in (
        ("weather", "temp_vals,precip_vals", "7.5,0.0"),
        ("promotions", "si_promo,pr_promo,ha_promo", "False,True,False"),
        ("opening_hours", "k_open,g_open", "True,False"),
        ("construction", "const", "False"),
    ):
        timestamps = hours(datetime(2025, 5, 1), 170 if name == "weather" else 300)
        lines = [f"times,{header}", *(f"{hour},{values}" for hour in timestamps)]
        (tmp_path / f"{name}.csv").write_text("\n".join(lines))

    training_df = single_site.training_table(
        Inputs(spark, str(tmp_path)), f"{tmp_path}/out", "^ja|web"
    )
    assert collect_sorted_rows(
        training_df.select("times", "sales", "trend", "pr_promo", "temp_roll168")
    ) == [
        (utc("2025-05-08 00:00"), 1, 60, 1, 7.5),
        (utc("2025-05-08 01:00"), 2, 60, 1, 7.5),
    ]


def test_all_columns_flag_includes_extra_columns_in_deduplication(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(cli, "build_session", lambda: spark)

    def make_export(extra_headers: list[str], *rows: str) -> bytes:
        sale_cells = (
            f"{make_text_cells('1/2/2025, 1:30:00 PM', 'JA-01')}<c><v>9</v></c>"
        )
        sheet_rows = [
            make_text_cells("Date", "APD", "Price", *extra_headers),
            *(sale_cells + cells for cells in rows),
        ]
        return make_workbook("".join(f"<row>{row}</row>" for row in sheet_rows))

    two_cell = "<c><v>2</v></c>"
    minus_one_cell = "<c><v>-1</v></c>"
    exports = [
        make_export([], ""),
        make_export([" Seat "], "", minus_one_cell, two_cell, "<c><v>3</v></c>"),
        make_export(
            ["Channel", "Seat"],
            f"{make_text_cells('')}<c><v>2.0</v></c>",
            make_text_cells("web") + two_cell,
        ),
    ]
    files = [
        (f"Details {index}", AS_OF, content) for index, content in enumerate(exports)
    ]
    input_dir = write_tables(
        tmp_path / "in",
        {"export_workbooks": files, "sites": [(1, "ja", None, None, None)]},
    )
    for options, units in (([], 1), (["--all-columns"], 4)):
        cli.main(
            [
                "workbook-demand",
                "--input",
                input_dir,
                "--output",
                f"{tmp_path}/out",
                *options,
            ]
        )
        assert collect_sorted_rows(
            read_output(spark, f"{tmp_path}/out/hourly_demand")
        ) == [(1, utc("2025-01-02 11:00"), units)]
