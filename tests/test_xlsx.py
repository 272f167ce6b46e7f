"""Test the XLSX reader and writer with hand-written XML, corrupt files and round trips."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loglab.sources import xlsx
from tests.sheet_files import (
    HEADERS,
    build_workbook,
    read_grid,
    build_result_workbook,
    rows_xml,
)

deterministic_settings = settings(deadline=None, database=None, derandomize=True)


def test_reads_all_cell_types():
    shared_strings = "<si><r><t>Sh</t></r><r><rPr><b/></rPr><t>ared </t></r><rPh><t>hint</t></rPh></si><si><t/></si>"
    sheet_xml = rows_xml([("b", "skipped", "a", "a")]) + (
        '<row r="3"><c r="C3" t="s"><v>0</v></c><c r="D3"><v>1</v></c></row>'
        '<row><c t="b"><v>1</v></c><c/><c t="str"><f>A1</f><v>x_x000D_y</v></c></row>'
        '<row r="7"><c r="A7" s="2"/><c r="B7"><v>5</v></c><c r="AA7"><v>5</v></c></row>'
        '<row r="9"><c r="A9" t="e"><v>#N/A</v></c><c r="C9" t="s"><v>1</v></c></row>'
    )
    content = build_workbook(
        {"first": rows_xml([("a", "b"), (1, 2)]), "wanted": sheet_xml}, shared_strings
    )
    expected = [(3, "Shared ", None), (4, "x\ry", "TRUE"), (9, "", "#N/A")]
    assert xlsx.read_sheet(content, "wanted", ["a", "b"]) == (xlsx.READABLE, expected)
    assert xlsx.read_sheet(content, "wanted", [26]) == (xlsx.READABLE, [(7, "5")])


@pytest.mark.parametrize(
    "stored, text",
    [
        ("4.0999999999999996", "4.1"),
        ("7.0", "7"),
        ("100", "100"),
        ("1E-5", "0.00001"),
        ("1.5e17", "15" + "0" * 16),
    ],
)
def test_numbers_are_formatted_as_shortest_plain_decimal(stored, text):
    assert xlsx.format_number_cell(stored) == text


def test_unreadable_files_return_matching_error_status():
    # Deliberately malformed files, mapped to their expected status.
    statuses = {
        None: xlsx.NOT_A_WORKBOOK,
        b"plain text": xlsx.NOT_A_WORKBOOK,
        build_workbook(
            {"hard": rows_xml([HEADERS, (1, 2, 3)]) + "<row>"}
        ): xlsx.NOT_A_WORKBOOK,
        build_workbook(
            {"hard": rows_xml([HEADERS]) + '<row r="3000000000"><c><v>1</v></c></row>'}
        ): xlsx.NOT_A_WORKBOOK,
        build_workbook({"hard ": rows_xml([HEADERS])}): xlsx.NO_SHEET,
        build_workbook({"hard": ""}): xlsx.NO_HEADER,
        build_workbook({"hard": rows_xml([(), HEADERS])}): xlsx.NO_HEADER,
        build_workbook(
            {"hard": rows_xml([HEADERS]).replace("<row>", '<row r="2">')}
        ): xlsx.NO_HEADER,
    }
    assert [xlsx.read_sheet(content, "hard", HEADERS) for content in statuses] == [
        (s, []) for s in statuses.values()
    ]


@deterministic_settings
@given(st.integers(min_value=0), st.binary(min_size=1, max_size=8))
def test_reading_corrupt_file_never_raises_or_returns_partial_data(position, noise):
    original = build_result_workbook((1, "HB", 4.5), (2, "GLU", "+"))
    offset = position % len(original)
    _, rows = xlsx.read_sheet(
        original[:offset] + noise + original[offset + len(noise) :], "hard", HEADERS
    )
    assert rows in ([], [(2, "1", "HB", "4.5"), (3, "2", "GLU", "+")])


@deterministic_settings
@given(st.lists(st.none() | st.text() | st.text("_x0041D\r\n\x01 <&", max_size=30)))
def test_arbitrary_text_round_trips(texts):
    texts = [*texts, "_x0041_", "_x0041\x01", "_x005F_x0041_", "\uffff"]
    content = xlsx.write_sheet('a "sheet"', [(None, "text"), *enumerate(texts)])
    expected = [(index + 2, str(index), text) for index, text in enumerate(texts)]
    assert xlsx.read_sheet(content, 'a "sheet"', [0, "text"]) == (
        xlsx.READABLE,
        expected,
    )


def test_written_files_are_deterministic_and_open_with_another_reader():
    rows = [["x"] * 28, *([i, None, " <я> "] for i in range(2000))]
    content = xlsx.write_sheet("s", rows)
    assert content == xlsx.write_sheet("s", rows)
    grid = read_grid(content)
    assert list(grid[1])[-3:] == ["Z", "AA", "AB"] and grid[2001] == {
        "A": "1999",
        "C": " <я> ",
    }
    assert xlsx.read_sheet(content, "s", [0])[1] == [
        (i + 2, str(i)) for i in range(2000)
    ]
