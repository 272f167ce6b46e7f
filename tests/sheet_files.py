"""Independent XLSX reader and writer used to verify the library's own codec."""

import io
import re
import zipfile
from datetime import datetime
from xml.dom import minidom
from xml.sax.saxutils import escape

import numpy as np

HEADERS = ("Код пациента", "Анализ", "Значение")
SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
RELATIONSHIPS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def build_workbook(sheets, shared_strings=""):
    """Build XLSX bytes from the raw XML of each sheet's rows and the shared strings."""

    def build_relationships_xml(*targets):
        entries = (
            f'<Relationship Id="r{i}" Type="{RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
            for i, (rel_type, target) in enumerate(targets)
        )
        return f"<Relationships>{''.join(entries)}</Relationships>"

    sheets_xml = "".join(
        f'<sheet name="{name}" r:id="r{i}"/>' for i, name in enumerate(sheets)
    )
    sheet_rels = [("worksheet", f"/xl/part{i}.xml") for i in range(len(sheets))]
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        archive.writestr(
            "_rels/.rels",
            build_relationships_xml(("officeDocument", "xl/workbook.xml")),
        )
        workbook = f'<workbook xmlns="{SPREADSHEET_NS}" xmlns:r="{RELATIONSHIPS_NS}"><sheets>{sheets_xml}</sheets></workbook>'
        archive.writestr("xl/workbook.xml", workbook)
        archive.writestr(
            "xl/_rels/workbook.xml.rels",
            build_relationships_xml(
                *sheet_rels, ("sharedStrings", "sharedStrings.xml")
            ),
        )
        archive.writestr(
            "xl/sharedStrings.xml",
            f'<sst xmlns="{SPREADSHEET_NS}">{shared_strings}</sst>',
        )
        for i, rows in enumerate(sheets.values()):
            archive.writestr(
                f"xl/part{i}.xml",
                f'<worksheet xmlns="{SPREADSHEET_NS}"><sheetData>{rows}</sheetData></worksheet>',
            )
    return buffer.getvalue()


def rows_xml(rows):
    def build_cell_xml(value):
        if isinstance(value, str):
            return f'<c t="inlineStr"><is><t>{escape(value)}</t></is></c>'
        return "<c/>" if value is None else f"<c><v>{value}</v></c>"

    return "".join(f"<row>{''.join(map(build_cell_xml, row))}</row>" for row in rows)


def build_result_workbook(*rows):
    return build_workbook({"hard": rows_xml([HEADERS, *rows])})


def make_workbook_row(workbook_id, content, name=None, received=datetime(2024, 1, 15)):
    """Build a `lab_workbooks` row."""
    return workbook_id, name or f"clinic/{workbook_id}.xlsx", received, content


def read_grid(content, sheet_name=None):
    """Read a sheet (the first by default) as {row number: {column letters: text}}, or return None if it is missing."""
    archive = zipfile.ZipFile(io.BytesIO(content or b""))

    def find_elements(part, tag):
        return (
            minidom.parseString(archive.read(part)).getElementsByTagName(tag)
            if part in archive.namelist()
            else []
        )

    def get_text(node, tag):
        return "".join(
            child.data
            for element in node.getElementsByTagName(tag)
            for child in element.childNodes
        )

    rels = find_elements("xl/_rels/workbook.xml.rels", "Relationship")
    targets = {
        rel.getAttribute("Id"): rel.getAttribute("Target").removeprefix("/xl/")
        for rel in rels
    }
    sheets = [
        s
        for s in find_elements("xl/workbook.xml", "sheet")
        if sheet_name in (None, s.getAttribute("name"))
    ]
    if not sheets:
        return None
    shared_strings = [
        get_text(item, "t") for item in find_elements("xl/sharedStrings.xml", "si")
    ]
    grid = {}
    for row_number, row in enumerate(
        find_elements("xl/" + targets[sheets[0].getAttribute("r:id")], "row"), 1
    ):
        cells = grid[int(row.getAttribute("r") or row_number)] = {}
        for position, cell in enumerate(row.getElementsByTagName("c")):
            column = re.sub(r"\d", "", cell.getAttribute("r")) or chr(65 + position)
            raw_value = get_text(cell, "v")
            if cell.getAttribute("t") == "inlineStr":
                cells[column] = get_text(cell, "t")
            elif cell.getAttribute("t") == "s":
                cells[column] = shared_strings[int(raw_value)]
            elif raw_value:
                cells[column] = np.format_float_positional(float(raw_value), trim="-")
    return grid


def read_results(content):
    """Return a delivered file's parse status and its `(row number, patient cell, code, value)` rows."""
    try:
        grid = read_grid(content, "hard")
    except zipfile.BadZipFile:
        return "not_a_workbook", []
    if grid is None:
        return "no_sheet", []
    header_row = grid.pop(1, {})
    if not set(HEADERS) <= set(header_row.values()):
        return "no_header", []
    columns = [
        min(column for column in header_row if header_row[column] == header)
        for header in HEADERS
    ]
    rows = [
        (row_number, *map(cells.get, columns))
        for row_number, cells in grid.items()
        if cells.keys() & columns
    ]
    return "readable", rows


def has_bad_id(row):
    return row[1] is not None and not re.fullmatch("[0-9]{1,18}", row[1])


def cast_result_row(row):
    row_number, patient_id, code, value = row
    return row_number, None if patient_id is None else int(patient_id), code, value
