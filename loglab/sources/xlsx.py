"""Read and write the cell values of a single .xlsx file. Spark tasks call this once per file."""

from __future__ import annotations

import hashlib
import io
import posixpath
import re
import zipfile
from collections.abc import Iterable, Iterator, Sequence
from decimal import Decimal
from functools import lru_cache
from itertools import count
from xml.etree import ElementTree
from xml.sax.saxutils import escape, quoteattr

READABLE = "readable"
NOT_A_WORKBOOK = "not_a_workbook"
NO_SHEET = "no_sheet"
NO_HEADER = "no_header"

# A sheet has 1,048,576 rows, and the first holds the headers.
MAX_DATA_ROWS = 1_048_575
_CHUNK_BYTES = 16_384

# The checksum is stored as the ZIP comment: this prefix followed by a SHA-256 hex digest.
_CHECKSUM_PREFIX = b"loglab export "
CHECKSUM_BYTES = len(_CHECKSUM_PREFIX) + 64

# Namespaces and media types of the Office Open XML format.
_SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
_PACKAGE_NS = "http://schemas.openxmlformats.org/package/2006"
_MEDIA_TYPE = "application/vnd.openxmlformats-officedocument.spreadsheetml"

# Characters that XML cannot represent are escaped as _xHHHH_.
_ESCAPED_CHAR_PATTERN = re.compile(r"_x((?![dD][89a-fA-F])[0-9a-fA-F]{4})_")
_NEEDS_ESCAPE_PATTERN = re.compile(
    r"[\x00-\x08\x0b-\x1f\ufffe\uffff]|_(?=x[0-9a-fA-F]{4})"
)


def read_sheet(
    content: bytes | None, sheet: str, columns: Sequence[str | int]
) -> tuple[str, list[tuple]]:
    """Return a file's status and, if it is readable, its rows as `(row number, *cell strings)`.

    Columns are selected by their header in row 1 (the leftmost, if duplicated) or by 0-based
    position. Rows in which all selected cells are empty are skipped.
    """
    try:
        with zipfile.ZipFile(io.BytesIO(content or b"")) as package:
            sheet_part, shared_strings = _open_sheet(package, sheet)
            if sheet_part is None:
                return NO_SHEET, []
            with package.open(sheet_part) as xml:
                return _select_columns(_iter_sheet_rows(xml, shared_strings), columns)
    except MemoryError:
        raise
    except Exception:
        # The content is already in memory, so any other error means the file is malformed.
        return NOT_A_WORKBOOK, []


def format_number_cell(raw_value: str) -> str:
    """The shortest plain decimal for a number cell: `4.0999999999999996` is `4.1`, `7.0` is `7`."""
    text = repr(float(raw_value))
    return format(Decimal(text), "f") if "e" in text else text.removesuffix(".0")


def write_sheet(sheet: str, rows: Iterable[Sequence[str | int | None]]) -> bytes:
    """Serialize rows to a single-sheet workbook. Integers become numeric cells and nulls become empty cells.

    The output is deterministic, so a retried task writes a byte-identical file.
    """
    buffer = io.BytesIO()
    get_prefixes = lru_cache(None)(_cell_tag_prefixes)
    get_text_suffix = lru_cache(4096)(_text_cell_suffix)
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED, compresslevel=1) as package:
        for name, xml in _package_parts(sheet).items():
            with package.open(name, "w") as part:
                part.write(xml.encode())
        with io.TextIOWrapper(
            package.open("xl/worksheets/sheet1.xml", "w"), "utf-8", newline=""
        ) as part:
            part.write(f'<worksheet xmlns="{_SPREADSHEET_NS}"><sheetData>')
            for row_no, row in zip(map(str, count(1)), rows):
                cells = [
                    (
                        f'{prefix}{row_no}"><v>{value}</v></c>'
                        if isinstance(value, int)
                        else f'{prefix}{row_no}"{get_text_suffix(value)}</c>'
                    )
                    for prefix, value in zip(get_prefixes(len(row)), row)
                    if value is not None
                ]
                part.write(f'<row r="{row_no}">{"".join(cells)}</row>')
            part.write("</sheetData></worksheet>")
    return buffer.getvalue()


def add_checksum(content: bytes, name: str) -> bytes:
    """Append a checksum of the content and file name to a workbook produced by `write_sheet`."""
    # The last two bytes hold the length of the ZIP comment.
    package = content[:-2]
    digest = hashlib.sha256(name.encode() + package).hexdigest().encode()
    return package + CHECKSUM_BYTES.to_bytes(2, "little") + _CHECKSUM_PREFIX + digest


def has_valid_checksum(content: bytes, name: str) -> bool:
    """Return whether a file's content and name match the checksum written by `add_checksum`."""
    return content == add_checksum(content[:-CHECKSUM_BYTES], name)


def _read_relationships(package: zipfile.ZipFile, part: str) -> dict[str, str]:
    """Return a part's relationship targets, keyed by both relationship ID and type."""
    folder, name = posixpath.split(part)
    targets = {}
    for rel in ElementTree.fromstring(
        package.read(posixpath.join(folder, "_rels", f"{name}.rels"))
    ):
        target = posixpath.normpath(
            posixpath.join(folder, rel.attrib["Target"])
        ).lstrip("/")
        targets[rel.attrib["Id"]] = targets[posixpath.basename(rel.attrib["Type"])] = (
            target
        )
    return targets


def _open_sheet(package: zipfile.ZipFile, sheet: str) -> tuple[str | None, list[str]]:
    """Return the named sheet's part path and the shared strings, or `(None, [])` if the sheet is missing."""
    workbook_part = _read_relationships(package, "")["officeDocument"]
    rels = _read_relationships(package, workbook_part)
    for entry in ElementTree.fromstring(package.read(workbook_part)).iterfind(
        "{*}sheets/{*}sheet"
    ):
        if entry.get("name") == sheet:
            (rel_id,) = (value for key, value in entry.items() if key.endswith("}id"))
            strings_part = rels.get("sharedStrings")
            items = (
                ElementTree.fromstring(package.read(strings_part))
                if strings_part
                else ()
            )
            return rels[rel_id], [_rich_text(item) for item in items]
    return None, []


def _iter_row_elements(xml: io.IOBase) -> Iterator[ElementTree.Element]:
    """Yield a sheet's row elements, parsing in chunks without the per-element overhead of `iterparse`."""
    builder = ElementTree.TreeBuilder()
    document = builder.start("document", {})
    parser = ElementTree.XMLParser(target=builder)
    while chunk := xml.read(_CHUNK_BYTES):
        parser.feed(chunk)
        for rows in document.iterfind("*/{*}sheetData"):
            # The last row may not be fully parsed yet.
            yield from rows[:-1]
            del rows[:-1]
    parser.close()
    yield from document.iterfind("*/{*}sheetData/*")


def _iter_sheet_rows(
    xml: io.IOBase, shared_strings: list[str]
) -> Iterator[tuple[int, dict[int, str | None]]]:
    """Yield each row's number and its cell strings keyed by position. Row and cell references are optional."""
    row_no = 0
    get_position = lru_cache(None)(_column_position)
    for row in _iter_row_elements(xml):
        row_no = int(row.get("r", row_no + 1))
        if not 0 < row_no <= MAX_DATA_ROWS + 1:
            raise ValueError(f"Row {row_no} lies outside the sheet.")
        namespace = row.tag.removesuffix("row")
        cells = {}
        position = -1
        for cell in row.findall(namespace + "c"):
            letters = cell.get("r", "").rstrip("0123456789")
            position = get_position(letters) if letters else position + 1
            cells[position] = _cell_text(cell, namespace, shared_strings)
        yield row_no, cells


def _select_columns(
    rows: Iterator[tuple[int, dict]], columns: Sequence[str | int]
) -> tuple[str, list[tuple]]:
    row_no, cells = next(rows, (0, {}))
    headers = (
        {cells[position]: position for position in sorted(cells, reverse=True)}
        if row_no == 1
        else {}
    )
    positions = [
        column if isinstance(column, int) else headers.get(column) for column in columns
    ]
    if None in positions:
        return NO_HEADER, []
    selected_rows = ((row_no, *map(cells.get, positions)) for row_no, cells in rows)
    return READABLE, [row for row in selected_rows if row.count(None) < len(positions)]


def _column_position(letters: str) -> int:
    position = 0
    for letter in letters:
        position = position * 26 + ord(letter) - ord("A") + 1
    return position - 1


def _column_letters(position: int) -> str:
    quotient, remainder = divmod(position, 26)
    return (_column_letters(quotient - 1) if quotient else "") + chr(
        ord("A") + remainder
    )


def _cell_text(
    cell: ElementTree.Element, namespace: str, shared_strings: list[str]
) -> str | None:
    cell_type = cell.get("t", "n")
    if cell_type == "inlineStr":
        inline_string = cell.find(namespace + "is")
        return None if inline_string is None else _rich_text(inline_string)
    raw_value = cell.findtext(namespace + "v")
    if not raw_value:
        return None
    if cell_type == "n":
        return format_number_cell(raw_value)
    if cell_type == "s":
        return shared_strings[int(raw_value)]
    if cell_type == "b":
        return "TRUE" if raw_value == "1" else "FALSE"
    return _unescape(raw_value)


def _rich_text(item: ElementTree.Element) -> str:
    """Return a string item's text, concatenating rich text runs and ignoring phonetic hints."""
    namespace = item.tag[:-2]
    text = item.findtext(namespace + "t", "")
    for run in item.findall(namespace + "r"):
        text += run.findtext(namespace + "t", "")
    return _unescape(text)


def _unescape(text: str) -> str:
    return (
        _ESCAPED_CHAR_PATTERN.sub(lambda match: chr(int(match[1], 16)), text)
        if "_x" in text
        else text
    )


def _cell_tag_prefixes(n_columns: int) -> list[str]:
    """Return each column's opening cell tag, up to the row number."""
    return [f'<c r="{_column_letters(position)}' for position in range(n_columns)]


def _text_cell_suffix(value: str) -> str:
    """Return the XML that follows the cell reference in an inline string cell."""
    text = escape(
        _NEEDS_ESCAPE_PATTERN.sub(lambda match: f"_x{ord(match[0]):04X}_", value)
    )
    return f' t="inlineStr"><is><t xml:space="preserve">{text}</t></is>'


def _package_parts(sheet: str) -> dict[str, str]:
    """Return the boilerplate package parts of a single-sheet workbook."""

    def build_rels_xml(rel_type: str, target: str) -> str:
        entry = f'<Relationship Id="rId1" Type="{_RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
        return f'<Relationships xmlns="{_PACKAGE_NS}/relationships">{entry}</Relationships>'

    return {
        "[Content_Types].xml": (
            f'<Types xmlns="{_PACKAGE_NS}/content-types">'
            '<Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
            f'<Override PartName="/xl/workbook.xml" ContentType="{_MEDIA_TYPE}.sheet.main+xml"/>'
            f'<Override PartName="/xl/worksheets/sheet1.xml" ContentType="{_MEDIA_TYPE}.worksheet+xml"/>'
            "</Types>"
        ),
        "_rels/.rels": build_rels_xml("officeDocument", "xl/workbook.xml"),
        "xl/workbook.xml": (
            f'<workbook xmlns="{_SPREADSHEET_NS}" xmlns:r="{_RELATIONSHIPS_NS}">'
            f'<sheets><sheet name={quoteattr(sheet)} sheetId="1" r:id="rId1"/></sheets></workbook>'
        ),
        "xl/_rels/workbook.xml.rels": build_rels_xml(
            "worksheet", "worksheets/sheet1.xml"
        ),
    }
