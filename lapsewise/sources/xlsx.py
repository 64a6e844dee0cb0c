"""Parse the first sheet of an XLSX workbook. This runs on executors; type casting is left to Spark."""

import io
import posixpath
import zipfile
import zlib
from collections.abc import Iterator, Sequence
from functools import reduce
from xml.etree import ElementTree

# A cell's content as (number, text). Both are None for booleans and error values.
Cell = tuple[str | None, str | None]

_EMPTY_CELL: Cell = (None, None)
_CORRUPT_FILE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
)


class InvalidWorkbookError(Exception):
    """Raised when a workbook is unreadable or is missing a required header."""


def read_columns(
    content: bytes, columns: Sequence[str], required: Sequence[str]
) -> list[tuple[int, list[Cell]]]:
    """Return the row number and the cells in `columns` for every non-empty row after the header (row 1)."""
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            rows = dict(_iter_first_sheet_rows(archive))
    except _CORRUPT_FILE_ERRORS as error:
        raise InvalidWorkbookError(f"unreadable workbook: {error}") from error
    header = sorted(rows.pop(1, {}).items(), reverse=True)
    index_by_header = {text: col_index for col_index, (_, text) in header}
    missing_headers = [name for name in required if name not in index_by_header]
    if missing_headers:
        raise InvalidWorkbookError(f"missing header: {', '.join(missing_headers)}")
    col_indices = [index_by_header.get(name) for name in columns]
    return [
        (row_number, [cells.get(i, _EMPTY_CELL) for i in col_indices])
        for row_number, cells in rows.items()
        if cells
    ]


def _iter_first_sheet_rows(
    archive: zipfile.ZipFile,
) -> Iterator[tuple[int, dict[int, Cell]]]:
    workbook_path = _read_relationships(archive, "")["officeDocument"]
    relationships = _read_relationships(archive, workbook_path)
    first_sheet = ElementTree.fromstring(archive.read(workbook_path)).findall(
        "{*}sheets/{*}sheet"
    )[0]
    (rel_id,) = [
        value for name, value in first_sheet.attrib.items() if name.endswith("}id")
    ]
    shared_strings = []
    if "sharedStrings" in relationships:
        shared_strings = [
            _extract_text(item)
            for item in _iter_elements(archive, relationships["sharedStrings"], "}si")
        ]

    row_number = 0
    for row in _iter_elements(archive, relationships[rel_id], "}row"):
        row_number = int(row.get("r", row_number + 1))
        col_index = 0
        cells = {}
        for element in row:
            col_letters = element.get("r", "").rstrip("0123456789")
            col_index = (
                reduce(lambda acc, letter: acc * 26 + ord(letter) % 32, col_letters, 0)
                or col_index + 1
            )
            if cell := _parse_cell(element, shared_strings):
                cells[col_index] = cell
        yield row_number, cells


def _read_relationships(archive: zipfile.ZipFile, part_path: str) -> dict[str, str]:
    """Return the target paths of a part's relationships, keyed by both relationship ID and type."""
    part_dir, part_name = posixpath.split(part_path)
    relationships = {}
    for rel in ElementTree.fromstring(
        archive.read(posixpath.join(part_dir, "_rels", f"{part_name}.rels"))
    ):
        target = posixpath.normpath(
            posixpath.join(part_dir, rel.attrib["Target"])
        ).lstrip("/")
        relationships[rel.attrib["Id"]] = relationships[
            posixpath.basename(rel.attrib["Type"])
        ] = target
    return relationships


def _iter_elements(
    archive: zipfile.ZipFile, part_path: str, tag: str
) -> Iterator[ElementTree.Element]:
    with archive.open(part_path) as stream:
        for _, element in ElementTree.iterparse(stream):
            if element.tag.endswith(tag):
                yield element
                element.clear()


def _extract_text(element: ElementTree.Element) -> str:
    """Return the element's plain or rich text, excluding phonetic runs."""
    text_nodes = (child for child in element if child.tag.endswith(("}t", "}r")))
    return "".join(
        _extract_text(node) if node.tag.endswith("}r") else node.text or ""
        for node in text_nodes
    )


def _parse_cell(element: ElementTree.Element, shared_strings: list[str]) -> Cell | None:
    cell_type, value = element.get("t", "n"), ""
    for child in element:
        if child.tag.endswith("}v"):
            value = child.text
        elif child.tag.endswith("}is"):
            value = _extract_text(child)
    if value and cell_type == "s":
        value = shared_strings[int(value)]
    if not value:
        return None
    if cell_type == "n":
        return value, None
    return (None, value) if cell_type in ("s", "str", "inlineStr") else _EMPTY_CELL
