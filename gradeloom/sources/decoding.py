"""Parse raw CSV and XLSX bytes into cells on the executors.

Spark cannot read workbooks or parse a CSV file stored in a column. Only this step runs in Python;
column mapping, type conversion and file validation happen in ``uploads``.
"""

import codecs
import csv
import io
import posixpath
import re
import sys
import zipfile
import zlib
from collections.abc import Iterator
from itertools import count, islice
from typing import IO
from xml.etree import ElementTree

import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Rows = Iterator[list[str | None]]
Sheets = Iterator[tuple[str | None, Rows]]

# Files with more blocks than this are parsed again after validation instead of being buffered.
MAX_BUFFERED_BLOCKS = 10

# Raised by the standard library when a file is corrupt or does not match its extension.
_DECODE_ERRORS = (
    ArithmeticError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
    csv.Error,
    ElementTree.ParseError,
    zipfile.BadZipFile,
    zlib.error,
)

# IDs of the built-in XLSX number formats that display a time of day.
_TIME_FORMAT_IDS = {"18", "19", "20", "21", "45", "46", "47"}

_SUPPORTED_COMPRESSIONS = (zipfile.ZIP_STORED, zipfile.ZIP_DEFLATED)
_MAX_COLUMN_INDEX = 16_383


def decode_batches(
    batches: Iterator[pa.RecordBatch], schema: pa.Schema, rows_per_block: int
) -> Iterator[pa.RecordBatch]:
    """Decode batches of files into blocks of rows. See ``uploads.decode_files`` for the columns."""
    blocks, buffered_row_count = [], 0
    for batch in batches:
        for index in range(len(batch)):
            (file,) = batch.slice(index, 1).to_pylist()
            for block in _decode_file_blocks(file, rows_per_block):
                blocks.append(block)
                buffered_row_count += 1 + len(block.get("rows", ()))
                if buffered_row_count >= rows_per_block:
                    yield pa.RecordBatch.from_pylist(blocks, schema)
                    blocks, buffered_row_count = [], 0
    if blocks:
        yield pa.RecordBatch.from_pylist(blocks, schema)


def _decode_file_blocks(file: dict, rows_per_block: int) -> Iterator[dict]:
    """Validate the whole file before yielding its blocks, so a corrupt file produces no rows."""
    content = file.pop("content")
    buffer = []
    block_count = 0
    row_count = 0
    headers = set()

    def read_blocks() -> Iterator[dict]:
        if file["delimiter"]:
            return _split_into_blocks(
                iter([(None, read_csv_rows(content, file["delimiter"]))]),
                rows_per_block,
            )
        return _split_into_blocks(
            read_workbook_sheets(content, file["all_sheets"]), rows_per_block
        )

    try:
        for block_count, block in enumerate(read_blocks() if content else (), 1):
            row_count += len(block["rows"])
            headers.update(filter(None, block["headers"]))
            buffer = [*buffer, block] if block_count <= MAX_BUFFERED_BLOCKS else []
    except _DECODE_ERRORS:
        block_count = 0
    if not block_count:
        yield file | {"leads_file": True}
        return
    file |= {"data_rows": row_count, "file_headers": sorted(headers)}
    for index, block in enumerate(buffer or read_blocks()):
        yield file | block | {"leads_file": index == 0}


def _split_into_blocks(sheets: Sheets, rows_per_block: int) -> Iterator[dict]:
    """Split each sheet's data rows into blocks. An empty sheet still yields one block."""
    for sheet, rows in sheets:
        headers = next(rows, [])
        for offset in count(0, rows_per_block):
            if not (block_rows := list(islice(rows, rows_per_block))) and offset:
                break
            yield {
                "sheet": sheet,
                "headers": headers,
                "first_row": offset,
                "rows": block_rows,
            }


def read_csv_rows(content: bytes, delimiter: str) -> Rows:
    """Parse a UTF-8 CSV file, skipping empty lines and converting empty fields to ``None``."""
    csv.field_size_limit(max(len(content), csv.field_size_limit()))
    stream = io.TextIOWrapper(io.BytesIO(content), "utf-8", newline="")
    if content.startswith(codecs.BOM_UTF8):
        stream.read(1)
    records = csv.reader(stream, delimiter=delimiter)
    return ([field or None for field in record] for record in records if record)


def read_workbook_sheets(content: bytes, all_sheets: bool) -> Sheets:
    """Yield the name and non-empty rows (as text) of the first sheet, or of all sheets."""
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        if any(
            entry.compress_type not in _SUPPORTED_COMPRESSIONS
            for entry in archive.infolist()
        ):
            raise zipfile.BadZipFile("no workbook is compressed like this")
        if archive.testzip():
            raise zipfile.BadZipFile("a part of the workbook is damaged")

        def open_part(name: str) -> IO[bytes]:
            return archive.open(posixpath.join("/xl", name).lstrip("/"))

        rels_root = ElementTree.parse(open_part("_rels/workbook.xml.rels")).getroot()
        relationships = [rel.attrib for rel in rels_root]
        paths_by_id = {rel["Id"]: rel["Target"] for rel in relationships}
        paths_by_type = {
            posixpath.basename(rel["Type"]): rel["Target"] for rel in relationships
        }
        items = (
            _iter_elements(open_part(paths_by_type["sharedStrings"]), "si")
            if "sharedStrings" in paths_by_type
            else ()
        )
        shared_strings = [
            _parse_string_item(item, item.tag.removesuffix("si")) for item in items
        ]
        time_styles = (
            _find_time_styles(open_part(paths_by_type["styles"]))
            if "styles" in paths_by_type
            else set()
        )
        sheet_elements = ElementTree.parse(open_part("workbook.xml")).findall(
            "{*}sheets/*"
        )
        sheet_paths = {}
        for sheet in sheet_elements if all_sheets else sheet_elements[:1]:
            attrs = {name.rpartition("}")[2]: value for name, value in sheet.items()}
            sheet_paths[attrs["name"]] = paths_by_id[attrs["id"]]
        for sheet, path in sheet_paths.items():
            rows = (
                _parse_row_cells(row, shared_strings, time_styles)
                for row in _iter_elements(open_part(path), "row")
            )
            yield sheet, filter(any, rows)


def _iter_elements(part: IO[bytes], tag: str) -> Iterator[ElementTree.Element]:
    """Yield ``tag`` elements, clearing each after use: a sheet's XML tree is 10x its cell data."""
    tag_suffix = "}" + tag
    for _, element in ElementTree.iterparse(part):
        if element.tag.endswith(tag_suffix):
            yield element
            element.clear()


def _find_time_styles(part: IO[bytes]) -> set[str]:
    """Return the indices of cell styles that display a time without a date."""
    styles = ElementTree.parse(part)
    format_ids = set(_TIME_FORMAT_IDS)
    for custom_format in styles.iterfind("{*}numFmts/*"):
        format_code = re.sub(
            r'"[^"]*"|\[[^]hms][^]]*]|\\.',
            "",
            custom_format.attrib["formatCode"].lower(),
        )
        if re.search("[hs]", format_code) and not re.search("[dy]", format_code):
            format_ids.add(custom_format.attrib["numFmtId"])
    cell_styles = enumerate(styles.iterfind("{*}cellXfs/*"))
    return {
        str(index)
        for index, style in cell_styles
        if style.get("numFmtId") in format_ids
    }


def _parse_row_cells(
    row: ElementTree.Element, shared_strings: list[str], time_styles: set[str]
) -> list:
    """Return a row's values by column, using cell references to pad the empty cells XLSX omits."""
    namespace, cells = row.tag.removesuffix("row"), []
    for cell in row:
        missing_count = _parse_column_index(
            cell.get("r", "").rstrip("0123456789")
        ) - len(cells)
        if missing_count > 0:
            cells += [None] * missing_count
        cells.append(
            _parse_cell_text(cell, namespace, shared_strings, time_styles) or None
        )
    return cells


def _parse_column_index(letters: str) -> int:
    index = -1
    for letter in letters:
        index = (index + 1) * 26 + ord(letter) - ord("A")
    if index > _MAX_COLUMN_INDEX:
        raise ValueError("a cell lies outside the sheet")
    return index


def _parse_cell_text(
    cell: ElementTree.Element,
    namespace: str,
    shared_strings: list[str],
    time_styles: set[str],
) -> str | None:
    cell_type = cell.get("t", "n")
    if cell_type == "inlineStr":
        item = cell.find(namespace + "is")
        return None if item is None else _parse_string_item(item, namespace)
    value = cell.findtext(namespace + "v")
    if not value or cell_type not in ("s", "b", "n"):
        return value
    if cell_type == "s":
        return shared_strings[int(value)]
    if cell_type == "b":
        return "TRUE" if value in ("1", "true") else "FALSE"
    number = float(value)
    if cell.get("s") in time_styles:
        seconds = int(number * 86_400 + 0.5) % 86_400
        return f"{seconds // 3600:02}:{seconds // 60 % 60:02}:{seconds % 60:02}"
    return str(int(number)) if number.is_integer() and not value.isdigit() else value


def _parse_string_item(item: ElementTree.Element, namespace: str) -> str:
    """Return a string item's text, skipping phonetic runs and decoding escapes like ``_x000D_``."""
    text = item.findtext(namespace + "t", "")
    for run in item.findall(namespace + "r"):
        text += run.findtext(namespace + "t", "")
    if "_x" not in text:
        return text
    return re.sub(r"_x(00[0-9A-Fa-f]{2})_", lambda match: chr(int(match[1], 16)), text)
