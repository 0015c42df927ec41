"""Builders for the CSV files and XLSX workbooks that courses upload."""

import csv
import io
import zipfile
from datetime import datetime, time
from xml.sax.saxutils import escape, quoteattr

_MAIN_NAMESPACE = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_RELATIONSHIPS_NAMESPACE = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)

_STYLES_XML = f"""<styleSheet xmlns="{_MAIN_NAMESPACE}">
    <numFmts>
        <numFmt numFmtId="164" formatCode="[$-409]h:mm\\ AM/PM"/>
        <numFmt numFmtId="165" formatCode="0.0 &quot;hours&quot;"/>
    </numFmts>
    <cellXfs><xf numFmtId="0"/><xf numFmtId="21"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs>
</styleSheet>"""


class RawCell(str):
    """Raw XML that follows the cell reference: remaining attributes, ``>`` and content."""


def make_upload(course_id: int, path: str, content: bytes) -> dict:
    received_at = datetime(2022, 10, 12)
    return {
        "course_id": course_id,
        "path": path,
        "content": content,
        "received_at": received_at,
    }


def make_csv(rows: list[list], delimiter: str = ",") -> bytes:
    buffer = io.StringIO()
    csv.writer(buffer, delimiter=delimiter).writerows(rows)
    return buffer.getvalue().encode()


def make_workbook(sheets: dict[str, list[list]], inline: bool = False) -> bytes:
    """Build an XLSX file whose archive stores the sheets in reverse workbook order."""
    shared_strings = []

    def serialize_cell(value) -> str:
        if isinstance(value, RawCell):
            return value
        if isinstance(value, bool):
            return f't="b"><v>{int(value)}</v>'
        if isinstance(value, time):
            seconds = value.hour * 3600 + value.minute * 60 + value.second
            return f's="1"><v>{seconds / 86_400}</v>'
        if not isinstance(value, str):
            return f"><v>{value}</v>"
        fragments = (
            escape(fragment, {"\r": "_x000D_"}) for fragment in (value[:2], value[2:])
        )
        runs = "".join(
            f'<r><t xml:space="preserve">{fragment}</t></r>' for fragment in fragments
        )
        if inline:
            return f't="inlineStr"><is>{runs}</is>'
        shared_strings.append(f"<si>{runs}</si>")
        return f't="s"><v>{len(shared_strings) - 1}</v>'

    def serialize_row(row_no: int, values: list) -> str:
        non_null_cells = (
            (chr(ord("A") + n), value)
            for n, value in enumerate(values)
            if value is not None
        )
        cells_xml = "".join(
            f'<c r="{column}{row_no}" {serialize_cell(value)}</c>'
            for column, value in non_null_cells
        )
        return f'<row r="{row_no}">{cells_xml}</row>'

    parts = {"styles.xml": _STYLES_XML}
    sheet_entries = []
    relationships = [("styles", "styles.xml")]
    for sheet_index, (name, rows) in enumerate(sheets.items()):
        part_name = f"worksheets/sheet{len(sheets) - sheet_index}.xml"
        rows_xml = "".join(
            serialize_row(row_no, values) for row_no, values in enumerate(rows, start=1)
        )
        parts[part_name] = (
            f'<worksheet xmlns="{_MAIN_NAMESPACE}"><sheetData>{rows_xml}</sheetData></worksheet>'
        )
        sheet_entries.append(
            f'<sheet name={quoteattr(name)} r:id="link{len(relationships)}"/>'
        )
        relationships.append(("worksheet", f"/xl/{part_name}" if inline else part_name))
    if shared_strings:
        parts["sharedStrings.xml"] = (
            f'<sst xmlns="{_MAIN_NAMESPACE}">{"".join(shared_strings)}</sst>'
        )
        relationships.append(("sharedStrings", "sharedStrings.xml"))
    sheets_xml = f"<sheets>{''.join(sheet_entries)}</sheets>"
    parts["workbook.xml"] = (
        f'<workbook xmlns="{_MAIN_NAMESPACE}" xmlns:r="{_RELATIONSHIPS_NAMESPACE}">{sheets_xml}</workbook>'
    )
    relationships_xml = "".join(
        f'<Relationship Id="link{n}" Type="{_RELATIONSHIPS_NAMESPACE}/{rel_type}" Target="{target}"/>'
        for n, (rel_type, target) in enumerate(relationships)
    )
    parts["_rels/workbook.xml.rels"] = (
        f"<Relationships>{relationships_xml}</Relationships>"
    )
    return make_zip_archive({f"xl/{name}": parts[name] for name in sorted(parts)})


def make_zip_archive(parts: dict[str, str]) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in parts.items():
            archive.writestr(name, text)
    return buffer.getvalue()
