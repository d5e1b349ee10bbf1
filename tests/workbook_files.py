"""XLSX test file builders and a naive reference reader for verifying the library's reader."""

import io
import re
import zipfile
from datetime import datetime, timedelta
from html import escape, unescape

from tests.builders import PRODUCTS
from tillwright import schema

_MAIN_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
_NULL_MARKERS = {"", "NA", "N/A", "n/a", "#N/A", "NULL", "null", "None", "NaN", "nan"}
# Styles 1 to 3 are date formats. Style 4 is numeric, despite the "d" in its quoted text and colour.
_STYLES = f"""<styleSheet {_MAIN_XMLNS}><numFmts><numFmt numFmtId="164" formatCode="yyyy\\-mm\\-dd"/>
<numFmt numFmtId="165" formatCode="[Red]0.0&quot; days&quot;"/></numFmts><cellXfs><xf numFmtId="0"/>
<xf numFmtId="14"/><xf numFmtId="22"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs>
</styleSheet>"""


class RawCell(str):
    """Raw cell XML following the address attribute, such as ``t="e"><v>#REF!</v>``."""


def workbook_parts(sheets, from_1904=False, shared=()):
    """Build a workbook's XML parts, keyed by path, from a mapping of sheet names to rows."""
    relationships = {
        f"s{n}": ("worksheet", f"/xl/worksheets/sheet{n}.xml")
        for n in range(1, len(sheets) + 1)
    }
    relationships |= {
        "y": ("styles", "styles.xml"),
        "t": ("sharedStrings", "sharedStrings.xml"),
    }
    sheets_xml = "".join(
        f'<sheet name="{name}" r:id="s{n}"/>' for n, name in enumerate(sheets, start=1)
    )
    parts = {
        "_rels/.rels": _relations({"m": ("officeDocument", "xl/workbook.xml")}),
        "xl/_rels/workbook.xml.rels": _relations(relationships),
        "xl/workbook.xml": f'<workbook {_MAIN_XMLNS} xmlns:r="{_RELATIONSHIPS_NS}">'
        f'<workbookPr date1904="{int(from_1904)}"/><sheets>{sheets_xml}</sheets></workbook>',
        "xl/styles.xml": _STYLES,
        "xl/sharedStrings.xml": f"<sst {_MAIN_XMLNS}>{''.join(map('<si>{}</si>'.format, shared))}</sst>",
    }
    for n, rows in enumerate(sheets.values(), start=1):
        body = "".join(
            _row_xml(row_number, row)
            for row_number, row in enumerate(rows, start=1)
            if row is not None
        )
        worksheet = (
            f"<worksheet {_MAIN_XMLNS}><sheetData>{body}</sheetData></worksheet>"
        )
        parts[f"xl/worksheets/sheet{n}.xml"] = worksheet
    return parts


def zip_parts(parts):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, text in parts.items():
            archive.writestr(zipfile.ZipInfo(name), text)
    return buffer.getvalue()


def sheet(records, columns=schema.BUSINESS_COLUMNS):
    return [
        list(columns),
        *([record.get(name) for name in columns] for record in records),
    ]


def workbook(first=(), second=(), products=PRODUCTS, **other_sheets):
    """Build an XLSX file with the three standard sheets. Sheets set to None are omitted."""
    sheets = {
        "retail_data1": sheet(first),
        "retail_data2": sheet(second),
        "product_details": sheet(products, schema.CATALOGUE_COLUMNS),
    } | other_sheets
    return zip_parts(
        workbook_parts(
            {name: rows for name, rows in sheets.items() if rows is not None}
        )
    )


def read_naively(content):
    """Parse XLSX bytes with regular expressions.

    Return ``{sheet: {row number: {column number: value}}}``, or None if the file is unreadable.
    """
    if not zipfile.is_zipfile(io.BytesIO(content)):
        return None
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        parts = {name: archive.read(name).decode() for name in archive.namelist()}
    shared_strings = [
        _extract_text(item)
        for item in _find_all("<si>(.*?)</si>", parts.get("xl/sharedStrings.xml", ""))
    ]
    workbook_xml = parts["xl/workbook.xml"]
    rels_xml = parts["xl/_rels/workbook.xml.rels"]
    paths = dict(_find_all(r'Id="(\w+)"[^>]*?(worksheets/[\w.]+)"', rels_xml))
    epoch = (
        datetime(1904, 1, 1)
        if 'date1904="1"' in workbook_xml
        else datetime(1899, 12, 30)
    )
    return {
        name: {
            int(row_number): {
                ord(letter) - 64: _value(attributes, body, shared_strings, epoch)
                for letter, attributes, body in _find_all(
                    r'<c r="(\D)\d+"([^>/]*)>(.*?)</c>', cells
                )
            }
            for row_number, cells in _find_all(
                r'<row r="(\d+)">(.*?)</row>', parts[f"xl/{paths[rel_id]}"]
            )
        }
        for name, rel_id in _find_all(
            '<sheet name="(.*?)".*?r:id="(.*?)"', workbook_xml
        )
    }


def _relations(relationships):
    entries = "".join(
        f'<Relationship Id="{rel_id}" Type="{_RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
        for rel_id, (rel_type, target) in relationships.items()
    )
    return f"<Relationships>{entries}</Relationships>"


def _row_xml(row_number, values):
    cells = (
        f'<c r="{chr(65 + index)}{row_number}" {_cell_xml(value)}</c>'
        for index, value in enumerate(values)
        if value is not None
    )
    return f'<row r="{row_number}">{"".join(cells)}</row>'


def _cell_xml(value):
    if isinstance(value, RawCell):
        return value
    if isinstance(value, bool):
        return f't="b"><v>{int(value)}</v>'
    if isinstance(value, str) or value != value:
        return f't="inlineStr"><is><t>{escape(str(value))}</t></is>'
    return f"><v>{value}</v>"


def _find_all(pattern, xml):
    return re.findall(pattern, xml, re.DOTALL)


def _extract_text(xml):
    return unescape("".join(_find_all("<t(?: [^>]*)?>(.*?)</t>", xml)))


def _value(attributes, body, shared_strings, epoch):
    raw_value = unescape("".join(_find_all("<v>(.*?)</v>", body)))
    cell_type = "".join(_find_all(r't="(\w+)"', attributes))
    if cell_type in ("s", "str", "inlineStr"):
        text = (
            shared_strings[int(raw_value)]
            if cell_type == "s"
            else raw_value or _extract_text(body)
        )
        return None if text in _NULL_MARKERS else text
    if cell_type == "e" or not raw_value:
        return None
    if cell_type == "b":
        return raw_value == "1"
    if re.search('s="[123]"', attributes):
        return epoch + timedelta(seconds=round(float(raw_value) * 86400))
    return int(float(raw_value)) if float(raw_value).is_integer() else float(raw_value)
