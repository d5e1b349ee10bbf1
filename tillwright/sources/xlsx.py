"""Parse one XLSX file on an executor. Header, null and type handling are left to Spark."""

import io
import math
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterator
from datetime import datetime, timedelta
from decimal import Decimal
from typing import IO
from xml.etree import ElementTree
from xml.etree.ElementTree import Element
from xml.parsers import expat

from tillwright.session import register_pickle_by_value

register_pickle_by_value(__name__)

# A cell's kind (str, int, float, bool or datetime) and its value as text.
Cell = tuple[str, str]

# Ids of the built-in date and time number formats (ECMA-376 part 1, 18.8.30).
_DATE_FORMAT_IDS = {*range(14, 23), *range(27, 37), *range(45, 48), *range(50, 59)}
_FORMAT_LITERALS = re.compile(r'"[^"]*"|\[[^\]]*\]|[\\_*].')
_ESCAPED_CHARACTER = re.compile(r"_x(?![Dd][89A-Fa-f])([0-9A-Fa-f]{4})_")
# Matches a row or cell whose address has more letters or digits than the sheet limits allow.
_BAD_ADDRESS = re.compile(
    rb"""<(?:\w+:)?(?:row|c)\s(?:[^>]*?\s)??r=["'](?![A-Z]{0,3}\d{0,7}["'])"""
)
_CORRUPT_FILE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    expat.ExpatError,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
)


class UnreadableWorkbookError(Exception):
    """Raised when the content is not a valid XLSX file."""


class Workbook:
    """An XLSX reader that validates the whole file up front, so reads never fail partway."""

    def __init__(self, content: bytes):
        try:
            self._archive = zipfile.ZipFile(io.BytesIO(content))
            self._read_structure()
            for part in self.sheets.values():
                with self._archive.open(part) as stream:
                    _verify_sheet(stream)
        except _CORRUPT_FILE_ERRORS as error:
            raise UnreadableWorkbookError(f"{type(error).__name__}: {error}") from error

    def rows(self, sheet_name: str) -> Iterator[tuple[int, dict[int, Cell]]]:
        """Yield each stored row's number and cells by column, skipping empty and error cells."""
        row_num = 0
        for row in self._stream(self.sheets[sheet_name], "row"):
            row_ref = row.get("r", "")
            row_num = (
                int(row_ref)
                if row_ref.isdecimal() and len(row_ref) < 8
                else row_num + 1
            )
            yield row_num, self._cells(row)

    def _read_structure(self) -> None:
        main_part = dict(self._relations("").values())["officeDocument"]
        workbook = self._parse(main_part)
        rels = self._relations(main_part)
        self._prefix = workbook.tag.removesuffix("workbook")
        if self._prefix == workbook.tag:
            raise ValueError("the file holds another kind of document")
        self.sheets = {}
        for sheet in workbook.iterfind("{*}sheets/{*}sheet"):
            attributes = {
                name.rpartition("}")[2]: value for name, value in sheet.items()
            }
            self.sheets[attributes["name"]] = rels[attributes["id"]][1]
        self._from_1904 = any(
            props.get("date1904") in ("1", "true")
            for props in workbook.iterfind("{*}workbookPr")
        )
        parts = dict(rels.values())
        self._strings, self._date_styles = [], set()
        if "sharedStrings" in parts:
            self._strings = list(
                map(self._rich_text, self._stream(parts["sharedStrings"], "si"))
            )
        if "styles" in parts:
            self._date_styles = _date_styles(self._parse(parts["styles"]))

    def _stream(self, part: str, tag: str) -> Iterator[Element]:
        """Yield the elements with the given tag, clearing each after use to limit memory."""
        qualified_tag = self._prefix + tag
        with self._archive.open(part) as stream:
            for _, element in ElementTree.iterparse(stream):
                if element.tag == qualified_tag:
                    yield element
                    element.clear()

    def _parse(self, part: str) -> Element:
        return ElementTree.fromstring(self._archive.read(part))

    def _relations(self, part: str) -> dict[str, tuple[str, str]]:
        """Return a part's relationships as ``(type, target path)``, keyed by relationship id."""
        folder, name = posixpath.split(part)
        return {
            rel.attrib["Id"]: (
                posixpath.basename(rel.attrib["Type"]),
                posixpath.normpath(
                    posixpath.join("/", folder, rel.attrib["Target"])
                ).lstrip("/"),
            )
            for rel in self._parse(posixpath.join(folder, "_rels", f"{name}.rels"))
        }

    def _cells(self, row: Element) -> dict[int, Cell]:
        cells, column = {}, 0
        for element in row.iter(self._prefix + "c"):
            column = _column_number(element.get("r", "")) or column + 1
            try:
                kind, text = self._value(element)
            except (ValueError, IndexError, OverflowError):
                continue
            if text:
                cells[column] = kind, text
        return cells

    def _value(self, cell: Element) -> Cell:
        raw_value = cell.findtext(self._prefix + "v", "")
        match cell.get("t", "n"):
            case "s":
                return "str", self._strings[int(raw_value)]
            case "inlineStr":
                return "str", "".join(
                    map(self._rich_text, cell.iter(self._prefix + "is"))
                )
            case "str":
                return "str", _unescape(raw_value)
            case "b":
                return "bool", str(bool(int(raw_value)))
            case "d":
                return "datetime", _format_timestamp(datetime.fromisoformat(raw_value))
            case "n" if cell.get("s", "0") in self._date_styles:
                return "datetime", _format_timestamp(self._moment(float(raw_value)))
            case "n":
                return _parse_number(raw_value)
        raise ValueError("an error cell")

    def _moment(self, serial_date: float) -> datetime:
        if self._from_1904:
            return datetime(1904, 1, 1) + timedelta(days=serial_date)
        # The 1900 date system counts a nonexistent 29 February 1900, so add a day to earlier dates.
        return datetime(1899, 12, 31 if 0 < serial_date < 60 else 30) + timedelta(
            days=serial_date
        )

    def _rich_text(self, element: Element) -> str:
        runs = [element, *element.iter(self._prefix + "r")]
        return _unescape("".join(run.findtext(self._prefix + "t", "") for run in runs))


def _verify_sheet(stream: IO[bytes]) -> None:
    parser = expat.ParserCreate(namespace_separator="}")
    remainder = b""
    while chunk := stream.read(2**20):
        parser.Parse(chunk)
        complete_tags, _, remainder = (remainder + chunk).rpartition(b">")
        if _BAD_ADDRESS.search(complete_tags):
            raise ValueError("a row or cell has an address outside the sheet")
    parser.Parse(b"", True)


def _date_styles(styles: Element) -> set[str]:
    """Return the indexes of the cell styles that format a number as a date or time."""
    is_date_format = dict.fromkeys(map(str, _DATE_FORMAT_IDS), True)
    for num_fmt in styles.iterfind("{*}numFmts/{*}numFmt"):
        code = _FORMAT_LITERALS.sub("", num_fmt.get("formatCode", ""))
        is_date_format[num_fmt.get("numFmtId")] = bool(
            re.search("[dmyhs]", code, re.IGNORECASE)
        )
    formats = (style.get("numFmtId") for style in styles.iterfind("{*}cellXfs/{*}xf"))
    return {
        str(index)
        for index, format_id in enumerate(formats)
        if is_date_format.get(format_id)
    }


def _column_number(address: str) -> int:
    column_num = 0
    letters = address.rstrip("0123456789")
    for letter in letters if len(letters) <= 3 else "":
        column_num = column_num * 26 + ord(letter) - ord("A") + 1
    return column_num


def _parse_number(raw_value: str) -> Cell:
    if raw_value.removeprefix("-").isdecimal():
        return "int", str(int(raw_value))
    value = float(raw_value)
    if not math.isfinite(value):
        raise ValueError("not a finite number")
    decimal = Decimal(repr(value))
    return (
        ("int", str(int(decimal))) if value.is_integer() else ("float", f"{decimal:f}")
    )


def _format_timestamp(timestamp: datetime) -> str:
    nearest_second = timestamp.replace(tzinfo=None) + timedelta(milliseconds=500)
    return nearest_second.isoformat(" ", "seconds")


def _unescape(text: str) -> str:
    return _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)
