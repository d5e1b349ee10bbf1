"""Write one XLSX file per workbook id on the executors.

Spark sorts the rows by workbook and sheet and builds the cell XML. Python only numbers the rows and
streams them into ZIP files, holding at most one Arrow batch in memory.
"""

import json
import zipfile
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain, count, groupby, islice
from operator import attrgetter
from typing import IO, NamedTuple
from urllib.parse import quote
from uuid import uuid4
from xml.sax.saxutils import quoteattr

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    concat,
    expr,
    format_string,
    isnull,
    lit,
    replace,
    split,
    substr,
    to_json,
    transform,
    translate,
    when,
)

from tillwright.functions.dates import SERIAL_ORIGIN
from tillwright.session import register_pickle_by_value, task_count
from tillwright.storage.files import Location

register_pickle_by_value(__name__)

# Row limit per sheet, excluding the header. Additional rows overflow to a sheet named "name (2)",
# which is placed after all regular sheets to preserve their positions.
MAX_DATA_ROWS = 2**20 - 1

_CELL_KINDS = {
    "string": "str",
    "double": "float",
    "bigint": "int",
    "int": "int",
    "date": "datetime",
}
_SCHEMA_BASE_URL = "http://schemas.openxmlformats.org"
_MAIN_XMLNS = f'xmlns="{_SCHEMA_BASE_URL}/spreadsheetml/2006/main"'
_RELATIONSHIPS_NAMESPACE = f"{_SCHEMA_BASE_URL}/officeDocument/2006/relationships"
_MEDIA_TYPE = "application/vnd.openxmlformats-officedocument.spreadsheetml.{}+xml"
# Style 1 formats a number as a date.
_STYLES = (
    f'<styleSheet {_MAIN_XMLNS}><numFmts><numFmt numFmtId="164" formatCode="yyyy\\-mm\\-dd"/></numFmts>'
    '<fonts><font/></fonts><fills><fill><patternFill patternType="none"/></fill></fills>'
    "<borders><border/></borders><cellStyleXfs><xf/></cellStyleXfs>"
    '<cellXfs><xf/><xf numFmtId="164" applyNumberFormat="1"/></cellXfs></styleSheet>'
)
_XML_UNSAFE_PATTERN = r"[\x00-\x08\x0b-\x1f\ufffe\uffff]|_(?=x[0-9A-Fa-f]{4})"
_CELL_SEPARATOR = "\x01"


class _Row(NamedTuple):
    workbook_id: int
    sheet_name: str
    layout: str
    cells: str


def as_cells(df: DataFrame, columns: Sequence[str]) -> Column:
    """Convert the given columns to an array of ``(name, kind, text)`` cell structs."""
    dtypes = dict(df.dtypes)
    cell_exprs = ", ".join(
        f"struct('{name}' AS name, '{_CELL_KINDS[dtypes[name]]}' AS kind, string({name}) AS text)"
        for name in columns
    )
    return expr(f"array({cell_exprs})")


def write_workbooks(
    df: DataFrame, folder: Location, max_data_rows: int = MAX_DATA_ROWS
) -> None:
    """Write each workbook in ``df`` to ``<workbook_id>.xlsx`` in the folder.

    ``df`` has ``workbook_id``, ``sheet_position``, ``sheet_name``, ``row_order`` and ``cells``.
    Each sheet needs one row with a null ``row_order``, whose cell names define the header.
    """
    uri = quote(folder.qualified(), safe="/:@")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = FileSystem.from_uri(uri)
        sorted_rows = chain.from_iterable(
            map(_Row, *batch.to_pydict().values()) for batch in batches
        )
        for workbook_id, workbook_rows in groupby(
            sorted_rows, attrgetter("workbook_id")
        ):
            # Use a temp file so failed or retried tasks leave no partial file at the final path.
            temp_path = f"{path}/_{uuid4().hex}"
            with fs.open_output_stream(temp_path) as stream:
                _write_workbook(stream, workbook_rows, max_data_rows)
            fs.move(temp_path, f"{path}/{workbook_id}.xlsx")
            yield pa.record_batch({"workbook_id": [workbook_id]})

    cells_xml = array_join(transform("cells", _cell_xml), _CELL_SEPARATOR)
    folder.create_folder()
    (
        df.repartition(task_count(df.sparkSession), "workbook_id")
        .sortWithinPartitions("workbook_id", "sheet_position", "row_order")
        .select("workbook_id", "sheet_name", to_json("cells.name"), cells_xml)
        .toDF(*_Row._fields)
        .mapInArrow(write_partition, "workbook_id bigint")
        .write.save(format="noop", mode="append")
    )


def _write_workbook(
    stream: IO[bytes], rows: Iterable[_Row], max_data_rows: int
) -> None:
    sheet_names = []
    regular_ids = []
    overflow_ids = []
    with zipfile.ZipFile(stream, "w", zipfile.ZIP_DEFLATED, compresslevel=1) as archive:
        for name, sheet_rows in groupby(rows, attrgetter("sheet_name")):
            header = next(sheet_rows)
            for page in count(1):
                peeked = list(islice(sheet_rows, 1))
                if page > 1 and not peeked:
                    break
                sheet_names.append(name if page == 1 else f"{name} ({page})")
                (regular_ids if page == 1 else overflow_ids).append(len(sheet_names))
                page_rows = chain(peeked, islice(sheet_rows, max_data_rows - 1))
                with archive.open(
                    f"xl/worksheets/sheet{len(sheet_names)}.xml", "w"
                ) as part:
                    part.writelines(
                        text.encode() for text in _sheet_xml(header, page_rows)
                    )
        for part_name, content in _package_parts(
            sheet_names, regular_ids + overflow_ids
        ).items():
            archive.writestr(part_name, content)


def _sheet_xml(header: _Row, rows: Iterable[_Row]) -> Iterator[str]:
    """Yield worksheet XML, adding cell references to the pre-rendered cells.

    The mapping from each row layout to the header columns is cached.
    """
    header_names = json.loads(header.layout)
    layout_cache = {}
    yield f"<worksheet {_MAIN_XMLNS}><sheetData>"
    for row_num, row in enumerate(chain([header], rows), start=1):
        if row.layout not in layout_cache:
            cell_names = json.loads(row.layout)
            layout_cache[row.layout] = [
                (f'<c r="{_column_letters(column)}', cell_names.index(name))
                for column, name in enumerate(header_names, start=1)
                if name in cell_names
            ]
        cells = row.cells.split(_CELL_SEPARATOR)
        xml = [
            f'{prefix}{row_num}"{cells[i]}</c>'
            for prefix, i in layout_cache[row.layout]
            if cells[i]
        ]
        yield f'<row r="{row_num}">{"".join(xml)}</row>'
    yield "</sheetData></worksheet>"


def _cell_xml(cell: Column) -> Column:
    """Build the XML between a cell's reference and its closing tag, or an empty string for null."""
    kind, text = cell["kind"], cell["text"]

    def value_xml(attributes: str, content: Column) -> Column:
        return concat(lit(f"{attributes}><v>"), content.cast("string"), lit("</v>"))

    inline_prefix = lit(' t="inlineStr"><is><t xml:space="preserve">')
    is_text = (kind == "str") | text.isin("Infinity", "-Infinity", "NaN")
    since_origin = text.cast("timestamp_ntz") - lit(SERIAL_ORIGIN).cast("timestamp_ntz")
    serial_date = since_origin.cast("bigint") / 86_400
    return (
        when(isnull(text), "")
        .when(is_text, concat(inline_prefix, _escape_xml(text), lit("</t></is>")))
        .when(kind == "bool", value_xml(' t="b"', (text == "True").cast("int")))
        .when(kind != "datetime", value_xml("", text))
        # Excel serial dates are only reliable from March 1900; write earlier dates in ISO format.
        .when(serial_date >= 61, value_xml(' s="1"', serial_date))
        .otherwise(value_xml(' s="1" t="d"', translate(text, " ", "T")))
    )


def _escape_xml(text: Column) -> Column:
    def escape_first_char(chunk: Column) -> Column:
        code = format_string("_x%04X_", F.ascii(chunk))
        rest = substr(chunk, lit(2))
        return when(
            chunk.rlike(f"^(?:{_XML_UNSAFE_PATTERN})"), concat(code, rest)
        ).otherwise(chunk)

    escaped = array_join(
        transform(split(text, f"(?={_XML_UNSAFE_PATTERN})"), escape_first_char), ""
    )
    for character, entity in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;")):
        escaped = replace(escaped, lit(character), lit(entity))
    return when(text.rlike(f"[&<>]|{_XML_UNSAFE_PATTERN}"), escaped).otherwise(text)


def _column_letters(column_num: int) -> str:
    quotient, remainder = divmod(column_num - 1, 26)
    return (_column_letters(quotient) if quotient else "") + chr(ord("A") + remainder)


def _package_parts(sheet_names: list[str], sheet_ids: list[int]) -> dict[str, str]:
    """Build the workbook's metadata and style parts. ``sheet_ids`` gives the tab order."""
    part_types = {
        f"worksheets/sheet{n}.xml": "worksheet" for n in range(1, len(sheet_names) + 1)
    }
    part_types["styles.xml"] = "styles"
    overrides = "".join(
        f'<Override PartName="/xl/{part}" ContentType="{_MEDIA_TYPE.format(part_type)}"/>'
        for part, part_type in (part_types | {"workbook.xml": "sheet.main"}).items()
    )
    sheets = "".join(
        f'<sheet name={quoteattr(sheet_names[n - 1])} sheetId="{n}" r:id="rId{n}"/>'
        for n in sheet_ids
    )
    return {
        "[Content_Types].xml": (
            f'<Types xmlns="{_SCHEMA_BASE_URL}/package/2006/content-types"><Default Extension="rels" '
            'ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
            f"{overrides}</Types>"
        ),
        "_rels/.rels": _relationships_xml({"xl/workbook.xml": "officeDocument"}),
        "xl/_rels/workbook.xml.rels": _relationships_xml(part_types),
        "xl/workbook.xml": (
            f'<workbook {_MAIN_XMLNS} xmlns:r="{_RELATIONSHIPS_NAMESPACE}"><sheets>{sheets}</sheets></workbook>'
        ),
        "xl/styles.xml": _STYLES,
    }


def _relationships_xml(targets: dict[str, str]) -> str:
    rels = "".join(
        f'<Relationship Id="rId{n}" Type="{_RELATIONSHIPS_NAMESPACE}/{rel_type}" Target="{target}"/>'
        for n, (target, rel_type) in enumerate(targets.items(), start=1)
    )
    return f'<Relationships xmlns="{_SCHEMA_BASE_URL}/package/2006/relationships">{rels}</Relationships>'
