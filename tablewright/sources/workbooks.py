"""Read and write directories of ``.xlsx`` workbooks, one task per file. Handles cell values only, not styles."""

import io
import posixpath
import re
import zipfile
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import groupby, islice
from xml.etree import ElementTree
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tablewright.functions.expressions import quoted
from tablewright.operators.columns import (
    ERRORS_COLUMN,
    cast_to_schema,
    replace_nan_with_null,
)
from tablewright.sources.files import read_files, write_files
from tablewright.sources.folders import Location
from tablewright.sources.tables import create_literal_table

ROWS_PER_WORKBOOK = 200_000
ROWS_PER_BATCH = 10_000
MAX_EXACT_NUMBER = 10**15 - 1
_XML_BLOCK_BYTES = 16 * 2**10
_EXTENSION_GLOB = ".[xX][lL][sS][xX]"

# Names defined by the Office Open XML standard (ECMA-376).
_SCHEMA_BASE_URI = "http://schemas.openxmlformats.org"
_MAIN_NS = f"{_SCHEMA_BASE_URI}/spreadsheetml/2006/main"
_RELATIONSHIPS_NS = f"{_SCHEMA_BASE_URI}/officeDocument/2006/relationships"
_CONTENT_TYPE = "application/vnd.openxmlformats-officedocument.spreadsheetml"
_SHEET_PART = "xl/worksheets/sheet1.xml"
_STATIC_PARTS = {
    "[Content_Types].xml": (
        f'<Types xmlns="{_SCHEMA_BASE_URI}/package/2006/content-types">'
        '<Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
        f'<Override PartName="/xl/workbook.xml" ContentType="{_CONTENT_TYPE}.sheet.main+xml"/>'
        f'<Override PartName="/{_SHEET_PART}" ContentType="{_CONTENT_TYPE}.worksheet+xml"/></Types>'
    ),
    "_rels/.rels": (
        f'<Relationships xmlns="{_SCHEMA_BASE_URI}/package/2006/relationships">'
        f'<Relationship Id="rId1" Type="{_RELATIONSHIPS_NS}/officeDocument" Target="xl/workbook.xml"/></Relationships>'
    ),
    "xl/workbook.xml": (
        f'<workbook xmlns="{_MAIN_NS}" xmlns:r="{_RELATIONSHIPS_NS}">'
        '<sheets><sheet name="data" sheetId="1" r:id="rId1"/></sheets></workbook>'
    ),
    "xl/_rels/workbook.xml.rels": (
        f'<Relationships xmlns="{_SCHEMA_BASE_URI}/package/2006/relationships">'
        f'<Relationship Id="rId1" Type="{_RELATIONSHIPS_NS}/worksheet" Target="worksheets/sheet1.xml"/></Relationships>'
    ),
}
_NEEDS_ESCAPE = re.compile(r"[\x00-\x08\x0b-\x1f\ufffe\uffff]|_(?=x[0-9A-Fa-f]{4})")
_ESCAPED = re.compile(r"_x([0-9A-Fa-f]{4})_")


def read_workbooks(
    spark: SparkSession, path: str, schema: str, report_errors: bool = False
) -> DataFrame:
    """Read the first sheet of every workbook, matching schema columns by header name.

    Values that fail to cast become null; with ``report_errors``, an ``errors`` column lists the affected columns.
    """
    target_schema = StructType.fromDDL(schema)
    columns = target_schema.names

    def parse_workbooks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_path, content in zip(batch["path"], batch["content"]):
                rows = _iter_cells_by_header(
                    content.as_py(), columns, file_path.as_py()
                )
                while chunk := list(islice(rows, ROWS_PER_BATCH)):
                    yield pa.record_batch(
                        [pa.array(cells, pa.string()) for cells in zip(*chunk)], columns
                    )

    raw_df = _read_workbook_files(spark, path).mapInArrow(
        parse_workbooks, ", ".join(f"{quoted(name)} string" for name in columns)
    )
    typed_df = replace_nan_with_null(cast_to_schema(raw_df, target_schema))
    return typed_df if report_errors else typed_df.drop(ERRORS_COLUMN)


def write_workbooks(
    df: DataFrame, output_dir: str, rows_per_workbook: int = ROWS_PER_WORKBOOK
) -> None:
    """Write each partition as one or more workbooks with a header row; missing values become blank cells."""
    columns = df.columns

    def serialize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        for file_index, sheet_batches in enumerate(
            _split_into_sheets(batches, rows_per_workbook)
        ):
            path = f"part-{partition_id:05d}-{file_index:03d}.xlsx"
            yield pa.record_batch(
                {"path": [path], "content": [_build_workbook(columns, sheet_batches)]}
            )

    write_files(
        replace_nan_with_null(df).mapInArrow(
            serialize_partition, "path string, content binary"
        ),
        output_dir,
    )


def _read_workbook_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each workbook's ``path`` and ``content``, including underscore-prefixed files that Spark normally skips."""
    directory, pattern = (
        posixpath.split(path)
        if Location(spark, path).is_file()
        else (path, f"_*{_EXTENSION_GLOB}")
    )
    hidden_files = (
        Location(spark, directory or ".").matching(pattern)
        if pattern.startswith("_")
        else []
    )
    scans = [
        read_files(
            create_literal_table(
                spark, [(posixpath.basename(file),) for file in files], "path string"
            ),
            parent,
        )
        for parent, files in groupby(hidden_files, posixpath.dirname)
    ]
    if directory == path or not hidden_files:
        visible_df = (
            spark.read.format("binaryFile")
            .option("pathGlobFilter", f"[!~_]*{_EXTENSION_GLOB}")
            .load(path)
        )
        scans.append(visible_df.select("path", "content"))
    return reduce(DataFrame.union, scans)


def _iter_cells_by_header(
    content: bytes, columns: Sequence[str], file_path: str
) -> Iterator[list[str | None]]:
    if not zipfile.is_zipfile(io.BytesIO(content)):
        raise ValueError(f"{file_path} is not a workbook.")
    rows = _iter_first_sheet_rows(zipfile.ZipFile(io.BytesIO(content)))
    header = next(rows, None)
    if header is None:
        return
    letters_by_name = {
        name.strip(): letter for letter, name in reversed(header.items())
    }
    missing = [name for name in columns if name not in letters_by_name]
    if missing:
        raise ValueError(f"The first sheet of {file_path} lacks the columns {missing}.")
    selected_letters = [letters_by_name[name] for name in columns]
    for row in rows:
        yield list(map(row.get, selected_letters))


def _iter_first_sheet_rows(workbook: zipfile.ZipFile) -> Iterator[dict[str, str]]:
    """Yield each non-blank row of the first sheet as a mapping from column letter to cell text."""
    rels = ElementTree.fromstring(workbook.read("xl/_rels/workbook.xml.rels"))
    parts = {
        rel: posixpath.normpath(posixpath.join("/xl", rel.get("Target")))[1:]
        for rel in rels
    }
    first_sheet = ElementTree.fromstring(workbook.read("xl/workbook.xml")).find(
        "{*}sheets/{*}sheet"
    )
    sheet_id = next(value for key, value in first_sheet.items() if key.endswith("}id"))
    sheet_part = next(part for rel, part in parts.items() if rel.get("Id") == sheet_id)
    value_tag, inline_tag, text_tag = (
        first_sheet.tag.removesuffix("sheet") + name for name in ("v", "is", "t")
    )
    shared_strings = [
        _parse_rich_text(element, text_tag)
        for rel, part in parts.items()
        if rel.get("Type").endswith("/sharedStrings")
        for element in _iter_child_elements(workbook, part, "{*}sst")
    ]
    for row in _iter_child_elements(workbook, sheet_part, "*/{*}sheetData"):
        row_values, letter = {}, ""
        for cell in row:
            letter = cell.get("r", "").rstrip("0123456789") or _next_column_letter(
                letter
            )
            cell_type = cell.get("t")
            text = cell.findtext(value_tag)
            if (
                cell_type == "inlineStr"
                and (inline_string := cell.find(inline_tag)) is not None
            ):
                text = _parse_rich_text(inline_string, text_tag)
            elif cell_type == "s" and text:
                text = shared_strings[int(text)]
            if text and cell_type != "e":
                row_values[letter] = text
        if row_values:
            yield row_values


def _iter_child_elements(
    workbook: zipfile.ZipFile, part: str, parent_path: str
) -> Iterator[ElementTree.Element]:
    """Yield the children of an element in an XML part, parsing one block at a time to limit memory use."""
    builder = ElementTree.TreeBuilder()
    document = builder.start("document", {})
    parser = ElementTree.XMLParser(target=builder)
    with workbook.open(part) as stream:
        while block := stream.read(_XML_BLOCK_BYTES):
            parser.feed(block)
            parent = next(document.iterfind(parent_path), [])
            yield from parent[:-1]
            del parent[:-1]
    parser.close()
    yield from next(document.iterfind(parent_path), [])


def _parse_rich_text(element: ElementTree.Element, text_tag: str) -> str:
    text = element.findtext(text_tag) or "".join(
        run.text or "" for run in element.findall("{*}r/{*}t")
    )
    return (
        _ESCAPED.sub(lambda match: chr(int(match[1], 16)), text)
        if "_x" in text
        else text
    )


def _next_column_letter(letter: str) -> str:
    """Return the next column letter, e.g. A for an empty string and AA for Z."""
    if not letter:
        return "A"
    return (
        _next_column_letter(letter[:-1]) + "A"
        if letter[-1] == "Z"
        else letter[:-1] + chr(ord(letter[-1]) + 1)
    )


def _split_into_sheets(
    batches: Iterator[pa.RecordBatch], max_rows: int
) -> Iterator[list[pa.RecordBatch]]:
    """Regroup batches into sheets of at most ``max_rows`` rows, always yielding at least one sheet."""
    sheet_batches, remaining_rows = [], max_rows
    for batch in batches:
        while batch.num_rows > remaining_rows:
            yield [*sheet_batches, batch.slice(0, remaining_rows)]
            batch = batch.slice(remaining_rows)
            sheet_batches = []
            remaining_rows = max_rows
        sheet_batches.append(batch)
        remaining_rows -= batch.num_rows
    yield sheet_batches


def _build_workbook(columns: Sequence[str], batches: Sequence[pa.RecordBatch]) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(
        buffer, "w", zipfile.ZIP_DEFLATED, compresslevel=1
    ) as workbook:
        for part, xml in _STATIC_PARTS.items():
            workbook.writestr(part, xml)
        with workbook.open(_SHEET_PART, "w") as sheet:
            sheet.write(f'<worksheet xmlns="{_MAIN_NS}"><sheetData>'.encode())
            first_row = 1
            for batch in (
                pa.record_batch([[name] for name in columns], columns),
                *batches,
            ):
                sheet.write(_render_rows_xml(batch, first_row).encode())
                first_row += batch.num_rows
            sheet.write(b"</sheetData></worksheet>")
    return buffer.getvalue()


def _render_rows_xml(batch: pa.RecordBatch, first_row: int) -> str:
    row_numbers = pa.array(
        range(first_row, first_row + batch.num_rows), pa.int64()
    ).cast(pa.string())
    cells, letter = [], ""
    for values in batch.columns:
        letter = _next_column_letter(letter)
        cells.append(
            _concat_strings(
                f'<c r="{letter}', row_numbers, '"', _render_cell_bodies(values), "</c>"
            ).fill_null("")
        )
    return "".join(
        _concat_strings('<row r="', row_numbers, '">', *cells, "</row>").to_pylist()
    )


def _render_cell_bodies(values: pa.Array) -> pa.Array:
    """Render cell values as XML. Numbers that a spreadsheet would round, such as long IDs, are stored as text."""
    strings = values.cast(pa.string())
    if pa.types.is_integer(values.type) or pa.types.is_floating(values.type):
        is_exact = pc.less_equal(
            pc.abs(values.cast(pa.float64(), safe=False)), float(MAX_EXACT_NUMBER)
        )
        text_cells = _concat_strings(' t="inlineStr"><is><t>', strings, "</t></is>")
        return pc.if_else(
            is_exact, _concat_strings("><v>", strings, "</v>"), text_cells
        )
    encoded = strings.dictionary_encode()
    escaped_dictionary = [
        escape(_NEEDS_ESCAPE.sub(lambda match: f"_x{ord(match[0]):04X}_", text))
        for text in encoded.dictionary.to_pylist()
    ]
    escaped_values = pa.array(escaped_dictionary, pa.string()).take(encoded.indices)
    return _concat_strings(
        ' t="inlineStr"><is><t xml:space="preserve">', escaped_values, "</t></is>"
    )


def _concat_strings(*parts: pa.Array | str) -> pa.Array:
    return pc.binary_join_element_wise(*parts, "")
