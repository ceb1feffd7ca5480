import csv
import json
import random
import zipfile

import pytest
from pyspark.errors import PythonException
from tablewright.sources.files import write_files
from tablewright.sources.folders import Location
from tablewright.sources.tables import Table, read_source, create_literal_table
from tablewright.sources.text_files import read_csv, read_json, write_csv, write_json
from tablewright.sources.workbooks import read_workbooks, write_workbooks
from tests.odd_tables import EDGE_CASE_TEXTS
from tests.support import assert_same_rows

SCHEMA = "first string, id bigint, x double, last string"


@pytest.fixture(scope="module")
def awkward_rows():
    # Generate random strings from characters that cause quoting, escaping or encoding problems in text formats.
    rng = random.Random(0)
    fragments = [*"a é\"',;\\\n\r\t#<&\x00\x01\ufeff\u2028😀", "\r\n", "_x0041_"]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=rng.randrange(6))) for _ in range(1500)),
    ]
    numbers = [None, 0.1, -1e-300, 1e22, float("inf"), 123456789.12345679]
    ids = [rng.randrange(-(2**63), 2**63) >> i % 60 for i in range(len(texts))]
    return [(text, ids[i], numbers[i % 6], texts[-i]) for i, text in enumerate(texts)]


def blank_as_null(rows):
    return [tuple(None if value == "" else value for value in row) for row in rows]


def test_csv_round_trip(spark, awkward_rows, tmp_path):
    write_csv(create_literal_table(spark, awkward_rows, SCHEMA), f"{tmp_path}/out")
    assert_same_rows(
        read_csv(spark, f"{tmp_path}/out", SCHEMA), blank_as_null(awkward_rows)
    )


def test_json_round_trip(spark, awkward_rows, tmp_path):
    write_json(create_literal_table(spark, awkward_rows, SCHEMA), f"{tmp_path}/out")
    assert_same_rows(read_json(spark, f"{tmp_path}/out", SCHEMA), awkward_rows)


def test_workbook_round_trip(spark, awkward_rows, tmp_path):
    write_workbooks(
        create_literal_table(spark, awkward_rows, SCHEMA).coalesce(2),
        str(tmp_path),
        rows_per_workbook=300,
    )
    assert len(list(tmp_path.glob("*.xlsx"))) >= len(awkward_rows) / 300
    assert_same_rows(
        read_workbooks(spark, str(tmp_path), SCHEMA), blank_as_null(awkward_rows)
    )


def test_reads_external_csv_by_header_and_numbers_rows_across_files(spark, tmp_path):
    rows_by_file = {
        "b.csv": [[0, "x", "", "oops"]],
        "a.csv": [[0, "x", 'Noël "\n', 6.0], [1, "x", "b", ""]],
    }
    for name, rows in rows_by_file.items():
        with (tmp_path / name).open("w", encoding="latin-1", newline="") as csv_file:
            csv.writer(csv_file).writerows([["", "Unused", "Title", "STORE"], *rows])
    schema = "line bigint, store double, name string"
    df = read_csv(
        spark,
        str(tmp_path),
        schema,
        "ISO-8859-1",
        aliases={"Title": "name"},
        line_number="line",
    )
    assert_same_rows(df, [(1, 6.0, 'Noël "\n'), (2, None, "b"), (3, None, None)])
    assert dict(read_csv(spark, f"{tmp_path}/a.csv").dtypes)["STORE"] == "double"
    with pytest.raises(ValueError, match="lacks the columns .*name"):
        read_csv(spark, str(tmp_path), schema)


@pytest.mark.parametrize("line_breaks", [True, False])
def test_read_csv_uses_per_file_headers_and_reports_schema_mismatches(
    spark, tmp_path, line_breaks
):
    (tmp_path / "a [1].csv").write_text(
        ",power,mileage,label\n0,110,50000,1.0\n1,1e-400,5E5,1.5\n"
    )
    (tmp_path / "b%20é.csv").write_text(
        ",label,mileage,other,power\n2,0.0,70000,x,90\n3,,many,x,\n"
    )
    schema = "id int, mileage bigint, power bigint, label int"
    df = read_csv(
        spark,
        str(tmp_path),
        schema,
        line_breaks=line_breaks,
        aliases={"": "id"},
        report_errors=True,
    )
    expected = [
        (0, 50_000, 110, 1, None),
        (1, 500_000, None, None, "label,power"),
        (2, 70_000, 90, 0, None),
    ]
    assert_same_rows(df, [*expected, (3, None, None, None, "mileage")])
    with pytest.warns(UserWarning, match="'mileage': 1"):
        read_source(
            spark, Table("cars", schema), str(tmp_path), "csv", csv=lambda *_: df
        )
    (tmp_path / "c.csv").write_text(",label,mileage\n4,0,1\n")
    with pytest.raises(ValueError, match="c.csv lacks the columns .*power"):
        read_csv(spark, str(tmp_path), schema, aliases={"": "id"})


@pytest.mark.parametrize(
    "text", ['[{"a": 1}', '[{"a": 1}] x', '[{"a": 1}]]', '{"a": 1}\n{"a": 2}', "[] []"]
)
def test_rejects_malformed_json_array(spark, tmp_path, text):
    # The input is deliberately malformed.
    (tmp_path / "feed.json").write_text(text)
    with pytest.raises(Exception, match="MALFORMED_RECORD|exactly one JSON list"):
        read_json(spark, str(tmp_path), "a int", arrays=True).collect()


def test_reads_workbooks_with_leading_underscore(spark, tmp_path):
    write_workbooks(spark.range(0, 20, 1, 2), str(tmp_path))
    next(tmp_path.glob("*.xlsx")).rename(tmp_path / "_may.xlsx")
    assert_same_rows(
        read_workbooks(spark, str(tmp_path), "id bigint"), [(i,) for i in range(20)]
    )
    assert [
        read_workbooks(spark, str(file), "id bigint").count()
        for file in tmp_path.glob("*.xlsx")
    ] == [10, 10]


def test_reads_top_level_json_array(spark, tmp_path):
    (tmp_path / "feed.json").write_text(
        json.dumps([{"a": 1, "other": "x"}, {}], indent=2)
    )
    assert_same_rows(
        read_json(spark, str(tmp_path), "a int", arrays=True), [(1,), (None,)]
    )


def test_reads_external_workbook_with_shared_strings_and_multiple_sheets(
    spark, tmp_path
):
    namespaces = 'xmlns="urn:main" xmlns:r="urn:links"'
    format_relationship = '<Relationship Id="{}" Type="urn/{}" Target="{}"/>'.format
    relationships = format_relationship(
        "a", "worksheet", "one.xml"
    ) + format_relationship("b", "worksheet", "/xl/two.xml")
    relationships += format_relationship("c", "sharedStrings", "s.xml")
    parts = {
        "xl/workbook.xml": f'<workbook {namespaces}><sheets><sheet r:id="b"/><sheet r:id="a"/></sheets></workbook>',
        "xl/_rels/workbook.xml.rels": f"<Relationships>{relationships}</Relationships>",
        "xl/s.xml": f"<sst {namespaces}><si><t>id</t></si><si><r><t>na</t></r><r><t>me</t></r><rPh><t>x</t></rPh></si></sst>",
        "xl/one.xml": f"<worksheet {namespaces}><sheetData><row><c><v>99</v></c></row></sheetData></worksheet>",
        "xl/two.xml": f"""<worksheet {namespaces}><sheetData>
            <row><c r="Z1" t="s"><v>1</v></c><c t="s"><v>0</v></c></row><row/>
            <row><c r="Z3" t="s"><v>0</v></c><c r="AA3"><f>2+4</f><v>6.0</v></c></row>
            <row><c r="Z4" t="e"><v>#N/A</v></c><c r="AA4"><v>5E5</v></c></row>
            <row><c r="Z5" t="str"><v>made</v></c><c r="AA5"><v>6.5</v></c></row></sheetData></worksheet>""",
    }
    with zipfile.ZipFile(tmp_path / "Export.XLSX", "w") as archive:
        for name, xml in parts.items():
            archive.writestr(name, xml)
    (tmp_path / "~$Export.xlsx").write_text("a lock file")
    df = read_workbooks(spark, str(tmp_path), "id bigint, name string")
    assert_same_rows(df, [(6, "id"), (500_000, None), (None, "made")])
    with pytest.raises(PythonException, match="lacks the columns"):
        read_workbooks(spark, str(tmp_path), "other int").collect()


def test_write_files_rejects_path_traversal(spark, tmp_path):
    with pytest.raises(Exception, match="Not a plain relative path"):
        write_files(
            create_literal_table(
                spark, [("../escaped", b"x")], "path string, content binary"
            ),
            f"{tmp_path}/inside",
        )
    assert not (tmp_path / "escaped").exists()


def test_overwrites_partial_output_but_not_unrelated_directory(spark, tmp_path):
    (tmp_path / "out" / "_temporary").mkdir(parents=True)
    (tmp_path / "out" / "part-00007.json").write_text('{"id": 7}')
    write_json(spark.range(1), f"{tmp_path}/out")
    with pytest.raises(FileExistsError):
        write_json(spark.range(5), str(tmp_path))
    assert_same_rows(read_json(spark, f"{tmp_path}/out", "id bigint"), [(0,)])


def test_publish_does_not_overwrite_existing_file(spark, tmp_path):
    location = Location(spark, str(tmp_path)) / "note.txt"
    location.publish_text("é")
    with pytest.raises(FileExistsError):
        location.publish_text("other")
    assert location.read_text() == "é" and not list(tmp_path.glob("_draft*"))


def test_rejects_unknown_source_format(spark):
    with pytest.raises(ValueError, match="use one of"):
        read_source(spark, Table("t", "a int"), "anywhere", "xml")
