"""Workbook files built for the tests: text kinds, formulas, sheet order and damaged content."""

import datetime as dt
import io
import zipfile

import pytest

from weekcast.sources.xlsx import decode_uploads, first_sheet, latest_readable, read_upload_files, unreadable, upload_cells

MAIN = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
OFFICE = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
LINKS = 'xmlns="http://schemas.openxmlformats.org/package/2006/relationships"'
DAYS = [dt.datetime(2024, 1, day, tzinfo=dt.timezone.utc) for day in range(1, 6)]


def workbook(sheet: str, texts: str = "", first: str = "r2") -> bytes:
    """A workbook whose tabs are in another order than its parts, with ``sheet`` on the first tab."""
    other = "r1" if first == "r2" else "r2"
    parts = {
        "_rels/.rels": f'<Relationships {LINKS}><Relationship Id="a" Type="{OFFICE}/officeDocument" Target="/xl/workbook.xml"/></Relationships>',
        "xl/workbook.xml": f'<workbook {MAIN} xmlns:r="{OFFICE}"><sheets><sheet name="Data" sheetId="9" r:id="{first}"/><sheet name="Plan" sheetId="1" r:id="{other}"/></sheets></workbook>',
        "xl/_rels/workbook.xml.rels": f'<Relationships {LINKS}>'
        f'<Relationship Id="{other}" Type="{OFFICE}/worksheet" Target="worksheets/sheet1.xml"/>'
        f'<Relationship Id="{first}" Type="{OFFICE}/worksheet" Target="worksheets/sheet2.xml"/>'
        f'<Relationship Id="s" Type="{OFFICE}/sharedStrings" Target="sharedStrings.xml"/></Relationships>',
        "xl/sharedStrings.xml": f"<sst {MAIN}>{texts}</sst>",
        "xl/worksheets/sheet1.xml": f'<worksheet {MAIN}><sheetData><row r="1"><c r="A1"><v>999</v></c></row></sheetData></worksheet>',
        "xl/worksheets/sheet2.xml": f"<worksheet {MAIN}><sheetData>{sheet}</sheetData></worksheet>",
    }
    file = io.BytesIO()
    with zipfile.ZipFile(file, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in parts.items():
            archive.writestr(name, '<?xml version="1.0" encoding="UTF-8"?>' + text)
    return file.getvalue()


def test_every_kind_of_stored_value():
    texts = '<si><t xml:space="preserve"> two\nlines </t></si><si><r><t>Ру</t></r><r><rPr/><t>н</t></r><rPh><t>aid</t></rPh></si><si><t/></si>'
    sheet = (
        '<row r="2"><c r="A2" t="s"><v>0</v></c><c r="B2" t="s"><v>1</v></c><c r="AA2" t="s"><v>2</v></c><c r="AB2"><v>43465</v></c></row>'
        '<row r="5"><c r="A5"><f>B5*2</f><v>0.10</v></c><c r="B5" t="str"><f>C5</f><v>2018-12-31</v></c><c r="C5" t="str"><f>D5</f><v></v></c>'
        '<c r="D5" s="1"/><c r="E5" t="e"><v>#DIV/0!</v></c><c r="F5"><f>A1</f></c><c r="G5" t="b"><v>1</v></c></row>'
        '<row><c t="inlineStr"><is><t xml:space="preserve"> </t></is></c><c/><c t="inlineStr"><is><r><t>a&amp;</t></r><r><t>b_x000D_</t></r></is></c></row>'
    )
    want = [(2, 0, " two\nlines "), (2, 1, "Рун"), (2, 26, ""), (2, 27, "43465"), (5, 0, "0.10"), (5, 1, "2018-12-31"), (5, 2, ""), (5, 6, "1"), (6, 0, " "), (6, 2, "a&b\r")]
    assert first_sheet(workbook(sheet, texts)) == want


@pytest.fixture()
def uploads(spark):
    """Good, repeated and deliberately damaged uploads, made up for the test."""
    good = workbook('<row r="7"><c r="D7"><v>5</v></c></row>')
    newer = workbook('<row r="7"><c r="D7"><v>6</v></c></row>')
    rows = [
        ("a.xlsx", DAYS[0], good), ("a.xlsx", DAYS[1], newer), ("a.xlsx", DAYS[1], newer), ("a.xlsx", DAYS[2], newer[:-40]),
        ("b.xlsx", DAYS[0], b"week,revenue"), ("b.xlsx", DAYS[1], b""), ("b.xlsx", DAYS[2], None),
        ("c.xlsx", DAYS[0], workbook('<row r="7"><c r="D7"><v>5</v></row>')),
        ("c.xlsx", DAYS[1], workbook('<row r="7"><c r="D7" t="s"><v>7</v></c></row>')),
        ("d.xlsx", DAYS[0], good), ("d.xlsx", DAYS[3], workbook("")),
    ]
    files = spark.createDataFrame(rows, "file_path string, uploaded_at timestamp, content binary").repartition(3)
    return decode_uploads(files).persist()


def test_damaged_uploads_are_listed_and_hide_nothing(uploads):
    found = sorted((r["file_path"], r["cell_text"]) for r in upload_cells(uploads).collect())
    assert found == [("a.xlsx", "5"), ("a.xlsx", "6"), ("d.xlsx", "5")]
    bad = unreadable(uploads).collect()
    assert sorted(r["file_path"] for r in bad) == ["a.xlsx"] + ["b.xlsx"] * 3 + ["c.xlsx"] * 2
    assert all(r["reason"] for r in bad)


def test_latest_readable_upload_counts_even_when_empty(uploads):
    assert [(r["file_path"], r["cell_text"]) for r in upload_cells(latest_readable(uploads)).collect()] == [("a.xlsx", "6")]
    assert latest_readable(uploads).count() == 2


def test_files_are_read_from_a_folder(spark, scratch):
    with open(scratch + "/made up.xlsx", "wb") as file:
        file.write(workbook('<row r="1"><c r="A1"><v>5</v></c></row>'))
    row = upload_cells(decode_uploads(read_upload_files(spark, scratch))).first()
    assert row["file_path"].endswith("made%20up.xlsx") or row["file_path"].endswith("made up.xlsx")
    assert (row["sheet_row"], row["sheet_col"], row["cell_text"]) == (1, 0, "5")
