"""Uploaded .xlsx files to tables of cells, one upload at a time inside the tasks.

An .xlsx file is a zip archive of XML parts. Only what a table of cell values
needs is read: the order of the sheets, shared texts, and the first sheet.
Styles, formulas and other sheets are left alone. An upload that cannot be read
completely gives its reason instead of cells and stops nothing else.
"""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterator
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekcast.session import ship_package

CELL_COLUMNS = ("file_path", "uploaded_at", "sheet_row", "sheet_col", "cell_text")
UPLOAD_KEY = ["file_path", "uploaded_at"]
UPLOADS = "file_path string, uploaded_at timestamp, reason string, cells array<struct<sheet_row:int,sheet_col:int,cell_text:string>>"
#: What the archive and XML readers raise for damaged, encrypted or foreign content.
UNREADABLE = (zipfile.BadZipFile, ElementTree.ParseError, zlib.error, KeyError, ValueError, IndexError, EOFError, OSError, NotImplementedError, RuntimeError)


def read_upload_files(spark: SparkSession, path: str) -> DataFrame:
    """``(file_path, uploaded_at, content)`` of every .xlsx file below ``path``, in any store that Spark reads."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).option("pathGlobFilter", "*.xlsx").load(path)
    return files.select(F.col("path").alias("file_path"), F.col("modificationTime").alias("uploaded_at"), "content")


def _name(element: ElementTree.Element) -> str:
    """An element's name without its namespace, which differs between kinds of workbooks."""
    return element.tag.rpartition("}")[2]


def _text(element: ElementTree.Element) -> str:
    """A text and all its runs, without reading aids; ``_x000D_`` and the like stand for characters."""
    parts = []
    for child in element:
        if _name(child) == "t":
            parts.append(child.text or "")
        elif _name(child) == "r":
            parts += [run.text or "" for run in child if _name(run) == "t"]
    return re.sub("_x([0-9A-Fa-f]{4})_", lambda m: chr(int(m[1], 16)), "".join(parts))


def _links(archive: zipfile.ZipFile, part: str) -> dict[str, tuple[str, str]]:
    """What ``part`` refers to: the kind and the path of each part by its identifier."""
    folder, name = posixpath.split(part)
    root = ElementTree.fromstring(archive.read(posixpath.join(folder, "_rels", name + ".rels")))
    return {
        link.attrib["Id"]: (posixpath.basename(link.attrib["Type"]), posixpath.normpath(posixpath.join("/", folder, link.attrib["Target"]))[1:])
        for link in root
        if link.get("TargetMode") != "External"
    }


def _place(reference: str) -> tuple[int, int]:
    """Row from 1 and column from 0 of a reference such as ``AB12``."""
    letters = reference.rstrip("0123456789")
    column = 0
    for letter in letters:
        column = column * 26 + ord(letter.upper()) - 64
    return int(reference[len(letters) :]), column - 1


def _value(cell: ElementTree.Element, texts: list[str]) -> str | None:
    """A cell's stored value as text; None for empty cells and errors."""
    kind, parts = cell.get("t"), {_name(child): child for child in cell}
    if kind == "inlineStr":
        return _text(parts["is"]) if "is" in parts else None
    if kind == "e" or "v" not in parts:
        return None
    stored = parts["v"].text
    if kind == "s":
        return texts[int(stored)]
    return stored if stored is not None or kind != "str" else ""


def first_sheet(content: bytes) -> list[tuple[int, int, str]]:
    """``(row, column, text)`` of every cell with a stored value on the first sheet in tab order."""
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        book = next(path for kind, path in _links(archive, "").values() if kind == "officeDocument")
        links = _links(archive, book)
        tabs = [e for e in ElementTree.fromstring(archive.read(book)).iter() if _name(e) == "sheet"]
        sheet = next(value for key, value in tabs[0].attrib.items() if key.endswith("}id"))
        texts = []
        for kind, path in links.values():
            if kind == "sharedStrings":
                texts = [_text(e) for e in ElementTree.fromstring(archive.read(path)) if _name(e) == "si"]
        cells, row, column = [], 0, -1
        with archive.open(links[sheet][1]) as part:
            for event, element in ElementTree.iterparse(part, ("start", "end")):
                name = _name(element)
                if name == "row" and event == "start":
                    row, column = int(element.get("r", row + 1)), -1
                elif name == "row":
                    element.clear()
                elif name == "c" and event == "end":
                    row, column = _place(element.attrib["r"]) if "r" in element.attrib else (row, column + 1)
                    value = _value(element, texts)
                    if value is not None:
                        cells.append((row, column, value))
        return cells


def _decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    cell = pa.struct([("sheet_row", pa.int32()), ("sheet_col", pa.int32()), ("cell_text", pa.string())])
    for batch in batches:
        for i, content in enumerate(batch.column("content")):
            cells, reason = [], None
            try:
                if not content.as_py():
                    raise ValueError("no content")
                cells = first_sheet(content.as_py())
            except StopIteration:
                reason = "not a workbook: a part is missing"
            except UNREADABLE as error:
                reason = f"{type(error).__name__}: {error}"
            rows = [dict(zip(("sheet_row", "sheet_col", "cell_text"), c)) for c in cells]
            yield pa.record_batch(
                [batch.column("file_path").slice(i, 1), batch.column("uploaded_at").slice(i, 1), pa.array([reason], pa.string()), pa.array([rows], pa.list_(cell))],
                ["file_path", "uploaded_at", "reason", "cells"],
            )


def decode_uploads(files: DataFrame) -> DataFrame:
    """One row per upload ``(file_path, uploaded_at)`` with its ``cells``, or the ``reason`` why it cannot be read.

    Uploads delivered again count once. Each file is decoded by one task, which holds one file at a time.
    """
    ship_package(files.sparkSession)
    return files.select(*UPLOAD_KEY, "content").dropDuplicates(UPLOAD_KEY).mapInArrow(_decode, UPLOADS)


def upload_cells(uploads: DataFrame) -> DataFrame:
    """The decoded cells, one row each, in the form of every other table of workbook cells."""
    return uploads.select(*UPLOAD_KEY, F.inline("cells")).select(*CELL_COLUMNS)


def unreadable(uploads: DataFrame) -> DataFrame:
    return uploads.where("reason is not null").select(*UPLOAD_KEY, "reason")


def latest_readable(uploads: DataFrame) -> DataFrame:
    """Each file's latest upload that can be read, so that a damaged one never hides an earlier good one."""
    good = uploads.where("reason is null")
    latest = good.groupBy("file_path").agg(F.max("uploaded_at").alias("uploaded_at"))
    return good.join(latest, UPLOAD_KEY, "left_semi")
