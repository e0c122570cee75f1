"""Spreadsheet workbooks (Office Open XML) as a Spark source and sink.

Each task writes or parses whole workbooks with the standard library (``zipfile``
and ``xml.etree``), so a folder of workbooks is read in parallel, one file per task.
Written workbooks hold one sheet of inline strings; a missing cell is null and an
empty cell is the empty string, so both survive a round trip.
"""

from __future__ import annotations

import re
import uuid
import zipfile
from io import BytesIO
from xml.sax.saxutils import escape

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

SHEET_ROW_LIMIT = 1_048_575  # data rows per sheet, below the header row

_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_REL_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
_PKG_REL_NS = "http://schemas.openxmlformats.org/package/2006/relationships"

_CONTENT_TYPES = (
    '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
    '<Types xmlns="http://schemas.openxmlformats.org/package/2006/content-types">'
    '<Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
    '<Default Extension="xml" ContentType="application/xml"/>'
    '<Override PartName="/xl/workbook.xml" '
    'ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.sheet.main+xml"/>'
    '<Override PartName="/xl/worksheets/sheet1.xml" '
    'ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.worksheet+xml"/>'
    "</Types>"
)
_ROOT_RELS = (
    '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
    f'<Relationships xmlns="{_PKG_REL_NS}">'
    '<Relationship Id="rId1" Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/officeDocument" '
    'Target="xl/workbook.xml"/></Relationships>'
)
_WORKBOOK = (
    '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
    f'<workbook xmlns="{_NS}" xmlns:r="{_REL_NS}"><sheets>'
    '<sheet name="Sheet1" sheetId="1" r:id="rId1"/></sheets></workbook>'
)
_WORKBOOK_RELS = (
    '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
    f'<Relationships xmlns="{_PKG_REL_NS}">'
    '<Relationship Id="rId1" Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/worksheet" '
    'Target="worksheets/sheet1.xml"/></Relationships>'
)

_BAD_XML = re.compile("[\x00-\x08\x0b-\x1f]")
_ESCAPED = re.compile("_x([0-9A-Fa-f]{4})_")


def _col_letters(i: int) -> str:
    s = ""
    i += 1
    while i:
        i, r = divmod(i - 1, 26)
        s = chr(65 + r) + s
    return s


def _col_index(ref: str) -> int:
    n = 0
    for ch in ref:
        if not ch.isalpha():
            break
        n = n * 26 + (ord(ch.upper()) - 64)
    return n - 1


def _cell(ref: str, value) -> str:
    if value is None:
        return ""
    text = str(value).replace("_x", "_x005F_x")
    text = _BAD_XML.sub(lambda m: f"_x{ord(m.group()):04X}_", text)
    return f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{escape(text)}</t></is></c>'


def workbook_bytes(header, rows) -> bytes:
    """One workbook with a header row and the given rows, as bytes."""
    buf = BytesIO()
    letters = [_col_letters(i) for i in range(len(header))]
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        zf.writestr("[Content_Types].xml", _CONTENT_TYPES)
        zf.writestr("_rels/.rels", _ROOT_RELS)
        zf.writestr("xl/workbook.xml", _WORKBOOK)
        zf.writestr("xl/_rels/workbook.xml.rels", _WORKBOOK_RELS)
        with zf.open("xl/worksheets/sheet1.xml", "w") as out:
            out.write(f'<?xml version="1.0" encoding="UTF-8" standalone="yes"?><worksheet xmlns="{_NS}"><sheetData>'
                      .encode())
            for r, values in enumerate([header, *rows], start=1):
                cells = "".join(_cell(f"{letters[i]}{r}", v) for i, v in enumerate(values))
                out.write(f'<row r="{r}">{cells}</row>'.encode())
            out.write(b"</sheetData></worksheet>")
    return buf.getvalue()


def _unescape(text: str) -> str:
    return _ESCAPED.sub(lambda m: chr(int(m.group(1), 16)), text)


def parse_workbook(data: bytes):
    """``(header, rows)`` of the first sheet; rows are lists with None for missing cells."""
    import xml.etree.ElementTree as ET

    ns = {"m": _NS}
    with zipfile.ZipFile(BytesIO(data)) as zf:
        wb = ET.fromstring(zf.read("xl/workbook.xml"))
        first = wb.find("m:sheets/m:sheet", ns)
        rid = first.get(f"{{{_REL_NS}}}id")
        rels = ET.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
        target = next(r.get("Target") for r in rels if r.get("Id") == rid)
        target = target.lstrip("/")
        sheet_path = target if target.startswith("xl/") else f"xl/{target}"
        shared = []
        if "xl/sharedStrings.xml" in zf.namelist():
            for si in ET.fromstring(zf.read("xl/sharedStrings.xml")).findall("m:si", ns):
                shared.append("".join(t.text or "" for t in si.iter(f"{{{_NS}}}t")))
        sheet = ET.fromstring(zf.read(sheet_path))
    rows = []
    for row in sheet.iter(f"{{{_NS}}}row"):
        values: dict[int, str] = {}
        for pos, c in enumerate(row.findall("m:c", ns)):
            ref = c.get("r")
            idx = _col_index(ref) if ref else pos
            kind = c.get("t")
            if kind == "inlineStr":
                is_ = c.find("m:is", ns)
                values[idx] = "".join(t.text or "" for t in is_.iter(f"{{{_NS}}}t")) if is_ is not None else ""
            else:
                v = c.find("m:v", ns)
                if v is None:
                    continue
                values[idx] = shared[int(v.text)] if kind == "s" else (v.text or "")
        width = max(values) + 1 if values else 0
        rows.append([_unescape(values[i]) if i in values else None for i in range(width)])
    if not rows:
        return [], []
    return rows[0], rows[1:]


def write_spreadsheets(df: DataFrame, path: str, sheet_rows: int = SHEET_ROW_LIMIT) -> DataFrame:
    """Write each partition as one or more workbooks under ``path``; returns the manifest ``(file, rows)``.

    Files are written under a temporary name and then moved into place, so a retried task
    replaces its own output instead of leaving a partial workbook.
    """
    header = df.columns
    run_id = uuid.uuid4().hex[:8]

    def write(batches):
        import pandas as pd
        from pyarrow import fs as pafs
        from pyspark import TaskContext

        part = TaskContext.get().partitionId()
        filesystem, base = pafs.FileSystem.from_uri(path)
        filesystem.create_dir(base, recursive=True)
        buffer, chunk, out = [], 0, []

        def flush():
            nonlocal buffer, chunk
            name = f"{base}/part-{part:05d}-{chunk:03d}-{run_id}.xlsx"
            tmp = f"{base}/_tmp-{part:05d}-{chunk:03d}-{uuid.uuid4().hex[:8]}"
            with filesystem.open_output_stream(tmp) as f:
                f.write(workbook_bytes(header, buffer))
            filesystem.move(tmp, name)
            out.append((name, len(buffer)))
            buffer, chunk = [], chunk + 1

        for pdf in batches:
            for rec in pdf.astype(object).where(pdf.notna(), None).itertuples(index=False, name=None):
                buffer.append(rec)
                if len(buffer) >= sheet_rows:
                    flush()
        if buffer:
            flush()
        yield pd.DataFrame(out, columns=["file", "rows"])

    string_df = df.select(*[F.col(c).cast("string").alias(c) for c in header])
    manifest = string_df.mapInPandas(write, "file string, rows long").collect()
    return df.sparkSession.createDataFrame(manifest, "file string, rows long")


def read_spreadsheets(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read the first sheet of every workbook in a folder, first row as header, typed by ``schema``."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    names = schema.fieldNames()
    out_schema = ", ".join(f"`{n}` string" for n in names)

    def parse(batches):
        import pandas as pd

        for pdf in batches:
            records = []
            for content in pdf["content"]:
                header, rows = parse_workbook(bytes(content))
                pos = {h: i for i, h in enumerate(header) if h is not None}
                for r in rows:
                    records.append([r[pos[n]] if n in pos and pos[n] < len(r) else None for n in names])
            yield pd.DataFrame(records, columns=names, dtype=object)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx").load(path).select("content")
    raw = files.mapInPandas(parse, out_schema)
    return raw.select(*[F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in schema.fields])
