"""Builders of small staged inputs for the tests."""

import hashlib
import io
import os
import zipfile

from tabulon.sources import manifest as M


def stage(folder: str, key: str, name: str, data: bytes) -> str:
    """Write `data` where the stager would put it for `key` and return the path."""
    h = hashlib.sha1(key.encode()).hexdigest()
    ext = os.path.splitext(name)[1].lower()
    path = os.path.join(folder, "files", h[:2], h + ext)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as f:
        f.write(data)
    return path


def manifest_rows(spark, rows):
    """rows: (staged_path, file_name, source_url, source_file, default_group)."""
    full = [(p, n, n, u, s, g, M.LISTED) for p, n, u, s, g in rows]
    return spark.createDataFrame(full, ", ".join(f"{c} string" for c in M.COLUMNS))


def zip_bytes(members: dict) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for name, data in members.items():
            if name.endswith("/"):
                zf.writestr(zipfile.ZipInfo(name), b"")
            else:
                zf.writestr(name, data)
    return buf.getvalue()


def xlsx_bytes() -> bytes:
    """A minimal workbook: shared and inline strings, a sparse row, a second sheet."""
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rel = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
    wb = f'<workbook {ns} {rel}><sheets><sheet name="a" sheetId="1" r:id="rId1"/><sheet name="b" sheetId="2" r:id="rId2"/></sheets></workbook>'
    rels = (
        '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
        '<Relationship Id="rId1" Target="worksheets/sheet1.xml"/><Relationship Id="rId2" Target="worksheets/sheet2.xml"/></Relationships>'
    )
    sst = f'<sst {ns}><si><t>ID</t></si><si><t>NOME</t></si><si><r><t>Jo</t></r><r><t>ão</t></r></si></sst>'
    s1 = (
        f'<worksheet {ns}><sheetData>'
        '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c><c r="C1" t="inlineStr"><is><t>VALOR</t></is></c></row>'
        '<row r="2"><c r="A2"><v>7</v></c><c r="B2" t="s"><v>2</v></c><c r="C2"><v>1.5</v></c></row>'
        '<row r="3"><c r="A3"><v>8</v></c><c r="C3"><v>45292</v></c></row>'
        '</sheetData></worksheet>'
    )
    s2 = f'<worksheet {ns}><sheetData><row r="1"><c r="A1" t="inlineStr"><is><t>other</t></is></c></row></sheetData></worksheet>'
    return zip_bytes({"xl/workbook.xml": wb, "xl/_rels/workbook.xml.rels": rels, "xl/sharedStrings.xml": sst,
                      "xl/worksheets/sheet1.xml": s1, "xl/worksheets/sheet2.xml": s2})


def ods_bytes() -> bytes:
    """A minimal .ods: repeated cells and rows, an empty cell, a float cell, a second table."""
    t = 'xmlns:table="urn:oasis:names:tc:opendocument:xmlns:table:1.0"'
    o = 'xmlns:office="urn:oasis:names:tc:opendocument:xmlns:office:1.0"'
    x = 'xmlns:text="urn:oasis:names:tc:opendocument:xmlns:text:1.0"'
    cell = '<table:table-cell office:value-type="string"><text:p>{}</text:p></table:table-cell>'
    body = (
        f'<office:document-content {t} {o} {x}><office:body><office:spreadsheet><table:table table:name="a">'
        f'<table:table-row>{cell.format("A")}{cell.format("B")}{cell.format("C")}</table:table-row>'
        '<table:table-row table:number-rows-repeated="2"><table:table-cell office:value-type="float" office:value="3">'
        '<text:p>3,0</text:p></table:table-cell><table:table-cell/>'
        f'{cell.format("z")}</table:table-row>'
        '<table:table-row><table:table-cell table:number-columns-repeated="3" office:value-type="string"><text:p>r</text:p></table:table-cell></table:table-row>'
        '<table:table-row table:number-rows-repeated="1000"><table:table-cell table:number-columns-repeated="3"/></table:table-row>'
        '</table:table><table:table table:name="b"><table:table-row>' + cell.format("q") + '</table:table-row></table:table>'
        '</office:spreadsheet></office:body></office:document-content>'
    )
    return zip_bytes({"mimetype": "application/vnd.oasis.opendocument.spreadsheet", "content.xml": body})
