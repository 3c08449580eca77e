"""Small workbooks written part by part, made up for the tests."""

import io
import zipfile

MAIN = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
STYLES = (
    f'<styleSheet {MAIN}><numFmts count="3"><numFmt numFmtId="164" formatCode="yyyy&quot;年&quot;m&quot;月&quot;"/>'
    '<numFmt numFmtId="165" formatCode="#,##0.00;[Red]\\-#,##0.00&quot;days&quot;"/><numFmt numFmtId="166" formatCode="[h]:mm"/></numFmts>'
    '<cellXfs count="5"><xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="164"/><xf numFmtId="165"/><xf numFmtId="166"/></cellXfs></styleSheet>'
)


def cell(value, ref=""):
    """XML of one cell: text, a number, a boolean, None for an empty one, or XML as it is."""
    at = f' r="{ref}"' if ref else ""
    if value is None:
        return f'<c{at} s="1"/>'
    if isinstance(value, bool):
        return f'<c{at} t="b"><v>{int(value)}</v></c>'
    if isinstance(value, (int, float)):
        return f"<c{at}><v>{value!r}</v></c>"
    return value if value.startswith("<c") else f'<c{at} t="inlineStr"><is><t>{value}</t></is></c>'


def rows_xml(rows):
    return "".join("<row>" + "".join(map(cell, row)) + "</row>" for row in rows)


def workbook(sheets, since_1904=False, strings=""):
    """Bytes of a workbook; ``sheets`` maps names to lists of rows or to the XML of the rows."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as file:
        names = list(sheets)
        listed = "".join(f'<sheet name="{n}" sheetId="{i}" r:id="r{i}"/>' for i, n in enumerate(names))
        base = '<workbookPr date1904="1"/>' if since_1904 else "<workbookPr/>"
        file.writestr("xl/workbook.xml", f'<workbook {MAIN} xmlns:r="{REL}">{base}<sheets>{listed}</sheets></workbook>')
        links = "".join(f'<Relationship Id="r{i}" Type="{REL}/worksheet" Target="worksheets/s{i}.xml"/>' for i in reversed(range(len(names))))
        file.writestr("xl/_rels/workbook.xml.rels", f'<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">{links}</Relationships>')
        file.writestr("xl/styles.xml", STYLES)
        if strings:
            file.writestr("xl/sharedStrings.xml", f"<sst {MAIN}>{strings}</sst>")
        for i, name in enumerate(names):
            rows = sheets[name]
            body = rows if isinstance(rows, str) else rows_xml(rows)
            file.writestr(f"xl/worksheets/s{i}.xml", f"<worksheet {MAIN}><sheetData>{body}</sheetData></worksheet>")
    return buffer.getvalue()


def cut_short(content):
    """A workbook whose last sheet breaks off in the middle."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(io.BytesIO(content)) as old, zipfile.ZipFile(buffer, "w") as new:
        for name in old.namelist():
            data = old.read(name)
            new.writestr(name, data[: len(data) // 2] if name == old.namelist()[-1] else data)
    return buffer.getvalue()
