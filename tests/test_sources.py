"""Sources: workbooks read row by row, and key ranges for split reads of database tables."""

import io
import tracemalloc
import zipfile

from macropanel.sources.files import key_ranges

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
LINKS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def workbook(rows: list[str]) -> bytes:
    """A made-up workbook with a table of strings and a date style."""
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as z:
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{MAIN}" xmlns:r="{LINKS}"><sheets><sheet name="A" r:id="r1"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels", '<Relationships><Relationship Id="r1" Target="worksheets/one.xml"/></Relationships>')
        z.writestr("xl/sharedStrings.xml", f'<sst xmlns="{MAIN}"><si><t>plain</t></si><si><r><t>in </t></r><r><t>parts</t></r></si></sst>')
        z.writestr("xl/styles.xml", f'<styleSheet xmlns="{MAIN}"><cellXfs><xf numFmtId="0"/><xf numFmtId="14"/></cellXfs></styleSheet>')
        z.writestr("xl/worksheets/one.xml", f'<worksheet xmlns="{MAIN}"><sheetData>{"".join(rows)}</sheetData></worksheet>')
    return out.getvalue()


def test_key_ranges_hold_every_row_once_in_equal_parts(spark):
    crowded = [*range(1000), *range(10**9, 10**9 + 1000), None]
    keys = spark.createDataFrame([(k,) for k in crowded], "id bigint")
    counts = [keys.where(condition).count() for condition in key_ranges(keys, "id", 4)]
    assert sum(counts) == len(crowded) and len(counts) == 4 and max(counts) < 600
    one = keys.where("id = 5")
    assert sum(one.where(c).count() for c in key_ranges(one, "id", 4)) == 1
    assert key_ranges(keys.where("false"), "id", 4) == ["1 = 1"]
