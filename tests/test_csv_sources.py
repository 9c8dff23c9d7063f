"""Raw CSV reading: all-text schema bound by position, RFC 4180 quotes,
NULL for empty fields, short and long records, blank lines, header skipped."""

import os
import tempfile

from refinery.sources.csv import read_raw_csv

# Made-up extract for the test; fields bind by position whatever the header says.
LINES = [
    "A,B,C",
    'x,"y, z",1',
    ',"",2',
    "NULL, pad ,3",
    "short",
    "1,2,3,4,5",
    "",
    "   ",
    '"q""uote",b,c',
]


def test_read_raw_csv(spark):
    folder = tempfile.mkdtemp(prefix="refinery-csv-")
    with open(os.path.join(folder, "orders_001.csv"), "w", encoding="utf-8") as f:
        f.write("\n".join(LINES) + "\n")
    rows = [tuple(r) for r in read_raw_csv(spark, folder, ["a", "b", "c"]).collect()]
    assert rows == [
        ("x", "y, z", "1"),
        (None, None, "2"),
        ("NULL", " pad ", "3"),
        ("short", None, None),
        ("1", "2", "3"),
        ('q"uote', "b", "c"),
    ]


def test_read_inferred_csv(spark):
    from refinery.sources.csv import read_inferred_csv

    folder = tempfile.mkdtemp(prefix="refinery-csv-")
    with open(os.path.join(folder, "customers_001.csv"), "w", encoding="utf-8") as f:
        f.write("id,points,mixed\n1,0123,7\n2,5,x\n")
    df = read_inferred_csv(spark, folder)
    assert df.columns == ["id", "points", "mixed"]
    assert dict(df.dtypes)["points"] == "int" and dict(df.dtypes)["mixed"] == "string"
    assert sorted(r.points for r in df.collect()) == [5, 123]


def test_inferred_read_follows_each_files_header(spark):
    from refinery.sources.csv import read_inferred_csv

    # Made-up extracts whose headers order, spell and hold columns differently.
    folder = tempfile.mkdtemp(prefix="refinery-csv-")
    files = {
        "a 1%2F.csv": "id,quantity,unit_price\n1,3,9.50\n",
        "b+[x].csv": "ID,UNIT_PRICE,QUANTITY\n2,7.25,4\n",
        "c.csv": "id,quantity,note\n3,5,ten\n4,6,\n",
        "d.csv": "",
    }
    for name, text in files.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
            f.write(text)
    df = read_inferred_csv(spark, folder)
    assert {c.lower(): t for c, t in df.dtypes} == {"id": "int", "quantity": "int", "unit_price": "double", "note": "string"}
    rows = sorted(tuple(r) for r in df.selectExpr("id", "quantity", "unit_price", "note").collect())
    assert rows == [(1, 3, 9.5, None), (2, 4, 7.25, None), (3, 5, None, "ten"), (4, 6, None, None)]
