from brezo.operators.csv_profile import profile_columns
from brezo.sources.readers import scan_csv_texts

#: A made-up file with everything that quoting has to carry.
FILE = """id,big,ratio,note,none,spaced
1,9223372036854775807,1.50,"a, b",NA, 1
01,9223372036854775808,1.5,"say ""hi""
twice",,2
+1,-1,-0.0,NA,"",2
2,NA,0e3," x",NA,2
"""


def test_types_and_counts(spark, scratch):
    path = f"{scratch}/table.csv"
    with open(path, "w", encoding="utf-8") as file:
        file.write(FILE)
    table = scan_csv_texts(spark, path)
    assert {r.note for r in table.collect()} == {"a, b", 'say "hi"\ntwice', "NA", " x"}
    assert [tuple(r) for r in profile_columns(table).orderBy("position").collect()] == [
        (0, "id", "bigint", 4, 0, 2),
        (1, "big", "double", 3, 1, 2),
        (2, "ratio", "double", 4, 0, 2),
        (3, "note", "string", 3, 1, 3),
        (4, "none", "string", 0, 4, 0),
        (5, "spaced", "string", 4, 0, 2),
    ]
    empty = [tuple(r) for r in profile_columns(table.limit(0)).orderBy("position").collect()]
    assert empty[0] == (0, "id", "string", 0, 0, 0) and len(empty) == 6
