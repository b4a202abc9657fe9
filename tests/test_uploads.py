"""Parsing of uploaded lines: quoting, null tokens, field counts and quarantine reasons."""

from scrubkit.sources import uploads as up


def test_layouts_and_reasons(spark):
    files = spark.createDataFrame(
        [(1, "header", "census"), (2, "headerless", "census"), (3, "semicolon", "campaign")],
        "file_id bigint, layout string, dataset string")
    # made-up file lines for the test
    lines = spark.createDataFrame([
        (1, 1, '"a","b",c'), (1, 2, 'x,"y, ""q""",NA'), (1, 3, "1,2"), (1, 4, "1,2,3,4"), (1, 5, "   \r"),
        (1, 6, '1,"2,3'), (1, 6, '1,"2,3'), (1, 7, "4,5,6\r"),
        (2, 1, ", ".join(["1"] * 14 + ["?"])), (2, 2, "1, 2"),
        (3, 1, '"x";"y"'), (3, 2, '"u";NA'), (3, 3, '"v";""'),
    ], "file_id bigint, line_no bigint, line string")
    cl = up.classified_lines(files, lines)
    rej = {(r["file_id"], r["line_no"]): r["reason"] for r in up.rejected_lines(cl).collect()}
    assert rej == {(1, 3): "too_few", (1, 4): "too_many", (1, 5): "blank", (1, 6): "bad_quote", (2, 2): "too_few"}
    acc = {(r["file_id"], r["line_no"]): r["values"] for r in up.accepted_lines(cl).collect()}
    assert acc[(1, 2)] == ["x", 'y, "q"', None]
    assert acc[(1, 7)] == ["4", "5", "6"]
    assert acc[(2, 1)][-1] is None and len(acc[(2, 1)]) == 15
    assert acc[(3, 2)] == ["u", None] and acc[(3, 3)] == ["v", None]
    names = {r["file_id"]: r["names"] for r in cl.where("line_no = 2").collect()}
    assert names[1] == ["a", "b", "c"] and names[3] == ["x", "y"]


def test_inferred_types(spark):
    vals = spark.createDataFrame([(1, 1, "n", "1"), (1, 2, "n", None), (1, 1, "d", "1.5"), (1, 2, "d", "2"), (1, 1, "s", "x")],
                                 "file_id bigint, line_no bigint, column string, value string")
    t = {r["column"]: r["inferred_type"] for r in up.inferred_types(vals).collect()}
    assert t == {"n": "bigint", "d": "double", "s": "string"}
