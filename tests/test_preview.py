"""Previews and rendering: names once and sorted, header rows, empty tables, null cells."""

from __future__ import annotations

from quayside.operators.preview import header_line, preview_cells, preview_lines, render_rows


def test_repeated_names_are_previewed_once_in_sorted_order(spark):
    a = spark.createDataFrame([(2, "x"), (1, None), (1, "a")], "id bigint, v string")
    b = spark.createDataFrame([(5, "q")], "id bigint, v string")
    rows = preview_cells(spark, {"a": a, "b": b}, ["b", "a", "b"]).orderBy("table_name", "row_no").collect()
    assert [(r["table_name"], r["row_no"]) for r in rows] == [("a", 0), ("a", 1), ("a", 2), ("a", 3), ("b", 0), ("b", 1)]
    assert [r["cells"] for r in rows[:4]] == [["id", "v"], ["1", None], ["1", "a"], ["2", "x"]]


def test_empty_table_gives_the_header_alone(spark):
    empty = spark.createDataFrame([], "id bigint, name string")
    cells = preview_cells(spark, {"e": empty}, ["e"]).collect()
    assert [(r["row_no"], r["cells"]) for r in cells] == [(0, ["id", "name"])]
    lines = preview_lines(spark, {"e": empty}, ["e"]).collect()
    assert [(r["line_no"], r["line"]) for r in lines] == [(0, "id\tname")]


def test_preview_takes_at_most_ten_rows(spark):
    df = spark.range(100).selectExpr("id", "cast(id * 2 as string) as v")
    lines = preview_lines(spark, {"t": df}, ["t"]).orderBy("line_no").collect()
    assert len(lines) == 11 and lines[10]["line"] == "9\t18"


def test_render_rows_keeps_tabs_inside_values(spark):
    df = spark.createDataFrame([(1, "a\tb", None)], "id bigint, name string, city string")
    assert render_rows(df).first()["line"] == "1\ta\tb\t"
    assert header_line(df) == "id\tname\tcity"
