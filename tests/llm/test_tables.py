"""Row numbers of tables with repeated rows, clashing names and several files."""

from tidewire.llm.tables import numbered


def test_rows_keep_their_numbers(spark, tmp_path):
    rows = spark.createDataFrame([(i % 3, "x", i % 2) for i in range(40)], "doc_id long, text string, row_id int")
    rows.repartition(4).write.parquet(str(tmp_path / "docs"))
    table = spark.read.parquet(str(tmp_path / "docs"))
    found = [{(r.row_id, tuple(r.row)) for r in numbered(some).collect()} for some in (table, table, table.repartition(7))]
    assert found[0] == found[1] and all(len({number for number, _ in part}) == 40 for part in found)
    assert numbered(table.limit(0)).count() == 0
