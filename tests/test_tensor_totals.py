"""Totals of tensors whose entries are dealt to many tasks."""

from tessera.plans import tensor_reports


def test_totals_of_entries_in_many_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tensor_reports, "TASK_ENTRIES", 4)
    catalog = "operand_id long, kind string, layout string, tensor_order int"
    spark.createDataFrame([(1, "tensor", "table", 3)], catalog).write.parquet(f"{tmp_path}/operands.parquet")
    rows = [(1, [i % 2, i % 3, i], float(i)) for i in range(60)]
    spark.createDataFrame(rows, "operand_id long, coords array<long>, v double").write.parquet(f"{tmp_path}/tensor_entries.parquet")
    totals = tensor_reports.tensor_totals(spark, str(tmp_path)).collect()
    found = {(r.c0, r.c1, r.c2): (r.total, r.cells) for r in totals}
    assert len(found) == len(totals) == 60 * 4 + 6 + 3 + 2 + 1
    assert found[None, None, None] == (sum(range(60)), 60)
    assert found[1, None, None] == (sum(range(1, 60, 2)), 30)
