"""Matrix Market files against their text, and read back in small splits. All entries are made up for the test."""

from pathlib import Path

from tessera.sources import matrix_market


def test_files_are_read_back_however_they_are_split(spark, scratch):
    rows = [(7, k % 50, 2**53 + k, k / 7) for k in range(3000)] + [(7, 0, 0, float("inf")), (7, 0, 0, float("inf")), (8, 1, 0, -0.0)]
    entries = spark.createDataFrame(rows, "operand_id long, i long, j long, v double")
    shapes = spark.createDataFrame([(7, 60, None)], "operand_id long, n_rows long, n_cols long")
    matrix_market.write(entries, shapes, f"{scratch}/mm")
    (small,) = Path(f"{scratch}/mm/operand_id=8").glob("*.txt")
    assert small.read_text().split("\n") == ["%%MatrixMarket matrix coordinate real general", "2 1 1", "2 1 -0.0", ""]
    assert len(list(Path(f"{scratch}/mm/operand_id=7").glob("*.txt"))) == 1
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        found = matrix_market.read(spark, f"{scratch}/mm")
        assert found.count() == len(rows)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    size = {7: (60, 2**53 + 3000), 8: (2, 1)}
    assert sorted(map(repr, map(tuple, found.collect()))) == sorted(repr((o, *size[o], i, j, v)) for o, i, j, v in rows)
