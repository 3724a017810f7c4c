"""Merging new cells into a stored product."""

import random
from collections import Counter

import pytest
from pyspark.sql import DataFrameWriter

from tessera.operators.matrix import matrix_multiply
from tessera.plans import stored_product
from tessera.plans.jobs import refresh_product
from tessera.plans.stored_product import StoredProduct

CELLS = "i long, j long, v double"


def by_cell(df):
    return {(r.i, r.j): None if r.v is None else round(r.v, 6) for r in df.collect()}


@pytest.fixture()
def operands(spark):
    draw = random.Random(7)
    cells = lambda n: [(draw.randrange(30), draw.randrange(30), draw.choice([None, 1.0, -2.0, 0.5])) for _ in range(n)]
    return [spark.createDataFrame(cells(n), CELLS) for n in (150, 120, 6, 5)]


def test_merged_batches_equal_the_product_of_all_cells(spark, folder, operands):
    m, n, first, second = operands
    store = StoredProduct(spark, folder)
    store.create(matrix_multiply(m, n), parts=8)
    before = by_cell(store.cells())
    assert before == by_cell(matrix_multiply(m, n))
    changes = store.merge("first", m, first).collect()
    after = by_cell(store.cells())
    assert after == by_cell(matrix_multiply(m, n.unionByName(first)))
    assert {(c.i, c.j) for c in changes} == set(by_cell(matrix_multiply(m, first)))
    for c in changes:
        assert c.existed == ((c.i, c.j) in before)
        assert (None if c.old_v is None else round(c.old_v, 6)) == before.get((c.i, c.j))
        assert (None if c.new_v is None else round(c.new_v, 6)) == after[c.i, c.j]
    again = StoredProduct(spark, folder)
    assert set(again.merge("first", m, first).collect()) == set(changes)
    assert by_cell(again.cells()) == after
    again.merge("second", m, second)
    assert by_cell(store.cells()) == by_cell(matrix_multiply(m, n.unionByName(first).unionByName(second)))


def test_untouched_parts_keep_their_files(spark, folder):
    m = spark.createDataFrame([(i, i, 1.0) for i in range(40)], CELLS)
    store = StoredProduct(spark, folder)
    store.create(matrix_multiply(m, m), parts=16)
    before = set(store.cells().inputFiles())
    store.merge("one row", m, spark.createDataFrame([(3, 9, 2.0)], CELLS))
    gone = before - set(store.cells().inputFiles())
    assert 0 < len(gone) < len(before) / 4
    assert store.cells().count() == 41


def test_lines_are_merged_once(spark, folder, operands):
    m, n, _, _ = operands
    lines = spark.createDataFrame([(1, "n/1", "3,4,2.5"), (2, "n/1", "x,y"), (3, "n/2", "3,4,2.5")],
                                  "line_id long, file string, line string")
    StoredProduct(spark, folder).create(matrix_multiply(m, n))
    refresh_product(spark, folder, m, lines, strict=False, quarantine_path=f"{folder}/bad")
    once = by_cell(StoredProduct(spark, folder).cells())
    refresh_product(spark, folder, m, lines.orderBy("line_id", ascending=False), strict=False)
    assert by_cell(StoredProduct(spark, folder).cells()) == once
    assert spark.read.parquet(f"{folder}/bad").count() == 1
    added = spark.createDataFrame([(3, 4, 2.5), (3, 4, 2.5)], CELLS)
    assert once == by_cell(matrix_multiply(m, n.unionByName(added)))


def test_a_folder_holds_one_product(spark, folder, operands):
    with pytest.raises(ValueError, match="no product"):
        StoredProduct(spark, folder).cells()
    StoredProduct(spark, folder).create(operands[0])
    with pytest.raises(ValueError, match="already holds"):
        StoredProduct(spark, folder).create(operands[0])


def test_a_merge_reads_the_stored_cells_for_one_table(spark, folder, monkeypatch):
    m = spark.createDataFrame([(1, 1, 2.0), (2, 1, 3.0)], "i long, j long, v double")
    stored = StoredProduct(spark, folder)
    stored.create(spark.createDataFrame([(1, 5, 4.0), (2, 5, None), (2, 6, 1.0)], "i long, j long, v double"), parts=1)
    cells, reads = set(stored.cells().inputFiles()), []
    write = DataFrameWriter.parquet
    monkeypatch.setattr(DataFrameWriter, "parquet", lambda writer, path, *args, **options: (
        reads.append(bool(cells & set(writer._df.inputFiles()))), write(writer, path, *args, **options))[1])
    changes = stored.merge("batch", m, spark.createDataFrame([(1, 5, 1.0), (1, 7, 1.0)], "i long, j long, v double"))
    assert sorted(map(tuple, changes.select("i", "j", "existed", "old_v", "new_v").collect())) == [
        (1, 5, True, 4.0, 6.0), (1, 7, False, None, 2.0), (2, 5, True, None, 3.0), (2, 7, False, None, 3.0)]
    assert sorted(map(tuple, stored.cells().collect())) == [
        (1, 5, 6.0), (1, 7, 2.0), (2, 5, 3.0), (2, 6, 1.0), (2, 7, 3.0)]
    assert reads.count(True) == 1


def test_tasks_hold_few_cells_however_many_there_are(spark, folder, monkeypatch):
    monkeypatch.setattr(stored_product, "CELLS_PER_TASK", 20)
    m = spark.createDataFrame([(i, 0, 1.0) for i in range(40)], CELLS)
    store = StoredProduct(spark, folder)

    def most_cells_of_a_task():
        # The names of files begin with the number of the task that wrote them.
        cells = Counter()
        for path in store.cells().inputFiles():
            cells[path.rsplit("/", 1)[1][:10]] += spark.read.parquet(path).count()
        return sum(cells.values()), max(cells.values())

    store.create(matrix_multiply(m, spark.createDataFrame([(0, j, 1.0) for j in range(10)], CELLS)))
    total, most = most_cells_of_a_task()
    assert total == 400 and most <= 40
    store.merge("more", m, spark.createDataFrame([(0, j, 1.0) for j in range(5, 15)], CELLS))
    total, most = most_cells_of_a_task()
    assert total == 600 and most <= 40
