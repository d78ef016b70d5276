import gzip

from lakedock import EvolvingTable
from lakedock.operators.batches import BatchLimits
from lakedock.sources.merged_table import MergedTable
from tests.support import bag, snapshot_files, write_file, stopping_at


def read_rows_without_nulls(spark, table):
    rows = (row.asDict() for row in table.read(spark).orderBy("_file_name").collect())
    return [
        {name: value for name, value in row.items() if value is not None}
        for row in rows
    ]


def test_schema_evolution_adds_columns_and_preserves_existing_rows(spark, tmp_path):
    input_dir = str(tmp_path / "in")
    table = EvolvingTable(str(tmp_path / "table"))
    assert (
        table.load(spark, input_dir) == 0
        and not read_rows_without_nulls(spark, table)
        and table.fill_counts(spark).isEmpty()
    )
    write_file(input_dir, "shop/1", "ID,image\n007,a.jpg,cut\n")
    assert table.load(spark, input_dir) == 1
    initial_snapshot = snapshot_files(table.path)

    write_file(
        input_dir,
        "shop/2",
        '\N{BYTE ORDER MARK}Unit.Price,id,,Image,image," a,`b",source,_source\r\n1,2,3,4,5,6,7,8\r\n',
    )
    write_file(input_dir, "shop/only a header", "grade\n")
    write_file(input_dir, "shop/blank header", " \nx\n")
    # Deliberately truncated gzip file.
    write_file(input_dir, "shop/damaged", gzip.compress(b"lost\nx\n")[:-5])
    assert [table.load(spark, input_dir) for _ in range(2)] == [2, 0]

    second_row = dict(
        zip(
            [
                "unit.price",
                "id",
                "_c2",
                "image3",
                "image4",
                " a,`b",
                "source",
                "__source",
            ],
            "12345678",
        )
    )
    assert read_rows_without_nulls(spark, table) == [
        {"_source": "shop", "_file_name": "1", "id": "007", "image": "a.jpg"},
        {"_source": "shop", "_file_name": "2", **second_row},
    ]
    assert table.read(spark).columns[2:6] == ["id", "image", "grade", "unit.price"]
    assert initial_snapshot.items() < snapshot_files(table.path).items()
    counts_df = table.fill_counts(spark).filter(
        "file_name = '2' AND column_name IN ('id', 'image', 'grade', '_source')"
    )
    assert set(bag(counts_df.drop("source", "file_name"))) == {
        ("id", 1, 1, 1),
        ("image", 1, 1, 0),
        ("grade", 2, 1, 0),
        ("_source", 2, 1, 1),
    }


def test_interrupted_load_exposes_only_committed_batches_and_resumes_without_duplicates(
    spark, tmp_path
):
    input_dir = str(tmp_path / "in")
    table = EvolvingTable(str(tmp_path / "table"))
    for name in "ab":
        write_file(input_dir, f"shop/{name}", f"{name}\nx\nx\n")
    with stopping_at(MergedTable, "merge", call=2):
        table.load(spark, input_dir, limits=BatchLimits(n_files=1))
    assert bag(table.read(spark)) == {("shop", "a", "x"): 2}
    assert table.load(spark, input_dir) == 1
    assert bag(table.read(spark)) == {
        ("shop", "a", "x", None): 2,
        ("shop", "b", None, "x"): 2,
    }
