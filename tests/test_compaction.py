from math import ceil

import pyarrow.parquet as pq
import pytest

from splitmart.sources.compaction import compact, get_partition_file_stats
from splitmart.sources.files import DatePartitionedTable
from tests.comparing import assert_rows_equal
from tests.measuring import measure_task_metrics

TARGET_BYTES = 100_000


def test_compaction_writes_sorted_files_and_recovers_from_interruption(
    large, tmp_path, monkeypatch
):
    table_dir = tmp_path / "table"
    df = large.range(9000, numPartitions=6).selectExpr(
        "if(id % 3 = 0, 7, id % 500) AS user_id",
        "md5(string(id DIV 6)) || id AS payload",
        "date_add(DATE '2023-06-01', int(id % 50 = 0)) AS dt",
    )
    df.write.parquet(str(table_dir), partitionBy="dt", compression="none")
    table = DatePartitionedTable(large, str(table_dir))
    partition_stats = get_partition_file_stats(table).collect()
    expected_file_counts = {
        f"dt={row.dt}": ceil(row.bytes / TARGET_BYTES) for row in partition_stats
    }

    def truncate_and_fail(_, __):
        df.limit(0).write.parquet(str(table_dir), mode="overwrite", partitionBy="dt")
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(DatePartitionedTable, "_write_days", truncate_and_fail)
        compact(table, ["user_id", "payload"], TARGET_BYTES)
    table.finish_rewrite()
    for partition, file_count in expected_file_counts.items():
        files = sorted((table_dir / partition).glob("*.parquet"))
        contents = (pq.ParquetFile(file).read().to_pylist() for file in files)
        stored_rows = [tuple(row.values()) for content in contents for row in content]
        assert len(files) == file_count and stored_rows == sorted(stored_rows)
    assert max(expected_file_counts.values()) > 1

    compact(table, ["user_id", "payload"], TARGET_BYTES)
    files_before = set(table_dir.rglob("*.parquet"))
    late_df = df.filter("dt = '2023-06-02'")
    table.append(late_df)
    compact(table, ["user_id", "payload"], TARGET_BYTES)
    new_files = set(table_dir.rglob("*.parquet")) - files_before
    assert [file.parent.name for file in new_files] == ["dt=2023-06-02"]
    assert_rows_equal(table.read(), df.union(late_df))


def test_compaction_splits_partition_evenly_with_one_shuffle(large, tmp_path):
    df = large.range(100_000, numPartitions=8).selectExpr(
        "if(id % 3 > 0, 7, id) AS user_id",
        "md5(string(id)) AS payload",
        "DATE '2023-06-01' AS dt",
    )
    df.write.parquet(str(tmp_path / "table"), partitionBy="dt")
    table = DatePartitionedTable(large, str(tmp_path / "table"))
    target_bytes = ceil(get_partition_file_stats(table).first().bytes / 5)
    assert (
        measure_task_metrics(large, lambda: compact(table, ["user_id"], target_bytes))[
            "shuffled"
        ]
        < 120_000
    )
    row_counts = [
        pq.read_metadata(file).num_rows
        for file in (tmp_path / "table").rglob("*.parquet")
    ]
    assert (
        len(row_counts) == 5 and sum(row_counts) == 100_000 and max(row_counts) < 23_000
    )
