import csv
import gzip
import random
from dataclasses import replace
from datetime import date, datetime
from decimal import Decimal
from itertools import product
from pathlib import Path
from types import SimpleNamespace

import pytest

from splitmart import DEFAULTS
from splitmart.errors import MissingDataError, SettingsError
from splitmart.scaling.scratch import get_shared_dir
from splitmart.schemas import EVENTS, USERS
from splitmart.sources import files, keyed_table
from splitmart.sources.keyed_table import KeyedTable
from splitmart.sources.landing import parse_lines, refused_files, parse_typed_records
from splitmart.sources.landing_folder import read_landing_folder
from splitmart.sources.warehouse import (
    CatalogWarehouse,
    JdbcWarehouse,
    build_partition_predicates,
)
from tests.building import TABLE_SCHEMAS, landed
from tests.comparing import assert_rows_equal, collect_rows
from tests.measuring import measure_task_metrics


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    # Synthetic strings built from characters that CSV writers and readers often corrupt.
    special_chars = [*'a ,"\\\n\r\t#\x00é', "\N{ZERO WIDTH NO-BREAK SPACE}"]
    texts = [
        "".join(parts) for n in range(4) for parts in product(special_chars, repeat=n)
    ]
    texts += [None, "NULL", "\\N", "id,text", "🍵" * 30_000]
    df = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    files.write_csv(df, str(tmp_path))
    assert_rows_equal(files.read_csv(spark, str(tmp_path), df.schema), df)

    stdlib_rows = []
    for path in tmp_path.glob("*.csv"):
        with path.open(newline="", encoding="utf-8") as file:
            stdlib_rows += [
                (int(row["id"]), row["text"]) for row in csv.DictReader(file)
            ]
    assert_rows_equal(stdlib_rows, [(i, text or "") for i, text in enumerate(texts)])


def test_csv_preserves_extreme_values_and_overwrites_previous_export(large, tmp_path):
    timestamps = datetime(1500, 1, 1, 0, 0, 0, 1), datetime(
        2023, 3, 12, 2, 30, 0, 999999
    )
    extreme_row = (
        2**63 - 1,
        timestamps[0],
        -(2**63),
        0,
        0,
        "",
        Decimal("-99999999.99"),
        1,
        None,
        " ",
        timestamps[1],
    )
    df = large.createDataFrame(
        [extreme_row, extreme_row, (1, *[None] * 10)], EVENTS.ddl
    )
    files.write_csv(df.limit(1), str(tmp_path))
    files.write_csv(df, str(tmp_path))
    assert_rows_equal(files.read_csv(large, str(tmp_path), EVENTS.ddl), df)


def test_read_parquet_requires_parquet_files_and_ignores_others(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("not a table")
    for path in (tmp_path, tmp_path / "absent"):
        with pytest.raises(MissingDataError, match="no Parquet files"):
            files.read_parquet(spark, str(path))
    spark.range(2).write.mode("append").parquet(str(tmp_path))
    assert files.read_parquet(spark, str(tmp_path)).count() == 2


def test_replace_days_overwrites_only_matching_partitions(spark, tmp_path):
    def make_daily_df(label: str, *days: int):
        return spark.createDataFrame(
            [(label, date(2023, 6, day)) for day in days], "x string, dt date"
        )

    table = files.DatePartitionedTable(spark, str(tmp_path))
    with pytest.raises(MissingDataError, match="no Parquet files"):
        table.read()
    table.replace_days(make_daily_df("old", 1, 2))
    table.replace_days(make_daily_df("new", 2, 3))
    assert_rows_equal(
        table.read(), make_daily_df("old", 1).union(make_daily_df("new", 2, 3))
    )
    assert (tmp_path / "dt=2023-06-03").is_dir()


class TestKeyedTable:
    @pytest.fixture
    def rows(self, spark):
        return lambda values: spark.createDataFrame(
            list(values.items()), "key int, value string"
        )

    @pytest.fixture
    def table(self, spark, tmp_path):
        """Return a factory that reopens the table on each call, simulating a later run."""
        return lambda: KeyedTable(spark, str(tmp_path / "table"), ["key"])

    def test_upsert_keeps_latest_row_and_supports_null_keys(self, table, rows):
        table().replace(rows({1: "a", 2: "a", None: "a"}))
        snapshot = table().read()
        table().upsert(rows({2: "b", None: "b", 3: "b"}))
        table().upsert(rows({3: None}))
        assert dict(table().read().collect()) == {1: "a", 2: "b", None: "b", 3: None}
        assert {value for _, value in snapshot.collect()} == {"a"}

    def test_uncommitted_write_is_ignored(self, table, rows, tmp_path):
        table().replace(rows({1: "a"}))
        writer = rows({1: "lost", 2: "lost"}).write
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", False)
        writer.parquet(str(tmp_path / "table" / "000000000001-changes"))
        assert collect_rows(table().read()) == [(1, "a")]
        table().upsert(rows({1: "b"}))
        assert collect_rows(table().read()) == [(1, "b")]

    def test_upsert_is_idempotent_per_version(self, table, rows):
        for version, value in ((0, "a"), (0, "again"), (1, "b"), (1, "again")):
            table().upsert(rows({version: value}), version)
        assert dict(table().read().collect()) == {0: "a", 1: "b"}

    def test_pending_changes_are_compacted_at_threshold(self, table, rows, monkeypatch):
        monkeypatch.setattr(keyed_table, "MAX_PENDING_CHANGES", 2)
        for version in range(5):
            table().upsert(rows({version: "new", -1: str(version)}), version)
        assert dict(table().read().collect()) == {-1: "4"} | dict.fromkeys(
            range(5), "new"
        )
        active_dirs = {Path(file).parent.name for file in table().read().inputFiles()}
        superseded_dirs = {Path(folder).name for folder in table().superseded()}
        assert (
            len(active_dirs) == len(superseded_dirs) == 3
            and not active_dirs & superseded_dirs
        )

    def test_small_changes_are_compacted_without_full_rewrite(
        self, spark, table, rows, monkeypatch
    ):
        monkeypatch.setattr(keyed_table, "MAX_PENDING_CHANGES", 2)
        table().replace(
            spark.range(20_000).selectExpr("int(id) key", "md5(string(id)) value")
        )
        for version in range(1, 6):
            table().upsert(rows({version: "new", 0: str(version)}))
        changed = table().read().filter("length(value) < 32")
        assert dict(changed.collect()) == {0: "5"} | dict.fromkeys(range(1, 6), "new")
        active_dirs = {
            Path(file).parent.name.lstrip("0") for file in table().read().inputFiles()
        }
        assert (
            active_dirs == {"-full", "4-folded", "5-changes"}
            and table().read().count() == 20_000
        )

    def test_deleted_key_is_absent_until_reinserted(self, table, rows):
        table().replace(rows({1: "a", 2: "a", 3: "a"}))
        table().delete(table().read().filter("key < 3"))
        assert collect_rows(table().read()) == [(3, "a")]
        table().upsert(rows({2: "b"}))
        assert dict(table().read().collect()) == {2: "b", 3: "a"}

    def test_reading_missing_table_raises(self, table):
        with pytest.raises(MissingDataError):
            table().read()


def make_lines_df(spark, file_contents: dict[str, str]):
    schema = ", ".join(map(" ".join, TABLE_SCHEMAS["landing_lines"].items()))
    return spark.createDataFrame(landed(file_contents), schema)


def test_unknown_columns_are_preserved_and_duplicate_headers_use_first(spark):
    contents = {
        "users-1": 'note,UID,user_id,note,Age\n"a ""b""",1,2,c,NA',
        "users-2": "user_id\n3",
    }
    records = parse_typed_records(
        make_lines_df(spark, contents), USERS, DEFAULTS.landing
    )
    extra_columns = dict(records.select("user_id", "extra_columns").collect())
    assert extra_columns == {1: {"note": 'a "b"', "Age": None}, 3: None}


def test_header_names_and_required_columns_come_from_settings(spark):
    landing = replace(
        DEFAULTS.landing,
        header_names={"account": "user_id"},
        required_columns={"users": ("user_id", "country")},
    )
    contents = {
        "users-1": "account,country\n1,US",
        "users-2": "UID\n2",
        "users-3": "account\n3",
    }
    parsed = parse_lines(make_lines_df(spark, contents), landing, [USERS])
    rejected = refused_files(parsed, landing, [USERS]).drop("feed")
    assert dict(rejected.collect()) == {
        "users-2": "country,user_id",
        "users-3": "country",
    }


def test_lines_of_split_and_compressed_files_are_numbered_in_order(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "2k")
    csv_lines = ["user_id", "", *map(str, range(3000))]
    gz_lines = ["UID", "5"]
    (tmp_path / "users").mkdir()
    (tmp_path / "users" / "a.csv").write_text(
        "\r\n".join(csv_lines), encoding="utf-8-sig"
    )
    (tmp_path / "users" / "b.csv.gz").write_bytes(
        gzip.compress("\n".join(gz_lines).encode())
    )
    (tmp_path / "users" / "notes.txt").write_text("not a feed")
    lines = read_landing_folder(session, str(tmp_path)).orderBy("line_id")
    assert collect_rows(lines.select("line_no", "line")) == [
        *enumerate(csv_lines, 1),
        *enumerate(gz_lines, 1),
    ]
    with pytest.raises(MissingDataError, match="events"):
        read_landing_folder(session, str(tmp_path), [EVENTS])


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_multiline_records_are_reassembled_across_splits(spark, tmp_path, line_end):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    session.conf.set(
        "spark.sql.autoBroadcastJoinThreshold", "-1" if line_end == "\n" else "10m"
    )
    # Synthetic values with embedded lines that look like a header, a record or the end of a field.
    parts = [*'",\n\ra', "\ncountry,user_id,device_type\n", '\nUS,1,"mobile"\n']
    texts = ["".join(combination) for combination in product(parts, repeat=4)]
    rows = [(text, i, texts[-i]) for i, text in enumerate(texts)]
    with (tmp_path / "users.csv").open("w", newline="") as file:
        writer = csv.writer(file, lineterminator=line_end)
        writer.writerows([("country", "user_id", "device_type"), *rows])
    records = parse_typed_records(
        read_landing_folder(session, str(tmp_path)), USERS, DEFAULTS.landing
    )
    assert_rows_equal(records.select("country", "user_id", "device_type"), rows)


def test_unbalanced_quote_or_truncated_line_does_not_corrupt_other_records(
    spark, tmp_path
):
    # Synthetic lines that are intentionally malformed.
    lines = ["user_id,country", '1,U"S', '2,"cut', "3,DE", '4,"A\nB"', '5,"cut', "6,FR"]
    (tmp_path / "users.csv").write_text("\n".join(lines))
    result = (
        read_landing_folder(spark, str(tmp_path))
        .orderBy("line_id")
        .select("line_no", "line")
    )
    assert collect_rows(result) == list(zip([1, 2, 3, 4, 5, 7, 8], lines))


def test_sparse_multiline_records_do_not_trigger_full_shuffle(spark, tmp_path):
    session = spark.newSession()
    rng = random.Random(0)
    session.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    # Synthetic records: some are intentionally malformed, and two span hundreds of lines.
    records = [rng.choice([f"{n},DE", f'{n},"D,E"', f'{n},""']) for n in range(60_000)]
    edge_cases = [
        '1,"A\nB"',
        '2,"cut',
        '3,"' + "x\n" * 700 + '"',
        '4,US"',
        '"\n","' + '""\n' * 300 + '"',
    ]
    records[7000::11_000] = edge_cases
    (tmp_path / "users.csv").write_text("\n".join(records))
    rows = []
    metrics = measure_task_metrics(
        session,
        lambda: rows.extend(read_landing_folder(session, str(tmp_path)).collect()),
    )
    assert [row.line for row in sorted(rows, key=lambda row: row.line_id)] == records
    assert metrics["shuffled"] < len(records) / 5


def test_jdbc_partition_predicates_balance_clustered_and_strided_ids(spark, sample_dir):
    clustered = spark.read.parquet(f"{sample_dir}/shop_users.parquet")
    strided = spark.range(-80_000, 80_000, 16).toDF("user_id")
    for users in (clustered, strided):
        sizes = users.selectExpr(
            *map("count_if({})".format, build_partition_predicates("user_id", 16))
        ).first()
        assert sum(sizes) == users.count() and max(sizes) < 1.3 * sum(sizes) / 16


@pytest.fixture(params=["catalog", "jdbc"])
def warehouse(request, spark, tmp_path, jdbc_url):
    if request.param == "catalog":
        return CatalogWarehouse(spark, "sources_test", str(tmp_path))
    return JdbcWarehouse(
        spark, replace(DEFAULTS.publishing, jdbc_url=jdbc_url, connections=3)
    )


def test_warehouse_table_is_overwritten_and_read_back(spark, warehouse):
    rows = [
        (2**40 + n, None if n % 2 else "é", datetime(2023, 6, 1, 0, 0, 0, n))
        for n in range(9)
    ]
    df = spark.createDataFrame(
        rows, "user_id bigint, variant string, exposure_ts timestamp_ntz"
    )
    warehouse.replace("mart", spark.range(3).toDF("other"))
    warehouse.replace("mart", df)
    assert warehouse.count("mart") == 9
    assert warehouse.read("mart").dtypes == df.dtypes
    assert_rows_equal(warehouse.read("mart"), rows)


@pytest.mark.parametrize(
    "master", ["yarn", "spark://master:7077", "local-cluster[2,1,1024]"]
)
def test_shared_dir_requires_checkpoint_dir_on_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(SettingsError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


@pytest.mark.parametrize("conf", [{}, {"spark.checkpoint.dir": "hdfs:///shared/"}])
def test_shared_dir_is_reused_within_session(conf, tmp_path, monkeypatch):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=lambda path: checkpoint_dirs.append(f"{path}/own"),
    )
    first, second = (
        get_shared_dir(SimpleNamespace(sparkContext=context, conf=conf)) for _ in "12"
    )
    assert first == second and first.startswith(
        "hdfs:///shared" if conf else str(tmp_path)
    )
