import shutil
from datetime import date
from pathlib import Path

import pytest

from splitmart import DEFAULTS, cli, load_settings, session
from splitmart.catalog import JOBS, STEPS, STREAMS
from splitmart.errors import SettingsError
from splitmart.settings import Metric
from tests.building import make_assignments, at, event

REPO_ROOT = Path(__file__).parents[1]


@pytest.fixture
def settings_from(tmp_path):
    def load(text: str):
        (tmp_path / "settings.toml").write_text(text)
        return load_settings(str(tmp_path / "settings.toml"))

    return load


@pytest.fixture
def command(spark, monkeypatch, capsys):
    monkeypatch.setattr(cli, "build_session", lambda: spark)

    def run(*args: object) -> tuple[int, str]:
        exit_code = cli.main(list(map(str, args)))
        return exit_code, "".join(capsys.readouterr())

    return run


def test_example_settings_file_matches_defaults():
    assert load_settings(str(REPO_ROOT / "settings.example.toml")) == DEFAULTS


def test_settings_file_overrides_only_specified_keys(settings_from):
    settings = settings_from("""
        metrics = [{name = "spend", role = "primary", column = "revenue"}]
        [experiment]
        end_date = 2023-07-01
        """)
    assert settings.metrics == (Metric("spend", "primary", "revenue"),)
    assert settings.experiment.end_date == date(2023, 7, 1)
    assert settings.experiment.start_date == DEFAULTS.experiment.start_date


@pytest.mark.parametrize(
    "text, message",
    [
        ("experiment.windw = 3", "unknown settings: windw"),
        ("experiment.alpha = 1.5", "alpha"),
        ("experiment.traffic_split = {control = 0.5, treatment = 0.6}", "add up to 1"),
        ("experiment.start_date = '2023-06-01'", "start_date"),
        ("experiment = 3", "experiment"),
        ("events.price_basis = 'gross'", "price_basis"),
        ("metrics = [{name = 'spend'}]", "metric"),
        ("metrics = [{name = 'spend', role = 'primary', column = 'spent'}]", "spent"),
        ("not toml", "settings.toml"),
    ],
)
def test_rejects_invalid_settings(settings_from, text, message):
    with pytest.raises(SettingsError, match=message):
        settings_from(text)


def test_all_catalog_entries_are_listed_and_documented(command):
    exit_code, output = command("list")
    readme = (REPO_ROOT / "README.md").read_text()
    assert exit_code == 0
    for name in (*JOBS, *STEPS, *STREAMS):
        assert f"  {name}: " in output and f"`{name}`" in readme


def test_run_prints_and_saves_job_result(spark, command, tables, tmp_path):
    data_dir = tables(
        experiment_assignments=make_assignments({1: "control", 2: " control"})
    )
    exit_code, output = command(
        "run", "variant_split", "--data", data_dir, "--save", tmp_path / "result"
    )
    assert exit_code == 0 and "|control|2" in output
    assert spark.read.parquet(str(tmp_path / "result")).collect() == [("control", 2)]


def test_steps_read_upstream_tables_from_output_dir(command, tables, tmp_path):
    events = [event(user, user, "view_product", at()) for user in range(40)]
    events += [event(100 + user, user, "purchase", at(hours=1)) for user in range(21)]
    variants = {user: "treatment" if user < 20 else "control" for user in range(40)}
    data_dir = tables(
        shop_events=events, experiment_assignments=make_assignments(variants)
    )
    path_args = "--data", data_dir, "--output", tmp_path / "output"

    exit_code, message = command("steps", "publish_marts", *path_args)
    assert exit_code == 1 and "no table has been written" in message
    assert (
        command(
            "steps", "store_clean_events", "store_sessions", "build_marts", *path_args
        )[0]
        == 0
    )
    exit_code, output = command("steps", "publish_marts", "decide", *path_args)
    assert exit_code == 0 and "|ship" in output


def test_stream_ingests_files_from_inbox(spark, command, tables, tmp_path):
    (tmp_path / "inbox").mkdir()
    data_dir = tables(shop_events=[event(1, 1, "search", at())] * 2)
    shutil.copy(Path(data_dir, "shop_events.parquet"), tmp_path / "inbox")
    path_args = (
        "--inbox",
        tmp_path / "inbox",
        "--data",
        data_dir,
        "--output",
        tmp_path / "output",
    )
    assert command("follow", "unique_events", *path_args)[0] == 0
    assert (
        spark.read.parquet(str(tmp_path / "output/streams/unique_events/table")).count()
        == 1
    )


def test_steps_require_output_dir(command, empty_dir):
    exit_code, message = command("steps", "build_marts", "--data", empty_dir)
    assert exit_code == 1 and "--output" in message


def test_shuffle_partitions_scale_with_input_unless_configured(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(session, "INPUT_BYTES_PER_PARTITION", 10)
    (tmp_path / "input").write_bytes(bytes(50_000))
    new_session = spark.newSession()
    conf_key = "spark.sql.shuffle.partitions"
    session.tune_shuffle_partitions(new_session, str(tmp_path))
    assert new_session.conf.get(conf_key) == "8"
    new_session.conf.unset(conf_key)
    session.tune_shuffle_partitions(new_session, str(tmp_path))
    assert new_session.conf.get(conf_key) == "5000"
