from pathlib import Path

import pytest

from feedtally.catalog import ARCHIVE_JOBS, CONFIGURED_JOBS
from feedtally.cli import main
from tests.builders import DAY, heartbeat, message
from tests.compare import collect_rows


@pytest.fixture(scope="module")
def data_dir(tables):
    changes = [
        message("c"),
        message("c", DAY),
        message("c", db="other"),
        message("r", 1),
        message("r", 2),
    ]
    return tables(change_feed=[*changes, heartbeat(DAY + 10)])


@pytest.fixture
def settings_file(tmp_path, data_dir):
    def write_config(folder, extra_toml):
        path = tmp_path / "job.toml"
        path.write_text(
            f'[source]\ndata_dir = "{data_dir}"\n[job]\nfolder = "{tmp_path}/{folder}"\n{extra_toml}'
        )
        return str(path)

    return write_config


def test_help_and_documentation_list_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_tokens = capsys.readouterr().out.split()
    docs_text = (Path(__file__).resolve().parents[1] / "docs" / "jobs.md").read_text(
        encoding="utf-8"
    )
    for job in (*CONFIGURED_JOBS, *ARCHIVE_JOBS):
        assert job.__name__ in help_tokens and f"| `{job.__name__}` |" in docs_text


def test_counting_job_output_is_valid_audit_input(spark, settings_file, tmp_path):
    main(["count_inserts", "shop", "--config", settings_file("job", ""), "--rows", "0"])
    main(
        [
            "count_table_consistency",
            str(tmp_path / "job"),
            "--save",
            str(tmp_path / "result"),
        ]
    )
    assert collect_rows(spark.read.parquet(str(tmp_path / "result")), "verdict") == [
        ("equal",),
        ("no_hour_row",),
    ]


def test_snapshot_job_prints_sessions(settings_file, capsys):
    main(
        [
            "size_snapshots",
            "--config",
            settings_file("sessions", '[selection]\ndatabase = "shop"'),
            "--rows",
            "0",
        ]
    )
    assert capsys.readouterr().out == "窗口的大小是：2\n"


def test_prints_result_without_save_option(data_dir, capsys):
    main(["top_tables_daily", data_dir])
    assert "insert_share" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("command", "complaint"),
    [
        (["deliver_counts", "anywhere"], "[count_database]"),
        (["count_by_deadline"], "needs the arrival clock"),
        (["list_corrections"], "no message is ever late"),
    ],
)
def test_invalid_config_exits_with_error_message(
    settings_file, capsys, command, complaint
):
    with pytest.raises(SystemExit) as exc_info:
        main([*command, "--config", settings_file("job", 'clock = "wall"')])
    assert exc_info.value.code == 2 and complaint in capsys.readouterr().err
