from pathlib import Path

import pytest

from feedtally.config import CONFIG_ENV_VAR, Config, ConfigError, load_config

EXAMPLES = Path(__file__).resolve().parents[1] / "examples"

# Dummy password for testing only.
PASSWORD = "not-a-real-password"


def load_config_text(tmp_path, text):
    (tmp_path / "job.toml").write_text(text)
    return load_config(str(tmp_path / "job.toml"))


def test_interpolates_database_and_env_vars_without_exposing_password(monkeypatch):
    monkeypatch.setenv(CONFIG_ENV_VAR, str(EXAMPLES / "count_inserts.toml"))
    monkeypatch.setenv("COUNT_DB_PASSWORD", PASSWORD)
    config = load_config(database="shop")
    assert config.source.topic_prefix == "shop" and config.job.folder.endswith("/shop")
    assert config.count_database.options["password"] == PASSWORD
    assert PASSWORD not in repr(config)


def test_snapshot_example_specifies_database():
    assert (
        load_config(str(EXAMPLES / "size_snapshots.toml")).selection.database == "shop"
    )


def test_defaults_for_restarts_batches_and_retries(tmp_path):
    config = load_config_text(
        tmp_path, '[job]\nfolder = "f"\n[count_database]\nurl = "jdbc:derby:x"'
    )
    assert (config.job.restarts, config.job.restart_delay_seconds) == (2, 2)
    assert (config.count_database.batch_rows, config.count_database.retries) == (
        1_000,
        5,
    )
    assert config.job.checkpoint_path("counts") == "f/checkpoints/counts"


def test_config_is_empty_when_no_file_is_specified(monkeypatch):
    monkeypatch.delenv(CONFIG_ENV_VAR, raising=False)
    assert load_config() == Config()
    with pytest.raises(ConfigError, match=r"\[source\]"):
        load_config().require("source")


@pytest.mark.parametrize(
    ("text", "complaint"),
    [
        ("[job", "cannot read"),
        ("[jobs]", r"unknown section \[jobs\]"),
        ('[job]\nfolder = "f"\nrestart = 1', "restart"),
        ('[job]\nfolder = "${FEEDTALLY_UNSET}"', "not set"),
        ('[job]\nfolder = "f"\nclock = "sun"', "clock must be"),
        ('[job]\nfolder = "f"\ncount_type = "float"', "count_type must be"),
        ('[job]\nfolder = "f"\nutc_offset = "Europe/Berlin"', "utc_offset must be"),
        ('[job]\nfolder = "f"\nhost_zone = "+08:00"', "host_zone must be"),
        ('[source]\ndata_dir = "d"\nenvelope_form = "boxed"', "envelope_form must be"),
        ('[source]\nkind = "pigeon"', "kind must be"),
        ('[source]\nkind = "kafka"', "needs topic_prefix"),
        ('[selection]\nschemas = "public"', "must be lists"),
    ],
)
def test_invalid_config_raises_descriptive_error(tmp_path, text, complaint):
    with pytest.raises(ConfigError, match=complaint):
        load_config_text(tmp_path, text)
