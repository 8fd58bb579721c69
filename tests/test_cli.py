import pytest

from evenkeel.cli import main
from tests.small_shop import TABLES
from tests.support import data_dir, write_parquet


@pytest.fixture
def evenkeel(spark, tmp_path, capsys):
    """Provide a CLI runner for a two-table project that returns the exit code and captured output."""
    paths = {
        f"{name}_{side}": write_parquet(
            tmp_path / f"{name}_{side}.parquet", schema, rows
        )
        for name, (schema, *sides) in TABLES.items()
        for side, rows in zip("AB", sides)
    }
    project_file = tmp_path / "project.toml"
    project_file.write_text(f"""
        warehouse = "{tmp_path}/warehouse"

        [tables.client]
        key = ["id"]
        side_a = "{paths["CLIENT_A"]}"
        side_b = {{ path = "{paths["CLIENT_B"]}", required = ["id"] }}

        [tables.invoice]
        key = ["id"]
        foreign_keys = [{{ columns = ["client"], parent = "client" }}]
        limits_b = [{{ column = "state", rule = "MAX_CHARS", bound = 5 }}]
        side_a = "{paths["INVOICE_A"]}"
        side_b = "{paths["INVOICE_B"]}"
    """)

    def run_command(command):
        exit_code = main([str(project_file), *command.split()])
        return exit_code, "".join(capsys.readouterr())

    return run_command


def test_end_to_end_workflow(evenkeel):
    for command, expected_code, expected_output in [
        ("check", 0, "issue_type"),
        ("sync-gaps", 2, "never"),
        ("gaps", 0, "DIFF"),
        ("sync-gaps --max-age 0.000001", 2, "last analyzed"),
        ("gaps --latest", 0, "report 1: 2 of 2 tables differ"),
        ("sync-gaps --max-tables 0", 0, "no table to run"),
        (
            "sync-list client --exclude-columns stamp",
            0,
            "run 1 (dry): SUCCESS_WITH_CONFLICTS",
        ),
        ("configure invoice --direction A_TO_B", 0, ""),
        ("sync", 1, "INVOICE: FAILED"),
        ("sync-table invoice --mode UPDATE", 0, "updated_a_to_b=1"),
        ("compact", 0, "side_b/INVOICE"),
        ("status --runs 1", 0, "SYNC_TABLE"),
        ("status 2", 0, "run 2: PARTIAL"),
        ("open-conflicts", 0, "ID=2"),
        (
            "options backfill=LINEAGE verify_foreign_keys=true",
            0,
            "verify_foreign_keys=True",
        ),
        ("purge 30", 0, "rows_kept"),
        ("reset --yes", 0, "rows_after"),
        ("options", 0, "backfill=LINEAGE"),
        ("unused", 0, "/warehouse/data/"),
    ]:
        exit_code, output = evenkeel(command)
        assert (exit_code, expected_output in output) == (
            expected_code,
            True,
        ), f"{command}: {output}"


@pytest.mark.parametrize(
    "command",
    ["sync client", "status 7", "purge 0", "options size=9", "options backfill=YES"],
)
def test_invalid_commands_exit_with_code_2(evenkeel, command):
    exit_code, output = evenkeel(command)
    assert exit_code == 2 and "error:" in output


def test_project_loads_key_and_limits_from_data_dictionary(spark, tmp_path, capsys):
    folder = data_dir("sf0.001")
    (tmp_path / "project.toml").write_text(f"""
        warehouse = "{tmp_path}/warehouse"
        dictionary = "{folder}/dict_tables.parquet"
        tables.buyer = {{ side_a = "{folder}/buyer_a.parquet", side_b = "{folder}/buyer_b.parquet" }}
    """)
    assert main([str(tmp_path / "project.toml"), "sync"]) == 0
    assert "BUYER: SUCCESS_WITH_CONFLICTS" in capsys.readouterr().out


def test_invalid_project_file_exits_with_code_2(spark, tmp_path):
    (tmp_path / "project.toml").write_text("[tables.t]\nkeys = 1")
    assert main([str(tmp_path / "project.toml"), "check"]) == 2
