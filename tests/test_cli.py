import pytest

from tablewright import cli
from tablewright.catalog import get_queries


@pytest.mark.parametrize("command", [[], *[[name] for name in cli.JOBS]], ids=" ".join)
def test_help(command, capsys):
    with pytest.raises(SystemExit) as exc_info:
        cli.main([*command, "--help"])
    assert exc_info.value.code == 0 and "usage:" in capsys.readouterr().out


def test_queries_command_lists_all_queries(capsys):
    cli.main(["queries"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        get_queries()
    )
