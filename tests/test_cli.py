"""The command line lists every job and runs one."""

from dispatchlake.__main__ import main
from dispatchlake.plans.catalog import jobs


def test_list_names_every_job(capsys):
    assert main(["list"]) == 0
    printed = [line.split()[0] for line in capsys.readouterr().out.splitlines() if line.strip()]
    assert printed == sorted(jobs())
    assert len(printed) == 72
