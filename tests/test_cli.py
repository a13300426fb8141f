"""The command-line runner."""

from circulo.__main__ import available, main


def test_lists_every_job(capsys):
    assert main(["list"]) == 0
    out = capsys.readouterr().out
    assert "overdue_loans_report" in out and "integrity_audit" in out
    assert all(fn.__doc__ for fn in available().values())


def test_runs_a_job_with_parameters(spark, small_dir, capsys):
    assert main(["members_joined_by", small_dir, "--param", "year=2019", "--show", "2"]) == 0
    assert "member_id" in capsys.readouterr().out
