from linelens.__main__ import available_jobs, main


def test_lists_jobs(capsys):
    assert main(["--list"]) == 0
    listed = capsys.readouterr().out.split()
    assert "std_subscribers" in listed and "word_count" in listed
    assert "calls" not in listed and "write_quarantine" not in listed
    assert set(listed) == set(available_jobs())
