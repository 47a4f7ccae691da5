import uuid

import pyarrow.parquet as pq
import pytest

from taxloom.cli import main


@pytest.fixture
def taxloom(spark, tmp_path, capsys):
    """Return a CLI runner that uses a fresh database name per call to simulate a new process."""

    def run(*args, status=0):
        common_args = [
            "--location",
            str(tmp_path / "tables"),
            "--database",
            f"test_{uuid.uuid4().hex}",
        ]
        assert main([*common_args, *map(str, args)]) == status
        return capsys.readouterr().out.replace(" ", "")

    return run


def test_rejects_invalid_commands(taxloom, tmp_path):
    with pytest.raises(SystemExit, match="does not exist"):
        taxloom("refresh")
    (tmp_path / "tables").mkdir()
    for args in (["purge"], ["report", "years", "--year=2014"], ["publish-star"]):
        with pytest.raises(SystemExit):
            taxloom(*args)
