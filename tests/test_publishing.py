"""Published forecasts and exports change all at once or not at all."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from crema.operators.publish import read_runs, save_rows, write_run
from crema.sources.versions import replace_csv, replace_folders


def run(spark, *values):
    rows = [(dt.datetime(2023, 1, day), n) for day, n in values]
    return spark.createDataFrame(rows, "prediction_run_date timestamp_ntz, n long")


def stored(spark, path):
    return sorted((r.prediction_run_date.day, r.n) for r in read_runs(spark, path).collect())


@pytest.mark.parametrize("written", [None, "n = 7", "true"])
def test_a_stopped_publication_changes_nothing(spark, tmp_path, written):
    path = str(tmp_path / "fact")
    assert read_runs(spark, path) is None
    write_run(run(spark, (1, 1), (1, 2), (2, 3)), path)

    def stop(rows, folder):
        if written:
            save_rows(rows.where(written), folder)
        raise InterruptedError

    batch = run(spark, (2, 7), (3, 8))
    with pytest.raises(InterruptedError):
        write_run(batch, path, save=stop)
    assert stored(spark, path) == [(1, 1), (1, 2), (2, 3)]
    for _ in range(2):
        write_run(batch, path)
        assert stored(spark, path) == [(1, 1), (1, 2), (2, 7), (3, 8)]


def test_other_writers_are_noticed(spark, tmp_path, monkeypatch):
    from crema.sources import versions

    replace_folders(spark, str(tmp_path), {"a": "x"})
    monkeypatch.setattr(versions, "_newest", lambda *_: (0, {}))  # as seen before the other writer was done
    with pytest.raises(Exception, match="exist"):
        replace_folders(spark, str(tmp_path), {"a": "y"})
    monkeypatch.undo()
    assert versions.current_folders(spark, str(tmp_path)) == {"a": f"{tmp_path}/x"}


def test_an_export_replaces_the_last_one(spark, tmp_path):
    path = tmp_path / "forecast.csv"
    for n in (1, 2):
        replace_csv(spark.range(n).select("id", F.lit("é, x").alias("name")), str(path))
    assert path.read_bytes().decode("utf-8-sig").splitlines() == ["id,name", '0,"é, x"', '1,"é, x"']
    assert path.read_bytes()[:3] == b"\xef\xbb\xbf"
    assert [p.name for p in tmp_path.iterdir() if not p.name.endswith(".crc")] == ["forecast.csv"]
