"""The command-line runner."""
from hitlex import __main__ as cli
from hitlex.sources import files


def test_job_names_cover_the_jobs():
    names = cli.job_names()
    assert "top_terms" in names and "ingest_all" in names and "load_songs" not in names


def test_run_and_store(spark, data_root, scratch, capsys):
    cli.main(["chart_manifest", data_root + "/sf0.01", "--out", scratch + "/manifest"])
    location = capsys.readouterr().out.strip().splitlines()[-1]
    assert location == scratch + "/manifest"
    assert files.read_stored(spark, scratch + "/manifest").count() > 0
    cli.main(["top_artists_per_station", data_root + "/sf0.01", "--option", "k=3", "--show", "5"])
    assert "pos" in capsys.readouterr().out


def test_options_keep_their_kind():
    assert cli.job_options(cli.jobs.ingest_all, ["strict=false", "folder=/out"]) == {"strict": False, "folder": "/out"}
    assert cli.job_options(cli.jobs.vocabulary_report, ["excluded_titles=A - B", "top=2"]) == {
        "excluded_titles": ["A - B"], "top": 2}
    assert "token_stream_ingest" in cli.job_names()
