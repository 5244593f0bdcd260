import pytest

from tallyweave.cli import JOBS, main
from tallyweave.plans.batches import create_small_dataframe
from tests.compare import assert_same_rows


@pytest.mark.parametrize(
    "command", [[], *([job.__name__.replace("_", "-")] for job in JOBS)], ids=" ".join
)
def test_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        main([*command, "--help"])
    assert capsys.readouterr().out.startswith("usage: tallyweave")


def test_job_accepts_parameters_as_cli_arguments(spark, tmp_path):
    (tmp_path / "prices.txt").write_text("1\nnone\n3\n")
    main(
        [
            "--result",
            f"{tmp_path}/result",
            "mean-price",
            f"{tmp_path}/prices.txt",
            f"{tmp_path}/mean",
            "--no-strict",
        ]
    )
    assert_same_rows(spark.read.parquet(f"{tmp_path}/result"), [(2, 2.0, 1)])


def test_streaming_job_resumes_from_previous_run(spark, tmp_path):
    for run, tags in enumerate(["rock;pop;rock", "pop;pop"]):
        create_small_dataframe(spark, [(tags,)], "tags_lastfm string").write.mode(
            "append"
        ).parquet(f"{tmp_path}/landing")
        main(
            [
                "--result",
                f"{tmp_path}/run{run}",
                "follow-tags",
                f"{tmp_path}/landing",
                f"{tmp_path}/tags",
                "--k",
                "1",
            ]
        )
    assert_same_rows(spark.read.parquet(f"{tmp_path}/run0"), [(1, "rock", 2)])
    assert_same_rows(spark.read.parquet(f"{tmp_path}/run1"), [(1, "pop", 3)])
