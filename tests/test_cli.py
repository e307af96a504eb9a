import pytest

from pricecast import cli
from pricecast.plans import similarity
from pricecast.sources.tables import Table
from tests import odd_tables
from tests.support import assert_rows, collect_rows, write_rows


def run_cli(spark, command):
    return cli.run_job(spark, **vars(cli.build_parser().parse_args(command.split())))


def test_every_job_prints_help(capsys):
    for args in [[], *[[name] for name in cli.discover_jobs()]]:
        with pytest.raises(SystemExit, match="0"):
            cli.main([*args, "--help"])
    assert "--learning-rate" in capsys.readouterr().out


def test_batch_job_receives_options_and_saves_result(spark, odd_data, out_dir):
    options = f"--data-dir {odd_data} --features high low --k 2 --save-as {out_dir}"
    run_cli(spark, f"knn_neighbors_multi_feature {options}")
    expected_df = similarity.knn_neighbors_multi_feature(
        spark, odd_data, ["high", "low"], 2
    )
    assert_rows(Table(spark, out_dir).read(), collect_rows(expected_df))


def test_streaming_job_receives_source_and_model(spark, odd_data, tmp_path):
    write_rows(tmp_path / "1.parquet", "model_windows", odd_tables.valid_windows()[:1])
    assert (
        run_cli(
            spark, f"live_forecast_errors --windows {tmp_path} --model {odd_data}"
        ).count()
        == 1
    )
