"""Tests that the CLI passes typed arguments to jobs."""

from cartlift import cli


def test_parsed_arguments_match_job_signature():
    argv = [
        "lookup_events",
        "shop",
        "--user",
        "13",
        "--event-types",
        "view",
        "addtocart",
    ]
    args = vars(cli.build_parser().parse_args(argv))
    assert args.pop("job") is cli.discover_jobs()["lookup_events"]
    assert args == {
        "show": 20,
        "data_dir": "shop",
        "user": 13,
        "item": None,
        "event_types": ["view", "addtocart"],
    }


def test_save_option_writes_report(spark, tiny_shop, out, monkeypatch):
    monkeypatch.setattr(cli, "get_session", lambda name: spark)
    cli.main(["--show", "0", "--save", out.path, "latency_histogram", tiny_shop])
    assert spark.read.parquet(out.path).count() == 7
