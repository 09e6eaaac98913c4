"""Test every CLI command on a data lake built by the workflow command from three small CSVs."""

from __future__ import annotations

from pathlib import Path

import pytest

from shelfcast.cli import main
from shelfcast.queries.catalog import all_queries
from tests.builders import day


@pytest.fixture(scope="module")
def paths(spark, tmp_path_factory, odd_dir) -> dict[str, str]:
    source = tmp_path_factory.mktemp("source")
    lake = tmp_path_factory.mktemp("lake")
    sales = [
        f"{day('2017-12-01', n)},1,{item},{10 * item}"
        for n in range(31)
        for item in (1, 2)
    ]
    (source / "train.csv").write_text(
        "\n".join(["date,store,item,sales", *sales, "soon,1,1,1"])
    )
    (source / "test.csv").write_text("id,date,store,item\n7,2018-01-01,1,2\n")
    (source / "sample_submission.csv").write_text("id,sales\n7,0\n")
    main(["workflow", str(source), str(lake), "--run-date", "2018-01-08"])
    return {
        "source": str(source),
        "lake": str(lake),
        "sales": f"{lake}/landing/train",
        "run": f"{lake}/runs/2018-01-08",
        "odd": odd_dir,
    }


@pytest.mark.parametrize(
    "command, shown",
    [
        ("workflow {source} {lake} --run-date 2018-01-08", "|train|1|242|"),
        ("workflow {source} {out} --tracker {out}/drop", "|evaluate|1|2|"),
        ("land {source} {out}", "|test|test.csv|"),
        (
            "train {sales} {out} --seasonality-mode additive --no-yearly",
            "|additive|false|",
        ),
        (
            "train {odd}/sales_records.parquet {out} --format parquet",
            "|multiplicative|true|",
        ),
        (
            "evaluate {run}/forecasts {out} --cutoff 2017-12-15",
            "|2018-01-08|1|2|0.0|0.0|0.0|",
        ),
        (
            "backtest {sales} {out} 2017-12-11 2017-12-21 --trim-outliers",
            "|1|2|2017-12-21|20|11|",
        ),
        ("predict {run}/models 2018-01-01 1 2", "|ok|"),
        ("predict {run}/models 2018-01-01 1 3", "|no_model|"),
        ("predict {run}/models tomorrow 1 2", "|bad_date|"),
        ("score {run}/models {odd}/scoring_requests.parquet {out}", "|request_id|"),
        ("score {run}/models {odd}/form_posts.parquet {out} --form-posts", "|post_id|"),
        ("preview {run}/forecasts", "|1|2017-12-01|1|1|10.0|10.0|"),
        ("validate {sales} {out}", "|train.csv|64|soon,1,1,1|bad_date|"),
        ("submit {lake}/landing {out}", "|7|1|2|2018-01-01|ok|"),
        ("merge {sales} {out} 0 --compact", "|20|1|"),
        ("refit {sales} {out}", "|1|2|new|31|NULL|"),
        ("publish {run}/models {out}", "|2018-01-08|1|0|"),
        ("import-models {source} {out}", "|problem|count|"),
        (
            "export-runs {run}/forecasts {out}/drop {out}/sent",
            "|2018-01-08|store=1_item2|",
        ),
        ("stream ingest {sales} {out}", "|train.csv|62|1|930|"),
        ("stream accuracy {odd}/sales_* {out} --models {run}/models", "|n_days|bias|"),
        ("stream alerts {odd}/sales_* {out} --forecasts {run}/forecasts", "|high|"),
        ("stream score {odd}/scoring_* {out} --models {run}/models", "|request_id|"),
        ("query series_stats {odd} --output {out}", "|too_short|"),
    ],
)
def test_command(paths, tmp_path, capsys, command, shown):
    main([arg.format(**paths, out=tmp_path) for arg in command.split()])
    assert shown in capsys.readouterr().out.replace(" ", "")


def test_stream_reports_missing_table_option(paths, tmp_path):
    with pytest.raises(SystemExit, match="needs --models"):
        main(["stream", "score", paths["odd"], str(tmp_path)])


def test_every_query_is_documented():
    page = (Path(__file__).parents[1] / "docs/queries.md").read_text()
    assert [name for name in all_queries() if f"| `{name}` |" not in page] == []
