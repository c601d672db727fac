"""End-to-end CLI tests, from file selection to dashboard measures and incremental loads."""

from datetime import date
from pathlib import Path

import pandas as pd
import pytest

from embergrid.cli import main
from embergrid.registry import discover_queries
from tests.builders import (
    HEADER,
    archive,
    make_csv_line,
    make_detection,
    make_message,
    write_dataset,
)
from tests.stops import stop_before_move


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Provide a function that runs a CLI command, expanding `@` to `tmp_path`, and returns its stdout."""
    (tmp_path / "years.txt").write_text("2022\n")
    (tmp_path / "countries.txt").write_text("Ardale\nBrill\n")
    (tmp_path / "lookup.csv").write_text(
        "location,density_km2,density_mi2,population,land_area_km2,land_area_mi2\nArdale,1,3,10,8,3\n"
    )
    write_dataset(
        tmp_path / "data",
        **archive(
            {
                "country=Ardale/modis_2022_Ardale.csv": [
                    HEADER,
                    make_csv_line(),
                    make_csv_line(),
                    "",
                ]
            }
        ),
        detections=[make_detection()],
        detection_feed=[
            make_message(1, frp=3.0),
            make_message(2, acq_date=date(2024, 1, 1)),
        ],
        population_lookup=[{"location": "Ardale"}],
    )

    def run_command(command: str) -> str:
        main([arg.replace("@", str(tmp_path)) for arg in command.split()])
        return capsys.readouterr().out

    return run_command


SELECTION_ARGS = (
    "--archive @/data --year-list @/years.txt --country-list @/countries.txt"
)
FEED_ARGS = "--feed @/data/detection_feed.parquet"


def test_runs_pipeline_stages_individually(run, tmp_path):
    assert "modis_2022_Brill.csv" in run(f"manifest {SELECTION_ARGS}")
    assert run(f"extract {SELECTION_ARGS} --raw @/raw") == "landed 1 files\n"
    assert "n_loaded=2, n_rejected=1" in run(
        "transform --raw @/raw --table @/table --quarantine @/rejects"
    )
    assert (
        run("register --table @/table --database lake") == "exposed 1 Parquet files\n"
    )
    assert (
        run(
            "build --lookup-csv @/lookup.csv --source-database lake --target-database mart"
        )
        == "built 2 facts\n"
    )
    run(
        "case-study --database mart --country Ardale --years 2021 2022 --output @/study"
    )
    assert pd.read_parquet(tmp_path / "study").extent_ratio.tolist() == [0.25]

    assert (
        run(f"refresh-facts {FEED_ARGS} --database mart")
        == "years that gained facts: [2022, 2024]\n"
    )
    run("measures --database mart --years 2022 2024 --output @/measures")
    assert sorted(pd.read_parquet(tmp_path / "measures").n_detections) == [1, 3]

    with stop_before_move(lambda target: "year=" in target):
        run(
            f"append-delivery {FEED_ARGS} --table @/table --database lake --delivery-id first"
        )
    run("recover --table @/table")
    assert len(pd.read_parquet(tmp_path / "table")) == 4
    run(
        f"append-delivery {FEED_ARGS} --table @/table --database lake --delivery-id first"
    )
    assert run("compact --table @/table") == "compacted 1 months\n"
    run("deduplicate --table @/table")
    run(f"merge-delivery {FEED_ARGS} --table @/table")
    assert sorted(pd.read_parquet(tmp_path / "table").frp) == [3.0, 25.0]


def test_scheduled_load_from_source_to_fire_events(run, tmp_path):
    (tmp_path / "source" / "2022").mkdir(parents=True)
    (tmp_path / "source" / "2022" / "modis_2022_Brill.csv").write_text(
        f"{HEADER}\n{make_csv_line()}"
    )
    selection_args = SELECTION_ARGS.replace("@/data", "@/fetched")
    assert (
        run(f"fetch --archive-url file://@/source {selection_args}")
        == "fetched 1 files\n"
    )
    run(f"extract {selection_args} --raw @/raw")
    assert [
        "n_loaded=1" in run("load-new --raw @/raw --table @/table --quarantine @/q")
        for _ in "12"
    ] == [True, False]

    run(f"reload-countries {FEED_ARGS} --table @/table --country-list @/countries.txt")
    assert sorted(pd.read_parquet(tmp_path / "table").country) == [
        "Ardale",
        "Ardale",
        "Brill",
    ]
    run(f"replace-months {FEED_ARGS} --table @/table")
    assert sorted(pd.read_parquet(tmp_path / "table").country) == ["Ardale", "Ardale"]

    run("export-detections --table @/table --output @/detections")
    run("update-events --detections @/detections --root @/register")
    assert pd.read_parquet(tmp_path / "register" / "events").n_nodes.tolist() == [1, 1]


@pytest.mark.parametrize(
    ("training", "scoring", "column"),
    [
        ("hot_spot_type_classifier", "score-types", "predicted_type"),
        ("fire_power_imputation", "score-power", "filled_frp"),
        ("regional_fire_risk", "score-risk --year 2024 --month 2", "risk"),
        ("large_fire_early_warning", "score-growth", "risk"),
    ],
)
def test_saved_model_scores_new_delivery(run, tmp_path, training, scoring, column):
    run(f"query --name {training} --data @/data --parameters output_dir='@/trained'")
    run(
        f"{scoring} --model @/trained/model --detections @/data/detection_feed.parquet --output @/scored"
    )
    assert pd.read_parquet(tmp_path / "scored")[column].notna().sum() > 0


def test_run_all_executes_full_pipeline(run):
    run(
        f"run-all {SELECTION_ARGS} --lookup-csv @/lookup.csv --root @/run --database whole_run"
    )
    assert "presumed vegetation fire" in run(
        "measures --database whole_run --years 2022"
    )
    with pytest.raises(SystemExit):
        run("measures --database whole_run")


def test_aliases_apply_to_full_pipeline_refresh_and_streaming_totals(run, tmp_path):
    lookup_path = tmp_path / "lookup.csv"
    lookup_path.write_text(lookup_path.read_text().replace("Ardale", "Ardalia"))
    run("set-aliases --database renamed --aliases Ardale=Ardalia")
    assert "Ardalia" in run(
        f"run-all {SELECTION_ARGS} --lookup-csv @/lookup.csv --root @/run --database renamed"
    )
    assert (
        run(f"refresh-facts {FEED_ARGS} --database renamed")
        == "years that gained facts: [2022, 2024]\n"
    )
    run(
        f"stream --job totals {FEED_ARGS} --root @/stream --lookup-csv @/lookup.csv --database renamed"
    )
    assert (
        pd.read_parquet(tmp_path / "stream" / "totals").country.tolist()
        == ["Ardalia"] * 2
    )


def test_imports_folder_and_removes_cross_border_duplicates(run, tmp_path):
    for country in ("Ardale", "Brill"):
        (tmp_path / "source" / f"country={country}" / "late").mkdir(parents=True)
        (tmp_path / "source" / f"country={country}" / "late" / "a.csv").write_text(
            f"{HEADER}\n{make_csv_line()}"
        )
    run("import-folder --source @/source --raw @/raw --table @/table --quarantine @/q")
    run("settle-borders --table @/table --settled-table @/settled --removed @/removed")
    assert pd.read_parquet(tmp_path / "settled").country.tolist() == ["Ardale"]
    assert pd.read_parquet(tmp_path / "removed")[
        ["country", "owner"]
    ].values.tolist() == [["Brill", "Ardale"]]


def test_stream_processes_available_data_and_terminates(run, tmp_path):
    run(f"stream --job ingest {FEED_ARGS} --root @/stream")
    assert sorted(pd.read_parquet(tmp_path / "stream" / "observations").message_id) == [
        1,
        2,
    ]


def test_readme_lists_every_query():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [name for name in discover_queries() if f"`{name}`" not in readme] == []


def test_named_queries_are_listed_and_accept_parameters(run):
    assert [line.split(":")[0] for line in run("list").splitlines()] == list(
        discover_queries()
    )
    assert "2022" in run(
        "query --name country_case_study --data @/data --parameters country='Ardale' years=[2022]"
    )
