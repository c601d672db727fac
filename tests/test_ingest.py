"""Tests for landing and loading raw files and reading manually maintained inputs. Malformed lines are synthetic."""

import io
from http.client import HTTPResponse
from pathlib import Path
from unittest.mock import Mock, patch
from urllib.error import HTTPError

import pytest

from embergrid import schemas
from embergrid.ingest import loading, queries, transfer
from embergrid.ingest.fetching import fetch_archive
from embergrid.ingest.landing import describe_raw_folder, land_files, land_folder
from embergrid.ingest.loading import (
    InvalidLinesError,
    LoadReport,
    read_load_history,
    load_new_files,
    load_raw_folder,
)
from embergrid.ingest.manifest import with_download_status, build_download_manifest
from embergrid.plans.observations import as_detections, observations
from embergrid.session import session_settings
from embergrid.sources.folders import Folder
from embergrid.sources.lists import read_country_list, read_lookup_csv, read_year_list
from embergrid.sources.observation_table import open_observation_table
from embergrid.sources.raw_csv import read_uniform_csv
from tests.builders import (
    HEADER,
    archive,
    make_archive_dfs,
    make_csv_line,
    make_detection,
    make_df,
    to_sorted_tuples,
    write_dataset,
)
from tests.comparison import assert_same_rows, with_read_counter, physical_plan
from tests.stops import (
    commit_of,
    completion_of,
    stop_before_move,
    get_visible_file_mtimes,
)

LINES = [make_csv_line(frp=index) for index in range(25)]
FILES = {
    "country=Ardale/modis_2021_Ardale.csv": [HEADER, *LINES, "", " é ", LINES[0]],
    "country=Ardale/modis_2022_Ardale.csv": [HEADER],
    "country=Brill/modis_2022_Brill.csv": [HEADER, LINES[0], HEADER],
    "country=Brill/modis_2023_Brill.csv": [None],
}
FILE_TEXT = {
    name: "".join(f"{line}\n" for line in lines if line is not None)
    for name, lines in FILES.items()
}


def read_landed_text(raw_dir):
    """Concatenate each landed file's parts, checking and stripping the header repeated in later parts."""
    text_by_path = {}
    for folder in filter(Path.is_dir, raw_dir.glob("[!.]*/**/*.csv")):
        first_part, *other_parts = [
            part.read_bytes().decode() for part in sorted(folder.glob("part-*"))
        ] or [""]
        header = first_part.partition("\n")[0] + "\n"
        assert all(part.startswith(header) for part in other_parts)
        text_by_path[str(folder.relative_to(raw_dir))] = first_part + "".join(
            part.removeprefix(header) for part in other_parts
        )
    return text_by_path


def write_files(root, files, line_ending="\n"):
    for name, lines in files.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(
            "".join(line + line_ending for line in lines if line is not None).encode()
        )


@pytest.fixture
def paths(tmp_path):
    """Return the raw folder, observation table and quarantine paths."""
    return [str(tmp_path / name) for name in ("raw", "table", "quarantine")]


def test_manifest_from_text_lists(spark, tmp_path):
    lists = {
        "years": ["2021", "", "2022", "2021"],
        "countries": ["Brill", "", "Brill ", "Brill"],
    }
    write_files(tmp_path, lists, "\r\n")
    years = read_year_list(spark, f"{tmp_path}/years")
    countries = read_country_list(spark, f"{tmp_path}/countries")
    status_df = with_download_status(
        build_download_manifest(years, countries), make_archive_dfs(spark, FILES)[0]
    )
    assert status_df.count() == 4
    assert to_sorted_tuples(status_df.filter("downloaded")) == [
        (
            2022,
            "Brill",
            "https://archive.example/modis/2022/modis_2022_Brill.csv",
            "country=Brill",
            True,
        )
    ]
    assert "NestedLoop" not in physical_plan(status_df)


def test_fetch_and_land_preserve_content_and_skip_missing_files(spark, tmp_path):
    source_files = {
        f"{name.split('_')[1]}/{name.split('/')[1]}": lines
        for name, lines in FILES.items()
    }
    write_files(tmp_path / "the source", source_files, "\r\n")
    years = make_df(
        spark, [{"year": year} for year in (2021, 2022, 2023)], schemas.SELECTED_YEARS
    )
    countries = make_df(
        spark,
        [{"country": name} for name in ("Ardale", "Brill")],
        schemas.SELECTED_COUNTRIES,
    )
    files_df, lines_df = fetch_archive(
        build_download_manifest(years, countries, (tmp_path / "the source").as_uri()),
        connections=2,
    )
    assert land_files(files_df, lines_df, str(tmp_path / "raw")) == 4
    assert read_landed_text(tmp_path / "raw") == FILE_TEXT


def test_transfer_skips_404_but_raises_on_server_error_or_truncated_body():
    def make_response(content_length: int) -> HTTPResponse:
        raw = f"HTTP/1.1 200 OK\r\nContent-Length: {content_length}\r\n\r\na,b\n1,2".encode()
        response = HTTPResponse(
            Mock(makefile=lambda _: io.BufferedReader(io.BytesIO(raw)))
        )
        response.begin()
        return response

    url = "https://archive.example/file.csv"
    outcomes = [
        make_response(7),
        HTTPError(url, 404, "", {}, None),
        HTTPError(url, 503, "", {}, None),
        make_response(99),
    ]
    with patch.object(transfer, "urlopen", side_effect=outcomes):
        assert list(transfer.read_lines(url)) == ["a,b", "1,2"]
        assert list(transfer.read_lines(url)) == []
        for error_type in (HTTPError, ConnectionError):
            with pytest.raises(error_type):
                list(transfer.read_lines(url))


def test_landing_is_byte_exact_and_resumes_after_interruption(spark, tmp_path):
    files_df, lines_df = make_archive_dfs(spark, FILES)
    with stop_before_move(lambda target: "country=" in target, skip=1):
        land_files(files_df, lines_df, str(tmp_path))
    assert [land_files(files_df, lines_df, str(tmp_path)) for _ in range(2)] == [3, 0]
    assert read_landed_text(tmp_path) == FILE_TEXT


def test_landing_commits_each_file_as_part_directory_with_single_rename(
    spark, tmp_path, paths
):
    with patch.object(
        Folder, "move", autospec=True, side_effect=Folder.move
    ) as move_spy:
        land_files(*make_archive_dfs(spark, FILES), paths[0])
    assert sorted(call.args[2] for call in move_spy.call_args_list) == list(FILES)
    assert read_landed_text(tmp_path / "raw") == FILE_TEXT
    largest_file = next(iter(FILES))
    assert len(get_visible_file_mtimes(tmp_path / "raw" / largest_file)) > 3
    assert to_sorted_tuples(describe_raw_folder(spark, paths[0]))[0] == (
        largest_file,
        2021,
        "Ardale",
        28,
    )
    assert load_raw_folder(spark, *paths) == LoadReport(
        n_files=4, n_loaded=27, n_rejected=3
    )


def test_paths_with_colons_land_once_and_are_preserved_on_load(spark, paths):
    names = [
        "country=A%3AB/c%253A.csv",
        "country=A:B/10%3A30.csv",
        "country=A:B/10:30.csv",
    ]
    archive_dfs = make_archive_dfs(spark, {name: [HEADER, LINES[0]] for name in names})
    assert [land_files(*archive_dfs, paths[0]) for _ in range(2)] == [3, 0]
    load_new_files(spark, *paths)
    loaded_df = open_observation_table(spark, paths[1], "file_path").read()
    assert to_sorted_tuples(loaded_df, "file_path", "country") == list(
        zip(names, ["A%3AB", "A:B", "A:B"], strict=True)
    )


def test_import_folder_loads_recursively_and_reports_files_without_country(
    spark, tmp_path, paths
):
    files = {
        "by hand/csv/country=Ardale/late/a.csv": [HEADER, *LINES, HEADER, ""],
        "country=Ardale/country=Brill/b.csv": [HEADER, LINES[0]],
        "country=Brill/empty.csv": [None],
        "loose/country=c.csv": [HEADER, LINES[0]],
    }
    write_files(tmp_path / "source", {**files, "loose/c.csv.1": [HEADER]})
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "300"}):
        reports = [
            to_sorted_tuples(
                loading.import_folder(spark, str(tmp_path / "source"), *paths)
            )
            for _ in range(2)
        ]
    expected = zip(
        files,
        ["Ardale", "Brill", "Brill", None],
        [27, 1, 0, 1],
        [25, 1, 0, 0],
        strict=True,
    )
    assert reports == [list(expected)] * 2
    assert read_landed_text(tmp_path / "raw") == {
        name: (tmp_path / "source" / name).read_text() for name in files
    }


def test_import_scans_only_previously_landed_files_for_line_counts(
    spark, tmp_path, paths
):
    write_files(tmp_path / "source", {"country=Ardale/a.csv": [HEADER, *LINES]})
    assert "Scan text" not in physical_plan(
        loading.import_folder(spark, f"{tmp_path}/source", *paths)
    )
    write_files(
        tmp_path / "source",
        {
            "country=Ardale/a.csv": [HEADER],
            "country=Brill/b.csv": [HEADER, LINES[0], ""],
        },
    )
    assert to_sorted_tuples(
        loading.import_folder(spark, f"{tmp_path}/source", *paths)
    ) == [
        ("country=Ardale/a.csv", "Ardale", 25, 25),
        ("country=Brill/b.csv", "Brill", 2, 1),
    ]


def test_landing_line_counts_match_raw_folder(spark, tmp_path, paths):
    files = {
        "blank.csv": ["", "", ""],
        "empty.csv": [None],
        "marked.csv": [f"\N{BYTE ORDER MARK}{HEADER}"],
        "parts.csv/part-0.txt": [HEADER, LINES[0], LINES[0]],
        "parts.csv/part-1.txt": [HEADER, HEADER, "a\rb", *LINES],
    }
    write_files(tmp_path / "source", files, "\r\n")
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "300"}):
        line_counts = land_folder(spark, f"{tmp_path}/source", paths[0])
    assert line_counts == {
        "blank.csv": 2,
        "empty.csv": 0,
        "marked.csv": 0,
        "parts.csv": 30,
    }
    assert line_counts == dict(
        to_sorted_tuples(describe_raw_folder(spark, paths[0]), "file_path", "n_lines")
    )


def test_missing_header_becomes_blank_line_only_in_non_empty_files(spark, tmp_path):
    files = {
        "a/empty.csv": [None],
        "a/headless.csv": [None, "x", "x"],
        "a/plain.csv": ["h"],
    }
    land_files(*make_archive_dfs(spark, files), str(tmp_path))
    assert read_landed_text(tmp_path) == dict(
        zip(files, ["", "\nx\nx\n", "h\n"], strict=True)
    )


def test_landing_files_with_headers_scans_lines_only_for_sorting(spark, tmp_path):
    files_df, lines_df = make_archive_dfs(
        spark, {"country=Ardale/a.csv": [HEADER, *LINES]}
    )
    lines_df, n_read = with_read_counter(lines_df)
    land_files(files_df, lines_df, str(tmp_path))
    assert n_read.value == 2 * len(LINES)


@pytest.mark.parametrize(
    ("lines", "counts"), [([None], (0, 0)), ([HEADER, *LINES, ""], (26, 25))]
)
def test_import_counts_match_on_large_data_code_paths(
    spark, tmp_path, paths, as_if_huge, lines, counts
):
    write_files(tmp_path / "source", {"country=Ardale/a.csv": lines})
    assert to_sorted_tuples(
        loading.import_folder(spark, f"{tmp_path}/source", *paths),
        "n_lines",
        "n_loaded",
    ) == [counts]


def test_load_and_drift_report_treat_bom_prefixed_column_as_missing(spark, tmp_path):
    bom_archive = archive(
        {"country=Ardale/a.csv": [f"\N{BYTE ORDER MARK}{HEADER}", *LINES]}
    )
    data_dir = write_dataset(tmp_path, **bom_archive)
    assert to_sorted_tuples(
        queries.header_drift_report(spark, data_dir), "missing_columns"
    ) == [("latitude",)]
    assert set(
        to_sorted_tuples(
            queries.transform_raw_to_observations(spark, data_dir),
            "latitude",
            "longitude",
        )
    ) == {(None, 20)}
    assert to_sorted_tuples(
        queries.incremental_file_load(spark, data_dir), "n_loaded", "n_rejected"
    ) == [(25, 0)]


def test_load_scans_source_once_and_splits_month_of_duplicates(
    spark, tmp_path, paths, many_slices
):
    write_files(
        tmp_path / "raw",
        {"country=Ardale/a.csv": [HEADER, *[LINES[0]] * 30_000, "broken"]},
    )
    original_quarantine = loading._quarantine

    def move_source_then_quarantine(*args):
        (tmp_path / "raw").rename(tmp_path / "elsewhere")
        return original_quarantine(*args)

    with (
        patch.object(loading, "_quarantine", move_source_then_quarantine),
        patch.object(loading, "ROWS_PER_WRITER", 3000),
        patch("embergrid.sources.tables.ROWS_PER_WRITER", 3000),
        session_settings(spark, {"spark.sql.files.maxPartitionBytes": "200k"}),
    ):
        assert load_raw_folder(spark, *paths) == LoadReport(1, 30_000, 1)
    assert len(get_visible_file_mtimes(paths[1])) > 2


def test_run_number_increments_without_new_files(spark, tmp_path, paths):
    (tmp_path / "raw").mkdir()
    for name in ("country=Ardale/a.csv", "country=Ardale/b.csv"):
        assert load_new_files(spark, *paths) == []
        write_files(tmp_path / "raw", {name: [HEADER]})
        load_new_files(spark, *paths)
    assert to_sorted_tuples(read_load_history(spark, *paths[1:]), "run_number") == [
        (2,),
        (4,),
    ]


def test_export_preserves_line_breaks_quotes_and_backslashes(spark, tmp_path):
    rows = [
        make_detection(satellite=text)
        for text in ("a\nb", "a\r\nb", "a\rb", "\n", 'a"b', "a,\\", '\\"', "", None)
    ]
    assert_same_rows(
        queries.export_country_csv(spark, write_dataset(tmp_path, detections=rows)),
        make_df(spark, rows),
    )


def test_well_formed_landed_files_can_be_read_as_csv(spark, paths):
    land_files(
        *make_archive_dfs(spark, {"country=Ardale/a.csv": [HEADER, *LINES]}), paths[0]
    )
    assert_same_rows(
        read_uniform_csv(spark, paths[0]),
        make_df(spark, [make_detection(frp=index) for index in range(25)]),
    )


def test_load_finds_headers_in_split_files_and_is_idempotent_per_load_id(
    spark, tmp_path, paths
):
    write_files(
        tmp_path / "raw",
        {**FILES, "country=Brill/modis_2022_Brill.csv.1": [HEADER, *LINES]},
        "\r\n",
    )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "300"}):
        loaded_counts = [
            load_raw_folder(spark, *paths, load_id=load_id).n_loaded
            for load_id in ("first", "first", None)
        ]
    assert loaded_counts == [27, 0, 27]
    assert open_observation_table(spark, paths[1]).read().count() == 54
    rejected_df = loading.read_quarantine(spark, paths[2]).filter("load_id = 'first'")
    assert to_sorted_tuples(rejected_df, "reason", "line_text", "n_lines") == [
        ("empty", "", 1),
        ("field_count", " é ", 1),
        ("header", HEADER, 1),
    ]


def test_strict_load_appends_nothing_if_any_line_is_invalid(spark, tmp_path, paths):
    write_files(tmp_path / "raw", {"country=Ardale/good.csv": [HEADER, *LINES]})
    assert load_raw_folder(spark, *paths, strict=True).n_loaded == 25
    write_files(
        tmp_path / "raw",
        {"country=Brill/bad.csv": [HEADER, make_csv_line(acq_time=2400)]},
    )
    with pytest.raises(InvalidLinesError, match="1 invalid"):
        load_raw_folder(spark, *paths, strict=True)
    assert open_observation_table(spark, paths[1]).read().count() == 25


@pytest.mark.parametrize("stopping_point", [commit_of, completion_of])
def test_interrupted_incremental_load_ingests_each_file_exactly_once(
    spark, tmp_path, paths, stopping_point
):
    write_files(tmp_path / "raw", {"country=Ardale/a.csv": [HEADER, *LINES, "broken"]})
    with stop_before_move(stopping_point("table")):
        load_new_files(spark, *paths)
    write_files(tmp_path / "raw", {"country=Ardale/b.csv": [HEADER, LINES[0]]})
    load_new_files(spark, *paths)
    with patch.object(
        loading.raw_csv, "read_text_lines", side_effect=AssertionError("nothing is new")
    ):
        assert load_new_files(spark, *paths) == []
    assert to_sorted_tuples(read_load_history(spark, *paths[1:])) == [
        ("country=Ardale/a.csv", 1, 25, 1),
        ("country=Ardale/b.csv", 2, 1, 0),
    ]


@pytest.mark.parametrize("infer_types", [False, True])
def test_uniform_csv_reads_country_from_partition_path_and_skips_duplicate_downloads(
    spark, tmp_path, infer_types
):
    write_files(
        tmp_path,
        {
            f"country=Ardale/a.{suffix}": [HEADER, make_csv_line()]
            for suffix in ("csv", "csv.1")
        },
    )
    assert_same_rows(
        read_uniform_csv(spark, str(tmp_path), infer_types),
        make_df(spark, [make_detection()]),
    )


@pytest.mark.parametrize(
    "fault",
    [{"acq_time": 1260}, {"acq_date": None}, {"confidence": None}, {"type": None}],
)
def test_invalid_row_is_dropped_by_default_and_raises_in_strict_mode(spark, fault):
    df = make_df(spark, [make_detection(acq_time=5), make_detection(**fault)])
    assert_same_rows(
        as_detections(observations(df)), make_df(spark, [make_detection(acq_time=5)])
    )
    with pytest.raises(Exception, match="invalid detection"):
        observations(df, strict=True).collect()


def test_lookup_csv_preserves_values_and_rejects_reordered_header(spark, tmp_path):
    header = "location,density_km2,density_mi2,population,land_area_km2,land_area_mi2"
    rows = [
        "World,55,140,9000000000,1.5,2",
        '"The ""Far"", Isles",,,,0,',
        " Åland ,1,1,1,1,1",
        ",,,,,",
    ]
    (tmp_path / "good.csv").write_bytes("\r\n".join([header, *rows]).encode())
    assert to_sorted_tuples(
        read_lookup_csv(spark, f"{tmp_path}/good.csv"),
        "location",
        "population",
        "land_area_km2",
    ) == [
        (None, None, None),
        (" Åland ", 1, 1.0),
        ('The "Far", Isles', None, 0.0),
        ("World", 9_000_000_000, 1.5),
    ]
    (tmp_path / "bad.csv").write_text(
        header.replace("_km2,density_mi2", "_mi2,density_km2") + "\n" + rows[0]
    )
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_lookup_csv(spark, f"{tmp_path}/bad.csv").collect()
