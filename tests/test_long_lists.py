"""Test extraction of a field name shared by many explores. Names and text are synthetic."""

import json
import random

import pytest

from fieldatlas.layout import INVENTORY_COLUMNS
from fieldatlas.operators.joins import ROWS_PER_SALT
from fieldatlas.operators.seen_in import enrich_seen_in
from fieldatlas.plans import extract
from fieldatlas.plans.extract import run_extraction
from fieldatlas.sources.sinks import read_inventory, write_inventory
from fieldatlas.storage import get_folder_size
from tests.builders import make_document, field, make_df, model, make_response
from tests.comparing import assert_same_rows, collect_dicts
from tests.measuring import get_shuffle_write_bytes

N_EXPLORES = 2 * ROWS_PER_SALT
EDGE_CASE_TEXT = '{é📦\\\n\x00,"seen_models":[]}'


@pytest.fixture(scope="module")
def catalog(spark):
    rng = random.Random(1)
    names = [EDGE_CASE_TEXT, *(rng.randbytes(24).hex() for _ in range(N_EXPLORES - 1))]
    shared_field = field("v.id", description=EDGE_CASE_TEXT, tags=[EDGE_CASE_TEXT])
    responses = [
        make_response(
            n,
            "m",
            name,
            make_document(name, shared_field, field(f"v.f{n}"), label=EDGE_CASE_TEXT),
        )
        for n, name in enumerate(names)
    ]
    listing = make_df(spark, "model_listing", [model(0, "m", *names)])
    return listing, make_df(spark, "explore_docs", responses)


def test_zstd_compresses_repeated_list_to_about_one_copy_per_file(
    spark, catalog, tmp_path
):
    output_path = str(tmp_path / "out [1].txt")
    for _ in range(2):
        result = run_extraction(*catalog, output_path, compression="zstd")
    written_rows = collect_dicts(read_inventory(spark, output_path))
    assert_same_rows(written_rows, collect_dicts(enrich_seen_in(result.records)))
    assert len(written_rows) == 2 * N_EXPLORES
    assert get_folder_size(spark, output_path) < len(json.dumps(written_rows)) / 100


def test_long_lines_are_balanced_across_files(spark, catalog, settings, tmp_path):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    output_path = str(tmp_path / "out")
    run_extraction(*catalog, output_path)
    shared_field_df = read_inventory(spark, output_path).filter("field_name = 'v.id'")
    counts = [
        row["count"]
        for row in shared_field_df.groupBy("_metadata.file_name").count().collect()
    ]
    assert sum(counts) == N_EXPLORES
    assert max(counts) < 0.4 * N_EXPLORES


@pytest.mark.parametrize(
    ("format", "options", "files", "list_type"),
    [
        ("jsonl", {}, "part-*.json", "string"),
        ("csv", {}, "part-*.csv", "string"),
        (
            "jsonl",
            {"writeNonAsciiCharacterAsCodePoint": "true"},
            "part-*.json",
            "array<string>",
        ),
    ],
)
def test_preserialized_lists_match_per_row_serialization(
    catalog, tmp_path, monkeypatch, format, options, files, list_type
):
    def read_data_lines(dir_name):
        part_files = (tmp_path / dir_name).glob(files)
        lines = (
            line
            for part_file in part_files
            for line in part_file.read_bytes().splitlines()
        )
        return sorted(line for line in lines if not line.startswith(b"project_name,"))

    def write_inventory_spy(df, *args, **kwargs):
        assert dict(df.dtypes)["seen_explores"] == list_type
        return write_inventory(df, *args, **kwargs)

    monkeypatch.setattr(extract, "write_inventory", write_inventory_spy)
    result = run_extraction(*catalog, str(tmp_path / "once"), format, **options)
    write_inventory(
        enrich_seen_in(result.records), str(tmp_path / "each"), format, **options
    )
    assert len(read_data_lines("once")) >= 2 * N_EXPLORES
    assert read_data_lines("once") == read_data_lines("each")


def test_long_lines_are_scanned_once_and_lists_are_deduplicated(
    spark, catalog, tmp_path
):
    output_path = tmp_path / "out [1]"
    result = run_extraction(*catalog, str(output_path))
    bytes_before = get_shuffle_write_bytes(spark)
    reloaded_df = read_inventory(
        spark, str(output_path), long_lists=result.has_long_lists
    )
    assert (
        get_shuffle_write_bytes(spark) - bytes_before
        < get_folder_size(spark, str(output_path)) / 20
    )

    # Deliberately corrupt these test files so that a second scan would fail.
    long_line_files = [
        part_file
        for part_file in output_path.glob("part-*")
        if b'"v.id"' in part_file.read_bytes()
    ]
    assert long_line_files
    for part_file in long_line_files:
        part_file.write_bytes(b"{" * part_file.stat().st_size)
    assert_same_rows(
        collect_dicts(reloaded_df), collect_dicts(enrich_seen_in(result.records))
    )


def _make_json_line(without=None, **values):
    row = {name: values.get(name) for name in INVENTORY_COLUMNS if name != without}
    return json.dumps(row, separators=(",", ":"), ensure_ascii=False)


def test_long_list_reader_matches_default_reader(spark, tmp_path):
    key_like_text = f'{EDGE_CASE_TEXT},"explore_label":'
    long_list = [f"{key_like_text}{n}" for n in range(1000)]
    long_line = _make_json_line(
        field_name="v.id",
        label=key_like_text,
        seen_explores=long_list,
        explore_label=key_like_text,
    )
    mixed_lines = [
        long_line,
        _make_json_line(field_name="v.id", seen_explores=long_list[1:]),
        _make_json_line(seen_models=[None, *long_list], seen_explores=[]),
        _make_json_line(without="seen_models", seen_explores=long_list),
        _make_json_line(without="explore_label", seen_explores=long_list),
        _make_json_line(description="".join(long_list)),
        " \t",
        "{}",
    ]
    for name, lines in {
        "short": [_make_json_line()] * 2,
        "long": [long_line] * 2,
        "mixed é": mixed_lines,
    }.items():
        (tmp_path / f"{name}.json").write_text("\n".join(lines), encoding="utf-8")
        actual = collect_dicts(read_inventory(spark, str(tmp_path), long_lists=True))
        assert_same_rows(actual, collect_dicts(read_inventory(spark, str(tmp_path))))
    assert len(actual) == 11


@pytest.mark.parametrize("lost", ['"label":', '"m.e7"', "}"])
def test_malformed_long_line_raises_on_read(spark, tmp_path, lost):
    # The line is synthetic and deliberately malformed.
    line = _make_json_line(seen_explores=[f"m.e{n}" for n in range(5000)]).replace(
        lost, ""
    )
    (tmp_path / "part.json").write_text(line)
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        collect_dicts(read_inventory(spark, str(tmp_path), long_lists=True))


def test_parsing_is_not_coalesced_into_few_large_partitions(spark, settings, tmp_path):
    advisory_size_key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    settings(
        {
            advisory_size_key: "64m",
            "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
        }
    )
    descriptions = {
        f"e{n}": random.Random(n).randbytes(50_000).hex() for n in range(200)
    }
    responses = [
        make_response(
            n, "m", name, make_document(name, field("v.a", description=description))
        )
        for n, (name, description) in enumerate(descriptions.items())
    ]
    listing = make_df(spark, "model_listing", [model(0, "m", *descriptions)])
    result = run_extraction(
        listing, make_df(spark, "explore_docs", responses), str(tmp_path / "out")
    )
    assert len(result.records.inputFiles()) >= 4
    assert spark.conf.get(advisory_size_key) == "64m"
