"""Test profiling, previews, catalog refresh, file conversion and join key discovery."""

import os
from unittest.mock import Mock

import pytest

from entrepot.operators import join_keys, profiling
from entrepot.plans.catalog import refresh_catalog
from entrepot.plans.conversion import convert_folder, describe_tables
from entrepot.sources import pieces, records
from entrepot.sources.tables import read_table
from tests.folders import write_files
from tests.support import assert_same_rows

MIXED_TYPES_CSV = (
    "whole,real,flag,code,huge,mixed,blank\n"
    " 1 ,1,TRUE,12,9223372036854775808,1,\n"
    "cut,short\n"
    "NA,2.5e1,false,012,1,true,NA\n"
    '"-3",-01,NA,0,2,x,null\n'
)

FACT_AND_DIMENSION_FILES = {
    "TRADE_HS.csv": "i,j,k,value\n1,4,7,10\n2,5,8,20\n3,6,9,30\n",
    "country_codes.csv": "country_code,country_name\n1,A\n2,B\n3,C\n",
}


def test_profile_reports_narrowest_type_and_sample_values(spark, release_folder):
    files = release_folder(
        {"a.csv": MIXED_TYPES_CSV, "b.csv": "only\n", "c.csv": ""}
    ).csv_files()
    assert_same_rows(
        profiling.profile(spark, files),
        [
            ("a.csv", 1, "whole", "bigint", 3, ["1", None, "-3"]),
            ("a.csv", 2, "real", "double", 3, ["1", "2.5e1", "-01"]),
            ("a.csv", 3, "flag", "boolean", 3, ["TRUE", "false", None]),
            ("a.csv", 4, "code", "string", 3, ["12", "012", "0"]),
            ("a.csv", 5, "huge", "double", 3, ["9223372036854775808", "1", "2"]),
            ("a.csv", 6, "mixed", "string", 3, ["1", "true", "x"]),
            ("a.csv", 7, "blank", "double", 3, [None, None, None]),
            ("b.csv", 1, "only", "string", 0, []),
        ],
    )


def test_type_inference_uses_all_records_unless_limited(spark, release_folder):
    files = release_folder({"a.csv": "x\n" + "1\n" * 5000 + "1.5\n"}).csv_files()
    assert_same_rows(
        profiling.infer_column_types(spark, files), [("a.csv", 1, "x", "double", 5001)]
    )
    sampled_types = profiling.infer_column_types(spark, files, max_records=1000)
    assert_same_rows(sampled_types, [("a.csv", 1, "x", "bigint", 1000)])


def test_preview_pads_short_records_and_truncates_long_records(spark, release_folder):
    files = release_folder({"a.csv": 'x,y\n\n" a "\nNA,2,3\nlater,4\n'}).csv_files()
    assert_same_rows(
        profiling.preview(spark, files, length=2).drop("file_path"),
        [(1, 1, "x", "a"), (1, 2, "y", None), (2, 1, "x", None), (2, 2, "y", "2")],
    )


def test_catalog_profiles_only_new_and_changed_files(spark, tmp_path):
    folder = tmp_path / "in"
    catalog_path = str(tmp_path / "catalog")

    def write_and_refresh(files, modified_at):
        write_files(folder, files)
        for name in files:
            os.utime(folder / name, (modified_at, modified_at))
        rows = refresh_catalog(spark, str(folder), catalog_path).collect()
        return {row.file_path: (row.data_type, row.reused) for row in rows}

    names = ["same.csv", "longer.csv", "touched.csv", "gone.csv"]
    assert write_and_refresh(dict.fromkeys(names, "x\n1\n"), 100) == dict.fromkeys(
        names, ("bigint", False)
    )
    (folder / "gone.csv").unlink()
    write_files(folder, {"touched.csv": "x\nb\n"})
    # Modify same.csv but keep its size and mtime, so an unwanted reread would change its type.
    assert write_and_refresh(
        {"same.csv": "x\na\n", "longer.csv": "x\n1.5\n", "new.csv": "x\n2\n"}, 100
    ) == {
        "same.csv": ("bigint", True),
        "longer.csv": ("double", False),
        "touched.csv": ("string", False),
        "new.csv": ("bigint", False),
    }


def test_converted_tables_match_csv_rows_and_inferred_schema(spark, tmp_path):
    special_name = "e=[5%]{#'^} +.csv"
    files = {
        "a.b.csv": MIXED_TYPES_CSV,
        "c.csv": "x,X,\n",
        "d.csv": "",
        special_name: "x,X,\na,b,c\n",
    }
    previous_release = write_files(tmp_path / "in", dict.fromkeys(files, "other\n1\n"))
    convert_folder(spark, previous_release, str(tmp_path / "out"))
    folder = write_files(tmp_path / "in", files)
    tables = convert_folder(spark, folder, str(tmp_path / "out"))
    csv_df = read_table(spark, f"{folder}/a.b.csv")
    converted_df = read_table(spark, tables[0].path)
    assert converted_df.dtypes == csv_df.dtypes
    assert_same_rows(converted_df, csv_df)
    assert_same_rows(
        describe_tables(spark, tables),
        [
            ("a.b.csv", 1, "bigint", 3, 1, -3.0, 1.0),
            ("a.b.csv", 2, "double", 3, 0, -1.0, 25.0),
            ("a.b.csv", 3, "boolean", 3, 1, None, None),
            ("a.b.csv", 4, "string", 3, 0, None, None),
            ("a.b.csv", 5, "double", 3, 0, 1.0, 2.0**63),
            ("a.b.csv", 6, "string", 3, 0, None, None),
            ("a.b.csv", 7, "double", 3, 3, None, None),
            *(("c.csv", ordinal, "string", 0, 0, None, None) for ordinal in (1, 2, 3)),
            *(
                (special_name, ordinal, "string", 1, 0, None, None)
                for ordinal in (1, 2, 3)
            ),
        ],
    )


def test_conversion_scans_large_files_for_record_boundaries_once(
    spark, tmp_path, monkeypatch
):
    row_count = pieces.CHUNK_BYTES // 1000
    body = "id,note\n" + f"1,{'x' * 1000}\n" * row_count
    # The malformed lines are synthetic test data.
    files = {
        "plain.csv": f"{body}\n  \nNA,\nshort\n1,2,3\n",
        "breaks.csv": f'{body}2,"two\n3,lines"\n,"stray\n',
        "repeats.csv": f"{body}id,note\n",
        "header.csv": "id\n",
    }
    quote_scan_spy = Mock(wraps=records.leaves_quote_open)
    boundary_scan_spy = Mock(wraps=pieces.record_ranges)
    monkeypatch.setattr(records, "leaves_quote_open", quote_scan_spy)
    monkeypatch.setattr(pieces, "record_ranges", boundary_scan_spy)
    tables = convert_folder(
        spark, write_files(tmp_path / "in", files), str(tmp_path / "out")
    )
    assert_same_rows(
        describe_tables(spark, tables),
        [
            ("plain.csv", 1, "bigint", row_count + 1, 1, 1.0, 1.0),
            ("plain.csv", 2, "string", row_count + 1, 1, None, None),
            ("breaks.csv", 1, "bigint", row_count + 2, 1, 1.0, 2.0),
            ("breaks.csv", 2, "string", row_count + 2, 0, None, None),
            *(
                ("repeats.csv", ordinal, "string", row_count + 1, 0, None, None)
                for ordinal in (1, 2)
            ),
            ("header.csv", 1, "string", 0, 0, None, None),
        ],
    )
    assert (quote_scan_spy.call_count, boundary_scan_spy.call_count) == (1, 1)


def test_read_table_rejects_unsupported_file_extension(spark):
    with pytest.raises(ValueError, match="suffix"):
        read_table(spark, "flows.xlsx")


def test_value_overlap_finds_join_keys_with_different_names(spark, release_folder):
    files = release_folder(FACT_AND_DIMENSION_FILES).flow_and_side_files()
    assert join_keys.find_common_columns(spark, *files).isEmpty()
    assert_same_rows(
        join_keys.suggest_file_keys(spark, *files),
        [("TRADE_HS.csv", "i", "country_codes.csv", "country_code", False, 1.0)],
    )


def test_common_columns_are_reported_regardless_of_score(spark, release_folder):
    contents = {
        "TRADE_HS.csv": "a,b,c,a\n1,01,NA,7\n2,02,NA,8\n",
        "side.csv": "a,b,c\n1,5,7\n7,6,8\n",
    }
    files = release_folder(contents).flow_and_side_files()
    assert_same_rows(
        join_keys.suggest_file_keys(spark, *files).select(
            "main_column", "aux_column", "score"
        ),
        [("a", "a", 0.5), ("b", "b", None), ("c", "c", None)],
    )
    common_columns = [("TRADE_HS.csv", "side.csv", name) for name in "abc"]
    assert_same_rows(join_keys.find_common_columns(spark, *files), common_columns)


def test_overlap_estimate_is_accurate_for_very_different_cardinalities(spark):
    main_df = spark.range(200_000).selectExpr(
        "id AS many", "id % 10 AS few", "double('NaN') AS none"
    )
    aux_df = spark.range(5, 600_000, 2).selectExpr("id AS odd", "1D AS one")
    overlaps = {
        r.main_column: r
        for r in join_keys.estimate_key_overlap(main_df, {"aux": aux_df}).collect()
    }
    assert overlaps["many"].score == pytest.approx(0.5, abs=0.04)
    assert overlaps["many"].main_distinct == pytest.approx(200_000, rel=0.05)
    assert overlaps["many"].aux_distinct == pytest.approx(300_000, rel=0.05)
    assert (overlaps["few"].main_distinct, overlaps["few"].score) == (10, 0.3)
    assert (overlaps["none"].main_distinct, overlaps["none"].score) == (0, None)
