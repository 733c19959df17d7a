"""Test listing, validating and reading release files. The malformed records are synthetic."""

import csv
import random

import pytest

from entrepot.functions.fields import MISSING_TOKENS
from entrepot.plans.folder_run import process_folder
from entrepot.plans.quarantine import quarantine_folder
from entrepot.sources import lookup_files
from entrepot.sources.folder import ReleaseFolder
from entrepot.sources.pieces import CHUNK_BYTES
from tests.folders import LOOKUP_FILES, RELEASE_FILES, write_files
from tests.support import assert_same_rows

HEADER = "t,i,j,k,v,q\n"
VALID_RECORD = "2020,1,2,010121,1.5,2\n"

BAD_RECORDS = {
    "2020,1,2,010121,1.5": "field_count",
    "2020,1,2,010121,1.5,2,": "field_count",
    "\t": "field_count",
    "2020, NA ,x,010121,1.5,2": "missing_key",
    '2020,"",2,010121,1.5,2': "missing_key",
    "2020.0,1,2,010121,junk,2": "bad_key",
    "2020,9223372036854775808,2,010121,1,2": "bad_key",
    "t,i,j,k,v,q": "bad_key",
    '2020,1,2,010121,"12,5",2': "bad_measure",
    "2020,1,2,010121,1,na": "bad_measure",
    "2020,1,2,010121,Infinity,2": "bad_measure",
}


def test_manifest_classifies_files_by_basename(spark, tmp_path):
    file_names = [
        *(
            "TRADE_HS_a.csv",
            "TRADE_HS_country_codes.csv",
            "trade_hs_b.csv",
            "TRADE_HS_c.CSV",
        ),
        *(
            "country_codes_2.csv",
            "country_codes_10.csv",
            "product_codes.csv",
            "old/TRADE_HS.csv",
        ),
    ]
    input_dir = write_files(tmp_path / "TRADE_HS", dict.fromkeys(file_names, "é\n"))
    assert_same_rows(
        ReleaseFolder(spark, input_dir).manifest(),
        [
            ("TRADE_HS_a.csv", "flows", True, 3),
            ("TRADE_HS_country_codes.csv", "flows", True, 3),
            ("trade_hs_b.csv", "other", False, 3),
            ("country_codes_10.csv", "countries", True, 3),
            ("country_codes_2.csv", "countries", False, 3),
            ("product_codes.csv", "products", True, 3),
        ],
    )


@pytest.mark.parametrize("absent", LOOKUP_FILES)
def test_manifest_requires_both_lookup_files(release_folder, absent):
    folder = release_folder(
        {name: text for name, text in RELEASE_FILES.items() if name != absent}
    )
    with pytest.raises(FileNotFoundError, match=absent.removesuffix(".csv")):
        folder.manifest()


def test_every_record_is_accepted_or_quarantined(release_folder, tmp_path):
    body = "".join(f"{line}\n{VALID_RECORD}\n" for line in BAD_RECORDS) * 2
    folder = release_folder(
        {"TRADE_HS.csv": HEADER + body, "TRADE_HS_other.csv": "a,b\n1,2\n"}
    )
    result = quarantine_folder(folder, str(tmp_path / "out"))
    invalid_rows = [
        ("TRADE_HS.csv", line, reason) for line, reason in BAD_RECORDS.items()
    ]
    assert_same_rows(result.quarantined, invalid_rows * 2)
    valid_row = ("TRADE_HS.csv", 2020, 1, 2, "010121", 1.5, 2.0)
    assert_same_rows(result.accepted, [valid_row] * 2 * len(BAD_RECORDS))


def reference_parse_line(header: str, line: str) -> tuple | None:
    """Parse a line into a typed flow with Python's CSV reader, or return None if invalid."""
    names = header.split(",")
    values = [value.strip(" ") for value in next(csv.reader([line]))]
    if len(names) != len(values):
        return None
    record = {
        n: None if v in MISSING_TOKENS else v
        for n, v in zip(names, values, strict=True)
    }
    try:
        measures = [
            None if record[name] is None else float(record[name]) for name in "vq"
        ]
        return *(int(record[name]) for name in "tij"), record["k"], *measures
    except (TypeError, ValueError):
        return None


def test_lookup_text_is_preserved_verbatim(release_folder):
    text = 'description,code,unit\n" a,\n\n""b""\\ ",010121,kg\nN/A, 7 \n  \n"",,t,surplus\n'
    products_df = lookup_files.read_products(
        release_folder({"product_codes.csv": text})
    )
    assert products_df.columns == ["code", "description", "unit"]
    expected = [
        ("010121", ' a,\n\n"b"\\ ', "kg"),
        (" 7 ", "N/A", None),
        (None, None, "t"),
    ]
    assert_same_rows(products_df, expected)


def test_non_integer_country_code_is_flagged_and_raises(release_folder):
    text = "country_name,country_code,country_iso2\nNaland, 2 ,NA\nSoon,tbd\n"
    folder = release_folder({"country_codes.csv": text})
    assert_same_rows(
        lookup_files.read_country_candidates(folder).drop("file_path"),
        [(2, "Naland", "NA", None, True), (None, "Soon", None, None, False)],
    )
    with pytest.raises(ValueError, match="no integer"):
        lookup_files.read_countries(folder)


def test_run_reads_files_with_names_spark_ignores(spark, tmp_path):
    files = {f"_{name}": text for name, text in LOOKUP_FILES.items()}
    files |= dict.fromkeys(
        ["_TRADE_HS.csv", "TRADE_HS_10:30.csv", "TRADE_HS.csv"], HEADER + VALID_RECORD
    )
    input_dir = write_files(tmp_path / "in", files)
    result = process_folder(spark, input_dir, str(tmp_path / "out"), use_sample=False)
    actual_df = spark.read.parquet(result.data_path).select(
        "exporter_name", "description"
    )
    assert_same_rows(actual_df, [("Alpha", 'Horses, "live"')] * 3)


def test_file_matching_both_lookup_markers_can_be_read_as_products(release_folder):
    folder = release_folder(
        {"product_codes_with_country_codes.csv": "code,description\n01,A\n"}
    )
    assert_same_rows(lookup_files.read_products(folder), [("01", "A")])
    assert folder.manifest().first().role == "countries"
