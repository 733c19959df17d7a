"""Small synthetic test datasets. All countries, products and figures are fictional."""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from entrepot.sources.dataset import TABLE_SCHEMAS

NAN = float("nan")

COUNTRIES = [
    (1, "Alpha", "AA", "AAA"),
    (2, "Naland", "NA", "NAL"),
    (3, "Alpha", "AB", "AAB"),
    (4, 'Delta, "Free" Rep.', "DD", None),
    (4, "Delta (former)", "", "DDF"),
    (5, None, "EE", "EEE"),
    (64, "alpha ", "FF", "FFF"),
    (64, "alpha ", "FF", "FFF"),
    (-7, "Émeraude", "GG", "GGG"),
    (900, "Never Trades", "NT", "NTR"),
]

PRODUCTS = [
    ("010121", 'Horses, "live"'),
    ("010129", " padded "),
    ("020110", "two\nlines\r\nand a \\ backslash\\"),
    ("020110", "second description"),
    ("100199", "Wheat"),
    ("100199", "Wheat"),
    ("100630", None),
    ("99ZZ90", ""),
    (None, "no code"),
]


def write_table(
    folder: Path, table_name: str, rows: list[tuple], part: str | None = None
) -> None:
    """Write a table as one Parquet file, or add the part file ``part`` to the table's folder."""
    schema = to_arrow_schema(TABLE_SCHEMAS[table_name])
    path = folder / f"{table_name}.parquet"
    if part:
        path.mkdir(parents=True, exist_ok=True)
        path /= f"{part}.parquet"
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def make_edge_case_flows() -> list[tuple]:
    """Generate flows with nulls, NaNs, zeros, ties and gaps. A third are duplicates of one row."""
    rng = random.Random(1)
    countries = [1, 2, 3, 4, 5, 63, 64, -7, 2**40]
    product_codes = [
        "010121",
        "010129",
        "020110",
        "100199",
        "100630",
        "99ZZ90",
        "10121",
        "100199 ",
    ]
    measures = [
        None,
        NAN,
        0.0,
        0.001,
        0.1,
        0.2,
        0.3,
        1.0,
        1.0,
        2.5,
        2.5,
        40.125,
        98765.432,
    ]
    flows = [
        (
            rng.choice([2015, 2016, 2017, 2019, 2020, 2021]),
            rng.choice(countries),
            rng.choice(countries),
            rng.choice([*product_codes, "7", "", None]),
            rng.choice(measures),
            rng.choice(measures),
        )
        for _ in range(600)
    ]
    flows = [
        flow for flow in flows if flow[:2] not in {(2016, 3), (2019, 3), (2020, 5)}
    ]
    return [
        *flows,
        (2013, 1, 2, None, NAN, None),
        *[(2020, 1, 2, "010121", 0.1, 0.3)] * 300,
    ]


def make_edge_case_revisions() -> list[tuple]:
    """Generate revisions with tied times, late arrivals, duplicates, unknown keys and a hot key."""
    rng = random.Random(2)
    keys = [flow[:4] for flow in rng.sample(make_edge_case_flows(), 60)]
    keys += [(2030, 8, 9, "new"), (2030, 8, 9, None), (2013, 1, 2, None)]
    revisions = []
    for revision_id in rng.sample(range(1000), 240):
        revised_at = datetime(2024, 6, 25) + timedelta(hours=12 * rng.randrange(20))
        published_at = revised_at + timedelta(hours=rng.choice([0, 1, 24, 25, 300]))
        measures = rng.choices([None, NAN, 0.0, 0.7, 12.345], k=2)
        withdrawn = rng.random() < 0.3
        revisions.append(
            (
                revision_id,
                *rng.choice(keys),
                *measures,
                withdrawn,
                revised_at,
                published_at,
            )
        )
    return revisions + rng.choices(revisions, k=60)


def write_edge_case_dataset(folder: Path) -> str:
    write_table(folder, "trade_flows", make_edge_case_flows())
    write_table(folder, "flow_revisions", make_edge_case_revisions())
    write_table(folder, "country_codes", COUNTRIES)
    write_table(folder, "product_codes", PRODUCTS)
    return str(folder)


def write_empty_dataset(folder: Path) -> str:
    for table_name in TABLE_SCHEMAS:
        write_table(folder, table_name, [])
    return str(folder)
