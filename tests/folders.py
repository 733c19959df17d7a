"""Test release folders. All content is synthetic, including the data quality issues."""

from collections.abc import Mapping
from pathlib import Path

LOOKUP_FILES = {
    "country_codes.csv": (
        "country_code,country_name,country_iso2,country_iso3\n"
        "1,Alpha,AA,AAA\n"
        "2,Naland,NA,NAL\n"
        "3,Alpha,AB,AAB\n"
        '4,"Delta, Rep.",DD,DDD\n'
    ),
    "product_codes.csv": 'code,description\n010121,"Horses, ""live"""\n100199,Wheat\n',
}

RELEASE_FILES = {
    **LOOKUP_FILES,
    "TRADE_HS_2020.csv": (
        "t,i,j,k,v,q\n"
        "2020,1,2,010121,10.5,           NA\n"
        "2020,1,2,100199,NA,2\n"
        "2020,2,1,100199,    20.0,4\n"
        "2020,9,1,999999,7,1\n"
    ),
    "TRADE_HS_2021.csv": "i,j,t,k,v,q\n3,9,2021,010121,9.5,1\n4,1,2021,NA,1,1\n",
    "TRADE_HS_2022.csv": "t,i,j,k,v,q\n2022,1,2,010121,1000,1\n2022,NA,2,010121,1,1\n",
}


def write_files(folder: Path, files: Mapping[str, str]) -> str:
    folder.mkdir(parents=True, exist_ok=True)
    for name, text in files.items():
        (folder / name).parent.mkdir(exist_ok=True)
        (folder / name).write_bytes(text.encode())
    return str(folder)
