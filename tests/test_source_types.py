"""Tests that loads preserve the ranges, formats and scales of the source system's data types."""

from datetime import datetime
from decimal import Decimal

import pytest
from loadwarden.quality.conversion import conform
from loadwarden.sources import summary_table
from loadwarden.warehouse import TableSpec, declared_columns
from tests.builders import catalog

GUID = "0F8FAD5B-d9cb-469f-a165-70867728950e"
CONVERSIONS = {
    "tinyint": {"0": 0, "255": 255, "300": None, "-5": None},
    "smallmoney": {"214748.3647": Decimal("214748.3647"), "214748.36475": None},
    "uniqueidentifier": {GUID: GUID, "junk": None, GUID + "\n": None},
    "time": {
        "9:05": "9:05",
        "23:59:59.1234567": "23:59:59.1234567",
        "99:99": None,
        "24:00": None,
    },
    "time(1)": {
        "10:00:00.25": "10:00:00.3",
        "10:00:00.2": "10:00:00.2",
        "10:00:59.96": "10:01:00",
    },
    "datetime2(0)": {
        "2024-03-10 01:59:59.5": datetime(2024, 3, 10, 2),
        "1960-01-01 00:00:01.499": datetime(1960, 1, 1, 0, 0, 1),
        "9999-12-31 23:59:59.9": None,
    },
    "datetime": {
        "2024-01-01 00:00:00.0015": datetime(2024, 1, 1, 0, 0, 0, 2000),
        "1752-12-31": None,
    },
    "smalldatetime": {"2024-01-01 23:59:30": datetime(2024, 1, 2), "2080-01-01": None},
    "varbinary(2)": {"ab": b"ab", "abc": None},
}


@pytest.mark.parametrize("declared", CONVERSIONS)
def test_conform_rounds_to_declared_type_and_nulls_invalid_values(spark, declared):
    raw_df = summary_table(
        spark, [(text,) for text in CONVERSIONS[declared]], "value string"
    )
    converted_df = conform(raw_df, TableSpec(declared_columns(f"value {declared}")))
    assert [row.value for row in converted_df.collect()] == list(
        CONVERSIONS[declared].values()
    )
