"""Mandatory load validation that checks all of a table's constraints in one aggregation."""

from collections.abc import Hashable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    count_if,
    lit,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StringType

from loadwarden.functions.names import column, fold
from loadwarden.quality.constraints import any_null
from loadwarden.quality.conversion import Conversion, build_conversions
from loadwarden.warehouse.definitions import TableSpec


@dataclass(frozen=True)
class Inspection:
    """The result of validating source data against a table's constraints.

    ``bad_key_rows`` counts every row whose key contains a null or is duplicated. ``nulls`` and ``unfit`` count null
    and invalid values by column. ``checksum`` covers the key values and the null flags of other required columns.
    """

    rows: int
    checksum: int
    bad_key_rows: int
    nulls: Mapping[str, int]
    unfit: Mapping[str, int]

    @property
    def problems(self) -> list[str]:
        """Messages describing the constraint violations. The data can be loaded if the list is empty."""
        counts = {
            "with a null or repeated key": self.bad_key_rows,
            **{f"without {name}": count for name, count in self.nulls.items()},
            **{
                f"whose {name} does not fit": count
                for name, count in self.unfit.items()
            },
        }
        return [
            f"{count} of {self.rows} rows {description}"
            for description, count in counts.items()
            if count
        ]


def inspect_rows(df: DataFrame, spec: TableSpec) -> Inspection:
    """Count the violations of every constraint, reading only the constrained columns.

    Counts are partially aggregated by key before the shuffle, so skew from null or heavily duplicated
    keys adds no extra cost.
    """
    return _compute_inspections(df, spec, per=[])[()]


def inspect_per_load(
    df: DataFrame, spec: TableSpec, per: str
) -> dict[Hashable, Inspection]:
    """Run the ``inspect_rows`` checks for each load, identified by the column ``per``, in one aggregation."""
    return {
        load_id: inspection
        for (load_id,), inspection in _compute_inspections(df, spec, [per]).items()
    }


def _compute_inspections(
    df: DataFrame, spec: TableSpec, per: Sequence[str]
) -> dict[tuple, Inspection]:
    conversions = build_conversions(df, spec)
    required_cols = [name for name, conv in conversions.items() if conv.spec.required]
    type_checked_cols = [name for name, conv in conversions.items() if conv.can_fail]
    violation_exprs = {
        f"null {name}": conversions[name].raw.isNull() for name in required_cols
    }
    violation_exprs |= {
        f"unfit {name}": conversions[name].unfit for name in type_checked_cols
    }
    load_cols = {f"load {name}": column(name) for name in per}
    key_cols = {
        f"key {name}": _normalize_key_value(conversions[name], spec)
        for name in spec.key
    }

    key_totals_df = df.groupBy(
        *(value.alias(label) for label, value in (load_cols | key_cols).items())
    ).agg(
        *_control_totals(conversions, spec),
        *(
            count_if(condition).alias(label)
            for label, condition in violation_exprs.items()
        ),
    )
    is_invalid_key = (
        ((col("rows") > 1) | any_null(map(column, key_cols)))
        if key_cols
        else lit(False)
    )
    load_totals_df = key_totals_df.groupBy(*map(column, load_cols)).agg(
        *(
            zeroifnull(F.sum(column(label))).alias(label)
            for label in ("rows", *violation_exprs)
        ),
        zeroifnull(bit_xor("checksum")).alias("checksum"),
        zeroifnull(F.sum(when(is_invalid_key, col("rows")))).alias("bad_key_rows"),
    )
    return {
        tuple(totals[label] for label in load_cols): Inspection(
            totals["rows"],
            totals["checksum"],
            totals["bad_key_rows"],
            nulls={name: totals[f"null {name}"] for name in required_cols},
            unfit={name: totals[f"unfit {name}"] for name in type_checked_cols},
        )
        for totals in load_totals_df.collect()
    }


def matches_control_totals(
    inspection: Inspection, written_df: DataFrame, spec: TableSpec
) -> bool:
    """Return whether written data matches the inspected row count and checksum. Scans once, without grouping by key."""
    [totals] = written_df.agg(
        *_control_totals(build_conversions(written_df, spec), spec)
    ).collect()
    return (totals["rows"], totals["checksum"] or 0) == (
        inspection.rows,
        inspection.checksum,
    )


def _normalize_key_value(conv: Conversion, spec: TableSpec) -> Column:
    return (
        fold(conv.value)
        if spec.key_ignores_case and isinstance(conv.spec.data_type, StringType)
        else conv.value
    )


def _control_totals(
    conversions: Mapping[str, Conversion], spec: TableSpec
) -> list[Column]:
    checksum_cols = [
        conv.value if name in spec.key else conv.value.isNull()
        for name, conv in conversions.items()
        if conv.spec.required
    ]
    return [
        F.count("*").alias("rows"),
        bit_xor(xxhash64(lit(0), *checksum_cols)).alias("checksum"),
    ]
