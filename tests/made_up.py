"""Test data builders. All names, codes and data quality issues are synthetic."""

import os
from datetime import date, datetime
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from peershelf.sources.schemas import SCHEMAS

APRIL_1 = date(2021, 4, 1)
APRIL_16 = date(2021, 4, 16)
MAY_1 = date(2021, 5, 1)
SINGLE_GROUP_EXPRS = [
    "'A1' AS store_type",
    "'39' AS line_id",
    f"DATE '{APRIL_1}' AS period_start",
]

_ARROW_TYPES = {
    "string": pa.string(),
    "date": pa.date32(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
}
_NON_NULL_COLUMNS = {"oper_date", "sale_seq", "loaded_at", "stock_date", "period_start"}
# Values that are awkward in partition paths, or that make concatenated receipt keys collide.
_VALUE_REPLACEMENTS = {
    "store_type": {"A2": "A/2 *", "A3": "유형{3}"},
    "line_id": {"12": "012"},
    "pos_no": {"02": "0 11"},
}


def make_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the warehouse table's declared schema. Omitted columns are null."""
    return pa.Table.from_pylist(
        rows,
        pa.schema(
            {name: _ARROW_TYPES[dtype] for name, dtype in SCHEMAS[table_name].items()}
        ),
    )


def write_warehouse(warehouse_dir: Path, **tables: list[dict]) -> str:
    """Write the given tables to an input directory and return its path. All other tables are written empty."""
    warehouse_dir.mkdir(exist_ok=True)
    for table_name in SCHEMAS:
        pq.write_table(
            make_arrow_table(table_name, tables.get(table_name, [])),
            warehouse_dir / f"{table_name}.parquet",
        )
    return str(warehouse_dir)


def add_input_file(
    warehouse_dir: str, table_name: str, file_stem: str, rows: list[dict] | pa.Table
) -> Path:
    """Add a Parquet file to an input table. A single-file table first becomes a directory containing that file."""
    table_path = Path(warehouse_dir, f"{table_name}.parquet")
    if table_path.is_file():
        original_file = table_path.rename(Path(warehouse_dir, "first.parquet"))
        table_path.mkdir()
        original_file.rename(table_path / original_file.name)
    pq.write_table(
        make_arrow_table(table_name, rows) if isinstance(rows, list) else rows,
        table_path / f"{file_stem}.parquet",
    )
    return table_path / f"{file_stem}.parquet"


def corrupt_parquet_data(path: Path) -> None:
    """Corrupt a Parquet file's data to prove it is never read. Preserve its footer, size and timestamps."""
    original_stat = path.stat()
    content = path.read_bytes()
    footer = content[-8 - int.from_bytes(content[-8:-4], "little") :]
    path.write_bytes(footer.rjust(len(content), b"\xff"))
    os.utime(path, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))


def copy_with_pos_filter(source_dir: str, target_dir: Path, condition) -> str:
    """Copy an input directory, keeping only the POS lines and headers that match the condition."""
    target_dir.mkdir()
    for table_name in SCHEMAS:
        table = pq.read_table(
            f"{source_dir}/{table_name}.parquet",
            filters=condition if table_name.startswith("pos_") else None,
        )
        pq.write_table(table, target_dir / f"{table_name}.parquet")
    return str(target_dir)


def make_pos_line(**overrides) -> dict:
    """Build a POS line for a regular single-unit sale. It can also be used as the receipt header."""
    receipt = {
        "store_id": "V1",
        "oper_date": APRIL_1,
        "pos_no": "01",
        "sale_seq": 1,
        "loaded_at": datetime(2021, 4, 2),
    }
    amounts = {
        "qty": 1.0,
        "price": 100.0,
        "member_disc": 0.0,
        "vat": 10.0,
        "promo_disc": 0.0,
    }
    return {
        **receipt,
        "item_id": "milk",
        **amounts,
        "sale_kind": "1",
        "deal_kind": "01",
        "cancelled": "N",
        **overrides,
    }


SMALL_CHAIN_TABLES = {
    "item_catalog": [
        {
            "item_id": item,
            "item_name": item,
            "line_id": line,
            "class_id": f"{line}0",
            "business_unit": "1",
        }
        for item, line in [("milk", "39"), ("cream", "39"), ("bread", "12")]
    ],
    "store_types": [
        {"store_type": store_type, "store_id": store, "line_id": line}
        for store_type, store in [("A1", "V1"), ("A1", "V2"), ("B1", "V3")]
        for line in ("39", "12")
    ],
}


def write_dirty_copy(source_dir: str, target_dir: Path, seed: int = 7) -> str:
    """Copy an input directory, injecting nulls, blanks, padding, duplicates and skew towards one store."""
    rng = np.random.default_rng(seed)
    for table_name in SCHEMAS:
        table = pq.read_table(f"{source_dir}/{table_name}.parquet")
        columns = {
            name: _corrupt_column(table_name, name, table[name], rng)
            for name in table.column_names
        }
        row_indices = np.concatenate(
            [np.arange(len(table)), rng.integers(len(table), size=len(table) // 20)]
        )
        pq.write_table(
            pa.table(columns).take(rng.permutation(row_indices)),
            target_dir / f"{table_name}.parquet",
        )
    return str(target_dir)


def _corrupt_column(
    table_name: str, column_name: str, column: pa.ChunkedArray, rng: np.random.Generator
) -> pa.Array:
    if column_name in _NON_NULL_COLUMNS:
        return column
    values = np.array(
        [
            _VALUE_REPLACEMENTS.get(column_name, {}).get(value, value)
            for value in column.to_pylist()
        ],
        object,
    )
    draws = rng.random(len(values))
    if table_name.startswith("pos_") and column_name == "store_id":
        values[draws > 0.75] = "V000000"
    if column_name == "qty":
        values[draws > 0.99] = 0.25
    if pa.types.is_string(column.type):
        values[draws < 0.04] = [
            value and f"  {value} " for value in values[draws < 0.04]
        ]
        values[draws < 0.015] = " "
    values[draws < 0.01] = None
    return pa.array(values, column.type)
