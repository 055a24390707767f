"""Export results as plain files for tools that cannot read releases."""

from functools import partial

from pyspark.sql import DataFrame

from skyledger.files import FileSystem
from skyledger.session import run_in_parallel
from skyledger.sources.csv_files import csv_writer
from skyledger.sources.documents import to_json
from skyledger.sources.store import Store

FORMATS = ("parquet", "csv", "json")


def save_table(rows: DataFrame, folder: str, file_format: str) -> None:
    """Write a table to a folder that must not exist yet. CSV stores arrays and structs as JSON."""
    if file_format != "csv":
        rows.write.format(file_format).save(folder, timeZone="UTC")
        return
    csv_exprs = [
        (
            f"to_json(`{name}`) AS `{name}`"
            if dtype.startswith(("array", "struct"))
            else f"`{name}`"
        )
        for name, dtype in rows.dtypes
    ]
    csv_writer(rows.selectExpr(*csv_exprs)).save(folder)


def export_store(store: Store, folder: str, file_format: str) -> list[str]:
    """Write a store's current tables and documents as plain files, and return their names."""
    store = store.pinned()
    tables = {f"{name}.{file_format}": store.table(name) for name in store.contents()}
    documents = {
        f"{name}.json": store.document(name) for name in store.document_names()
    }
    run_in_parallel(
        store.spark,
        [
            partial(save_table, tables[name], f"{folder}/{name}", file_format)
            for name in tables
        ],
    )
    fs = FileSystem(store.spark, folder)
    for name, document in documents.items():
        fs.write_text(f"{folder}/{name}", to_json(document))
    return sorted([*tables, *documents])
