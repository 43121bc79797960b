"""Read the saved tables of fitted models."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyhouse.errors import MissingModel
from tallyhouse.schemas import Table
from tallyhouse.warehouse import Warehouse


def read_model_table(warehouse: Warehouse, table: Table) -> DataFrame:
    """Read a model table. If it was never written, raise `MissingModel` instead of returning an empty DataFrame."""
    if not warehouse.exists(table):
        raise MissingModel(table.name)
    return warehouse.read(table)
