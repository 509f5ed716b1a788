"""Helpers the named jobs share: loading a data folder and choosing defaults."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentwatch.functions.text import run_date
from rentwatch.sources.tables import read_table


class Tables:
    """Lazy access to the input tables of one data folder."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.base, name)


def first_run_date(cards: DataFrame) -> dt.date:
    """Earliest Amsterdam run date in a card or capture table (one scalar)."""
    return cards.agg(F.min(run_date("run_ts"))).first()[0]
