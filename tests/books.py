"""The tables of a folder with their current lines, priced by the single-process model."""

from __future__ import annotations

import os

import pandas as pd

from tests import model


def load(path, name):
    return pd.read_parquet(os.path.join(path, f"{name}.parquet")).astype(object).where(lambda d: d.notna(), None)


class Books:
    def __init__(self, path):
        self.path, self.cost, self.loads = path, load(path, "cost_entries"), load(path, "sales_loads")
        self.lines = model.current_lines(load(path, "invoice_lines"), self.loads)
        priced, self.resolution = model.detail(self.cost, self.lines)
        self.detail = priced.merge(self.lines[["line_id", "load_id", "invoice_no", "invoice_date"]], on="line_id").to_dict("records")


def tenths(x):
    """Whole ten-thousandths, 0 for an undefined amount."""
    return 0 if x is None or x != x else round(x * 1e4)
