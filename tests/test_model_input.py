"""Hand-worked cases of the model's migration input and of sheets with any layout."""

from __future__ import annotations

import pytest
from popflow.sources.tables import CELLS_SCHEMA
from popflow.sources.workbooks import sheet_records, write_layouts


def test_sheets_of_any_layout_are_kept_whole(spark, tmp_path):
    sheets = {"1": ["LAD code", "Age [note 6]"], "Extra": ["LAD code", "Age [note 6]"], "Other": ["LAD code", "New column"]}
    rows = [("f", s, 3, i + 1, h) for s, names in sheets.items() for i, h in enumerate(names)]
    rows += [("f", s, 4, c, f" {s}{c} ") for s in sheets for c in (1, 2)] + [("f", "Other", 6, 7, "[x]"), ("f", "Cover", 2, 1, "no header"), ("f", "1", 1, 1, "title")]
    cells = spark.createDataFrame(rows, CELLS_SCHEMA)
    found = {tuple(r) for r in sheet_records(cells).collect()}
    assert len(found) == 7
    assert {("f", "Extra", 4, 2, "age_note_6", " Extra2 "), ("f", "Other", 6, 7, "x7", "[x]")} < found
    tables = [spark.read.parquet(p) for p in write_layouts(cells, str(tmp_path))]
    assert sorted((t.columns[3:], t.count()) for t in tables) == [(["age_note_6", "lad_code"], 2), (["lad_code", "new_column", "x7"], 2)]
