"""Estimate workbooks held as a cell table ``(file, sheet, row_no, col_no, value)``.

Each numbered sheet has a title in A1, a few preamble rows, a header row marked by ``LAD code`` in
column A, then data rows. Parsing is three small dimensions (titles, header rows, header names, one
row per sheet or header cell) joined to the data cells, followed by one conditional aggregation per
data row. No step gathers a whole sheet in one task, so a sheet with millions of rows parallelises
like any other table, and all workbooks and sheets are parsed by the same plan.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from popflow.functions.columns import clean_name
from popflow.sources.tables import SchemaMismatch, materialise, write_table

NUMBERED_SHEETS = ("1", "2", "3", "4", "5")
HEADER_MARKER = "LAD code"

# Columns of the stacked raw table: text columns, integer year columns and decimal measures,
# named as their header cells clean to.
TEXT_COLUMNS = ("lad_code", "lad_name", "sex", "age_note_5")
YEAR_COLUMNS = ("mid_year", "year_ending_30_june")
MEASURE_COLUMNS = (
    "live_births",
    "deaths",
    "population_average_mean_note_3_note_4",
    "combined_emigration_average_mean_note_3_note_4_note9",
    "combined_immigration_average_mean_note_3_note_4_note_9",
)
# The measure of each numbered sheet; all have the text columns and a year besides.
SHEET_MEASURES = {
    "1": "population_average_mean_note_3_note_4",
    "2": "live_births",
    "3": "deaths",
    "4": "combined_immigration_average_mean_note_3_note_4_note_9",
    "5": "combined_emigration_average_mean_note_3_note_4_note9",
}
RAW_COLUMNS = ("file", "sheet", "row_no", "table_title") + TEXT_COLUMNS + YEAR_COLUMNS + MEASURE_COLUMNS


def sheet_titles(cells: DataFrame) -> DataFrame:
    """Cell A1 of every sheet, as stored."""
    return cells.where((F.col("row_no") == 1) & (F.col("col_no") == 1)).select(
        "file", "sheet", F.col("value").alias("table_title")
    ).dropDuplicates(["file", "sheet"])


def find_header_rows(cells: DataFrame, marker: str = HEADER_MARKER, max_row: int = 100) -> DataFrame:
    """First row in 2..max_row whose column-A text contains ``marker`` (case-sensitive), per sheet."""
    hits = cells.where(
        (F.col("col_no") == 1)
        & (F.col("row_no") >= 2)
        & (F.col("row_no") <= max_row)
        & F.col("value").contains(marker)
    )
    return hits.groupBy("file", "sheet").agg(F.min("row_no").alias("header_row"))


def sheet_headers(cells: DataFrame, header_rows: DataFrame | None = None) -> DataFrame:
    """Header cells of each sheet with unique snake_case names (later repeats get ``_2``, ``_3``)."""
    if header_rows is None:
        header_rows = find_header_rows(cells)
    hdr = cells.join(header_rows, ["file", "sheet"]).where(F.col("row_no") == F.col("header_row"))
    named = hdr.select("file", "sheet", "col_no", F.col("value").alias("header"), clean_name("value").alias("base"))
    w = Window.partitionBy("file", "sheet", "base").orderBy("col_no")
    rank = F.row_number().over(w)
    return named.select(
        "file",
        "sheet",
        "col_no",
        "header",
        F.when(rank == 1, F.col("base")).otherwise(F.concat(F.col("base"), F.lit("_"), rank.cast("string"))).alias("name"),
    )


def header_check(cells: DataFrame) -> DataFrame:
    """Expected and found columns of every numbered sheet: ``found``, ``missing`` or ``unexpected``.

    A sheet that is absent or has no header row misses all its columns.
    """
    columns = {s: [*TEXT_COLUMNS, YEAR_COLUMNS[s != "1"], measure] for s, measure in SHEET_MEASURES.items()}
    wanted = F.array(*(F.struct(F.lit(s).alias("sheet"), F.lit(c).alias("name")) for s, names in columns.items() for c in names))
    expected = cells.select("file").distinct().select("file", F.inline(wanted)).withColumn("expected", F.lit(True))
    headers = sheet_headers(cells.where(F.col("sheet").isin(list(NUMBERED_SHEETS))))
    found = headers.groupBy("file", "sheet", "name").agg(F.min_by("header", "col_no").alias("header"), F.min("col_no").alias("col_no"))
    status = F.when(F.col("col_no").isNull(), "missing").when(F.col("expected"), "found").otherwise("unexpected")
    both = expected.join(found, ["file", "sheet", "name"], "full")
    return both.select("file", "sheet", "name", status.alias("status"), "header", "col_no")


def require_headers(cells: DataFrame) -> None:
    """Raise ``SchemaMismatch`` if a numbered sheet lacks an expected column."""
    missing = header_check(cells).where("status = 'missing'").select("file", "sheet", "name").sort("file", "sheet", "name").take(20)
    if missing:
        raise SchemaMismatch("estimate sheets lack columns: " + "; ".join(" ".join(row) for row in missing))


def parse_estimate_sheets(
    cells: DataFrame, sheets: Sequence[str] = NUMBERED_SHEETS, marker: str = HEADER_MARKER, max_row: int = 100
) -> DataFrame:
    """Stack the numbered sheets of every workbook into one raw table with cleaned column names.

    Text cells are kept as stored; year cells are read as integers and measures as decimals, text
    that is not a number (such as ``[x]``) giving NULL.
    """
    cells = cells.where(F.col("sheet").isin(list(sheets)))
    header_rows = find_header_rows(cells, marker, max_row)
    names = sheet_headers(cells, header_rows).select("file", "sheet", "col_no", "name")
    titles = sheet_titles(cells)
    body = cells.join(header_rows, ["file", "sheet"]).where(F.col("row_no") > F.col("header_row"))
    body = body.join(names, ["file", "sheet", "col_no"], "left")

    def cell(name: str):
        return F.max(F.when(F.col("name") == name, F.col("value")))

    rows = body.groupBy("file", "sheet", "row_no").agg(
        *[cell(c).alias(c) for c in TEXT_COLUMNS + YEAR_COLUMNS + MEASURE_COLUMNS]
    )
    rows = rows.join(titles, ["file", "sheet"], "left")
    return rows.select(
        "file",
        "sheet",
        "row_no",
        "table_title",
        *TEXT_COLUMNS,
        *[F.col(c).try_cast("int").alias(c) for c in YEAR_COLUMNS],
        *[F.col(c).try_cast("double").alias(c) for c in MEASURE_COLUMNS],
    )


def sheet_records(cells: DataFrame, header_rows: DataFrame | None = None) -> DataFrame:
    """Every cell below the header row of every sheet that has one, with its column's name and the text as stored.

    Sheets of any name and layout are kept whole; a column without header is named ``x`` and its number.
    """
    header_rows = find_header_rows(cells) if header_rows is None else header_rows
    names = sheet_headers(cells, header_rows).select("file", "sheet", "col_no", "name")
    body = cells.join(header_rows, ["file", "sheet"]).where(F.col("row_no") > F.col("header_row"))
    name = F.coalesce("name", F.concat(F.lit("x"), F.col("col_no").cast("string")))
    return body.join(names, ["file", "sheet", "col_no"], "left").select("file", "sheet", "row_no", "col_no", name.alias("name"), "value")


def write_layouts(cells: DataFrame, output: str) -> list[str]:
    """Write one wide table below ``output`` for each set of column names, all text; returns the tables' paths.

    Sheets with the same columns share a table, whose name is a hash of the columns. Rows are gathered by sheet and row.
    """
    records = materialise(sheet_records(cells))
    layouts = records.groupBy("file", "sheet").agg(F.array_sort(F.collect_set("name")).alias("names"))
    layouts, paths = materialise(layouts.withColumn("layout", F.sha2(F.to_json("names"), 256))), []
    for layout in layouts.select("layout", "names").distinct().collect():  # one for each layout, of which releases have few
        rows = records.join(layouts.where(F.col("layout") == layout["layout"]).select("file", "sheet"), ["file", "sheet"])
        columns = [F.max(F.when(F.col("name") == n, F.col("value"))).alias(n) for n in layout["names"]]
        clash = {"file", "sheet", "row_no"} & {*layout["names"]}
        if clash:
            raise SchemaMismatch(f"sheets have columns named like their place: {', '.join(sorted(clash))}")
        path = os.path.join(output, layout["layout"][:16])
        write_table(rows.groupBy("file", "sheet", "row_no").agg(*columns), path)
        paths.append(path)
    return paths
