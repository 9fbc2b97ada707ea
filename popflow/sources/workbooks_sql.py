"""Reference SQL for parsing the estimate workbooks' cell table, and for the link finder."""

SHEET_TITLES_SQL = """
SELECT DISTINCT file, sheet, value AS table_title FROM estimate_cells WHERE row_no = 1 AND col_no = 1"""

FIND_HEADER_ROWS_SQL = """
SELECT file, sheet, CAST(min(row_no) AS INTEGER) AS header_row FROM estimate_cells
WHERE col_no = 1 AND row_no BETWEEN 2 AND 100 AND contains(value, 'LAD code') GROUP BY file, sheet"""

# Header cells cleaned to snake_case; repeats within a sheet get _2, _3 in column order.
SHEET_HEADERS_CTE = """
hdr AS (
    SELECT file, sheet, min(row_no) AS header_row FROM cells
    WHERE col_no = 1 AND row_no BETWEEN 2 AND 100 AND contains(value, 'LAD code') GROUP BY file, sheet
),
cleaned AS (
    SELECT c.file, c.sheet, c.col_no, c.value AS header,
        regexp_replace(regexp_replace(lower(c.value), '[^a-z0-9]+', '_', 'g'), '^_+|_+$', '', 'g') AS raw_name
    FROM cells c JOIN hdr h ON c.file = h.file AND c.sheet = h.sheet AND c.row_no = h.header_row
),
named AS (
    SELECT file, sheet, col_no, header, CASE WHEN raw_name = '' THEN 'x' ELSE raw_name END AS base FROM cleaned
),
headers AS (
    SELECT file, sheet, col_no, header,
        CASE WHEN k = 1 THEN base ELSE base || '_' || CAST(k AS VARCHAR) END AS name
    FROM (SELECT *, row_number() OVER (PARTITION BY file, sheet, base ORDER BY col_no) AS k FROM named)
)"""

SHEET_HEADERS_SQL = f"""WITH cells AS (SELECT * FROM estimate_cells), {SHEET_HEADERS_CTE}
SELECT file, sheet, CAST(col_no AS INTEGER) AS col_no, header, name FROM headers"""

PARSED_SHEETS_CTE = f"""cells AS (SELECT * FROM estimate_cells WHERE sheet IN ('1', '2', '3', '4', '5')),
{SHEET_HEADERS_CTE},
titles AS (SELECT DISTINCT file, sheet, value AS table_title FROM cells WHERE row_no = 1 AND col_no = 1),
body AS (
    SELECT c.file, c.sheet, c.row_no, n.name, c.value
    FROM cells c JOIN hdr h ON c.file = h.file AND c.sheet = h.sheet AND c.row_no > h.header_row
    LEFT JOIN headers n ON n.file = c.file AND n.sheet = c.sheet AND n.col_no = c.col_no
),
parsed AS (
    SELECT b.file, b.sheet, CAST(b.row_no AS INTEGER) AS row_no, t.table_title,
        max(CASE WHEN name = 'lad_code' THEN value END) AS lad_code,
        max(CASE WHEN name = 'lad_name' THEN value END) AS lad_name,
        max(CASE WHEN name = 'sex' THEN value END) AS sex,
        max(CASE WHEN name = 'age_note_5' THEN value END) AS age_note_5,
        TRY_CAST(max(CASE WHEN name = 'mid_year' THEN value END) AS INTEGER) AS mid_year,
        TRY_CAST(max(CASE WHEN name = 'year_ending_30_june' THEN value END) AS INTEGER) AS year_ending_30_june,
        TRY_CAST(max(CASE WHEN name = 'live_births' THEN value END) AS DOUBLE) AS live_births,
        TRY_CAST(max(CASE WHEN name = 'deaths' THEN value END) AS DOUBLE) AS deaths,
        TRY_CAST(max(CASE WHEN name = 'population_average_mean_note_3_note_4' THEN value END) AS DOUBLE)
            AS population_average_mean_note_3_note_4,
        TRY_CAST(max(CASE WHEN name = 'combined_emigration_average_mean_note_3_note_4_note9' THEN value END) AS DOUBLE)
            AS combined_emigration_average_mean_note_3_note_4_note9,
        TRY_CAST(max(CASE WHEN name = 'combined_immigration_average_mean_note_3_note_4_note_9' THEN value END) AS DOUBLE)
            AS combined_immigration_average_mean_note_3_note_4_note_9
    FROM body b LEFT JOIN titles t ON t.file = b.file AND t.sheet = b.sheet
    GROUP BY b.file, b.sheet, b.row_no, t.table_title
)"""

PARSE_ESTIMATE_SHEETS_SQL = f"WITH {PARSED_SHEETS_CTE} SELECT * FROM parsed"

# Anchor hrefs ending in .xlsx that name the dataset; the URL only when there is exactly one.
DATASET_LINKS_SQL = """
WITH links AS (
    SELECT page_id, url,
        list_filter(
            regexp_extract_all(html, '(?i)<a\\s[^>]*?\\bhref\\s*=\\s*["'']([^"'']*)["'']', 1),
            lambda h: ends_with(h, '.xlsx') AND contains(h, 'popest_release_2023')
        ) AS hrefs
    FROM release_pages
)
SELECT page_id, CAST(len(hrefs) AS INTEGER) AS n_links,
    CASE WHEN len(hrefs) = 1 THEN url || hrefs[1] END AS xlsx_url
FROM links"""
