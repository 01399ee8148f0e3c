"""SQL statement of the clean-row rules, shared by the per-job SQL texts.

Training rows: each row_id's latest delivery, kept when its sales is a
number >= 0. Scoring rows: one per row_id. NaN counts as NULL. The text is
a WITH clause; a job's SQL appends further CTEs or its SELECT.
"""

# NaN is recognised through its text form: DuckDB may fold isnan() on a
# parquet column to false from the column statistics.
NAN_TO_NULL = "CASE WHEN lower(CAST({c} AS VARCHAR)) = 'nan' THEN NULL ELSE {c} END"
_NAN_NULL = NAN_TO_NULL + " AS {c}"


def _row_columns(with_sales: bool) -> str:
    doubles = ["Item_Weight", "Item_Visibility", "Item_MRP"] + (
        ["Item_Outlet_Sales"] if with_sales else [])
    cols = ["row_id", "Item_Identifier", "Item_Weight", "Item_Fat_Content", "Item_Visibility",
            "Item_Type", "Item_MRP", "Outlet_Identifier", "Outlet_Establishment_Year",
            "Outlet_Size", "Outlet_Location_Type", "Outlet_Type"] + (
        ["Item_Outlet_Sales"] if with_sales else []) + ["loaded_at"]
    return ", ".join(_NAN_NULL.format(c=c) if c in doubles else c for c in cols)


CLEAN_ROWS_CTE = f"""
WITH train_raw AS (
  SELECT {_row_columns(True)} FROM outlet_train
), train_latest AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY row_id ORDER BY loaded_at DESC) AS _rn
    FROM train_raw) WHERE _rn = 1
), train_rows AS (
  SELECT * FROM train_latest WHERE Item_Outlet_Sales >= 0
), score_rows AS (
  SELECT DISTINCT {_row_columns(False)} FROM outlet_score
), all_rows AS (
  SELECT * EXCLUDE (loaded_at), true AS is_train FROM train_rows
  UNION ALL BY NAME
  SELECT * EXCLUDE (loaded_at), false AS is_train, CAST(NULL AS DOUBLE) AS Item_Outlet_Sales
  FROM score_rows
)"""
