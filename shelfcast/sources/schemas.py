"""Declared schemas of the sales extracts and prediction stacks.

Extracts are always read with these schemas, never inferred.
"""

from pyspark.sql import types as T

KEY = "row_id"
TARGET = "Item_Outlet_Sales"
LOADED_AT = "loaded_at"

# Columns of one item-outlet row, in extract order (target excluded).
ROW_FIELDS = [
    T.StructField("row_id", T.LongType()),
    T.StructField("Item_Identifier", T.StringType()),
    T.StructField("Item_Weight", T.DoubleType()),
    T.StructField("Item_Fat_Content", T.StringType()),
    T.StructField("Item_Visibility", T.DoubleType()),
    T.StructField("Item_Type", T.StringType()),
    T.StructField("Item_MRP", T.DoubleType()),
    T.StructField("Outlet_Identifier", T.StringType()),
    T.StructField("Outlet_Establishment_Year", T.IntegerType()),
    T.StructField("Outlet_Size", T.StringType()),
    T.StructField("Outlet_Location_Type", T.StringType()),
    T.StructField("Outlet_Type", T.StringType()),
]

TRAIN_SCHEMA = T.StructType(
    ROW_FIELDS
    + [T.StructField(TARGET, T.DoubleType()), T.StructField(LOADED_AT, T.TimestampType())])

SCORE_SCHEMA = T.StructType(ROW_FIELDS + [T.StructField(LOADED_AT, T.TimestampType())])

# The five base models of the ensemble, in stacking order.
MODELS = ["pred_gbt_tuned", "pred_gbt_subsampled", "pred_gbt_binned", "pred_forest",
          "pred_network"]

OOF_SCHEMA = T.StructType(
    [T.StructField("row_id", T.LongType()), T.StructField("label", T.FloatType())]
    + [T.StructField(m, T.FloatType()) for m in MODELS])

SCORE_PREDS_SCHEMA = T.StructType(
    [T.StructField("row_id", T.LongType())] + [T.StructField(m, T.FloatType()) for m in MODELS])

ROW_COLUMNS = [f.name for f in ROW_FIELDS]
ITEM_COLUMNS = ROW_COLUMNS[1:]
