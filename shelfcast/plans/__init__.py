"""The retail recipe: named jobs over the sales extracts.

Each job takes ``(spark, data_dir)``, where ``data_dir`` holds
``outlet_train``, ``outlet_score``, ``oof_preds`` and ``score_preds`` as
parquet, and returns a DataFrame. Where a job's result can be stated in SQL,
the module beside it carries that SQL (over views named after the tables)
as a constant ending in ``_SQL``; the tests compare the two.
"""
