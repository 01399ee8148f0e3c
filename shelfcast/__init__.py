"""shelfcast: Spark-native feature engineering and ensemble regression for
item-by-outlet retail sales.

The package is organised as Spark users compose jobs:

* ``sources``   - declared schemas, extract loading, de-duplication of
  deliveries, quarantine, corrections (upserts) and CSV output.
* ``functions`` - column expressions (recodes, bands, ratios, keys).
* ``operators`` - DataFrame operators: group statistics joined back with a
  size-checked broadcast, exact ordered positions (ranks, medians,
  quantiles) that split hot groups, imputation and target encoding.
* ``models``    - cross-fitting of ``pyspark.ml`` learners, early-stopped
  boosting, tuning, and a data-parallel neural regressor.
* ``ensemble``  - blend weights, ridge stacking, mixing and capping.
* ``plans``     - the retail recipe: named jobs over the sales extracts.
* ``streaming`` - Structured Streaming ingestion and running encodings.
"""

__version__ = "0.1.0"
