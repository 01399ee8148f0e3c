"""Cross-fitted regressors on Spark: MLlib boosted trees and forests, and a
data-parallel neural regressor."""
