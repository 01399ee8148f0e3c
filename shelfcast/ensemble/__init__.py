"""Ensembling base-model predictions: blend weights, ridge stacking, the
final mix and the cap."""
