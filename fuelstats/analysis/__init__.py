"""Analyses of cleaned ratings, implemented as DataFrame transformations.

Inputs come in three grains that must not be mixed. Parameter names indicate the expected grain:

``vehicles``
    One row per tested configuration; identical rows are separate observations.
``model_years``
    One row per manufacturer, model and year, so that heavily tested models do not dominate.
``pairs``
    One row per model rated in both comparison years, with its MPG change.
"""
