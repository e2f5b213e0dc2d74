"""Cleaning and analysis of a video service's raw exports: users, titles, sessions and reviews.

The two cleaning methods give different results. ``strict`` keeps every row and sets invalid values
to null. ``imputed`` drops duplicates and outliers and imputes missing values.
"""
