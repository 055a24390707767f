"""Dashboard tables: periods, trends, regional comparisons and news cards.

All views except the cards are built from daily rollups. These have one row per day and oblast
regardless of input volume, so window functions in this package never run over raw data.
"""
