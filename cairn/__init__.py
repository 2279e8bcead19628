"""cairn: warehouse-maintenance operators on Spark DataFrames.

Inventories database catalogs, merges staged extracts into shared current-state tables
with scoped deletes, keeps dated column and table history, shreds repositories of
notebooks and SQL files into cells, resolves and checks project definitions, applies log
retention and summarizes run logs, and exports table snapshots.
"""
