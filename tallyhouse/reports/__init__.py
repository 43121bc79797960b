"""Reports on revenue, items, customers and site activity.

`sales` and `purchases` inputs must include a `sale_day` column, as returned by `dated_sales`.
`orders` and `actions` inputs must have one row per id, as returned by `deduplicate_records`.
"""
