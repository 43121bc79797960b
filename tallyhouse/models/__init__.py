"""Models trained on the sales fact table.

Each has a `fit_*` function that trains only on sales up to its cutoff and saves the model to the
warehouse's `models` layer, and a scoring function that loads it from those tables in any later session.
"""
