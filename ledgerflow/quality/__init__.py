"""Data quality checks that validate inputs and detect dropped or duplicated rows across stages."""
