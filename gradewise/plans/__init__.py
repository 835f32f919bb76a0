"""End-to-end queries. Each public query takes (spark, base) where base is the
folder holding the rating tables, and returns a lazy DataFrame."""
