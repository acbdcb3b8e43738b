"""The sales model: load runs, reports and the named jobs built from them."""
