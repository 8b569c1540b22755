"""Ready-made reports over named tables in a data folder; each takes (spark, data_dir)."""
