"""Jobs over a data folder: each takes ``(spark, data_dir)`` and returns a
DataFrame, reading the input tables described in :mod:`pricebook.tables`."""
