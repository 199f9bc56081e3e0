"""Road-accident analytics on Spark: cleaning, joins, reports and a severity model."""
