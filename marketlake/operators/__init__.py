"""DataFrame -> DataFrame steps: cleaning, joins, reports, features, model."""
