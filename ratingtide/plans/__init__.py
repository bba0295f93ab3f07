"""The named jobs: (spark, data folder, parameters) to a DataFrame."""
