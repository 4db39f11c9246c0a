"""SOH models: design rows, Spark ML pipelines, evaluation, tuning, ensembles, forecasts."""
