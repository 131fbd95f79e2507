"""Job plans: functions of (spark, root) that read the raw tables under ``root``
(``<root>/<table>.parquet``) and compose the operators into one query each."""
