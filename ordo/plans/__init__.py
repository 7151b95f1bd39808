"""The jobs: each public function of ``(spark, base_dir)`` reads the Parquet
tables it needs from ``base_dir`` and returns its result as a DataFrame.

``events`` (action log), ``spend`` (monthly spend), ``sales`` (SKU roll-up and
bundles), ``site`` (site traffic), ``cameras`` (camera links), ``people``
(person records), ``flowers`` (flower measurements) and ``streams`` (message
streams)."""
