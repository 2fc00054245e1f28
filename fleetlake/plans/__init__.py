"""The jobs.  Each public function takes ``(spark, data_dir)`` plus keyword
parameters, reads the fleet's tables from ``data_dir`` and returns a
DataFrame.  Jobs that must leave tables behind write them below
``out_dir`` (default: a fresh folder under the session's checkpoint root).
"""
