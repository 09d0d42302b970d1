"""End-to-end jobs, and runnable reports that read a folder of tables.

Every function in :mod:`reviewlens.plans.reporting`,
:mod:`reviewlens.plans.text_prep`, :mod:`reviewlens.plans.modeling` and
:mod:`reviewlens.plans.jobs` takes ``(spark, data_dir)``, reads the tables it
needs from ``data_dir`` with declared schemas and returns a DataFrame.
"""
