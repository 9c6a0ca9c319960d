"""Airline pipelines (``airline``) and the jobs built on them.

Job functions take ``(spark, data_dir)``, read the raw tables from
``data_dir`` and return a DataFrame; jobs that store tables write them under a
fresh run folder (see ``tarmac.session.run_folder``).
"""
