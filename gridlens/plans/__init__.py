"""The analyses. Each module holds DataFrame -> DataFrame functions plus job
functions ``<name>_job(spark, data_dir)`` that read the landed tables."""
