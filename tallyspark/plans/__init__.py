"""Reports. Each module holds ``DataFrame -> DataFrame`` report functions and
``<report>_job(spark, data_dir)`` entry points that read the named tables of a data
folder, run the report and, where the report is a file or table, write it."""
