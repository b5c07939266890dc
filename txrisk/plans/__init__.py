"""Jobs: operators composed over a folder of tables, each taking (spark, data_dir)."""
