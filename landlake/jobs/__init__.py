"""Ready-made jobs over a folder of tables.

Each job takes ``(spark, data_dir)``, reads the Parquet tables it needs from
``data_dir/<table>.parquet`` and returns the result DataFrame.  Jobs that
write (lake, index, crawl state, message folders) do so under the session's
shared working folder and return what they wrote, read back.
"""
