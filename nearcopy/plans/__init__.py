"""Named jobs over a folder of collection tables, each a function of ``(spark, folder)``."""
