"""Jobs: one function per question or table job, ``job(spark, source, **params) -> DataFrame``."""
