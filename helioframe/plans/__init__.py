"""Named jobs over a folder of layer tables; each is ``fn(spark, base_dir) -> DataFrame``."""
