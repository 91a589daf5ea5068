"""Jobs and reports configured for an online shop, each exposed as a function of ``(spark, data_dir)``.

``data_dir`` holds the inputs in the layout described by :class:`wakeline.sources.data_folder.DataFolder`. Jobs write
their output to a new directory under ``spark.checkpoint.dir`` and return the result read back from it.
"""
