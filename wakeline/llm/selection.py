"""Select full document rows using keys computed on narrow tables."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, xxhash64


def select_one_row_per_identity(
    docs: DataFrame, identity: Column, selected_keys: DataFrame
) -> DataFrame:
    """Return one unmodified row of ``docs`` for each ``identity`` struct in the single-column ``selected_keys``.

    Struct fields use null-safe equality, and ties are broken deterministically. Full rows are shuffled only once.
    """
    keyed = docs.select(identity.alias("identity"), struct("*").alias("row"))
    matched = keyed.join(selected_keys.toDF("identity"), "identity", "left_semi")
    row_number = F.row_number().over(
        Window.partitionBy("identity").orderBy(xxhash64(col("row").cast("string")))
    )
    return matched.withColumn("place", row_number).filter("place = 1").select("row.*")
