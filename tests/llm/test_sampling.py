from pyspark.sql.functions import col, explode, lit, nullif, sequence

from tallyboard.llm.sampling import sample_per_label
from tests.compare import assert_rows_equal


def test_heavily_duplicated_labels_return_all_distinct_rows(spark):
    duplicated_df = spark.range(100_000).select(
        (col("id") % 2).alias("label"), (col("id") % 6).alias("value")
    )
    assert_rows_equal(
        sample_per_label(duplicated_df, "label", 5),
        [(value % 2, value) for value in range(6)],
    )


def test_sample_reaches_limit_regardless_of_duplicates_and_partitioning(spark):
    df = spark.range(3000).select(nullif(col("id") % 3, lit(0)).alias("label"), "id")
    sample = [tuple(row) for row in sample_per_label(df, "label", 40).collect()]
    assert sorted(label for label, _ in sample) == [1] * 40 + [2] * 40
    duplicated_df = (
        df.withColumn("copy", explode(sequence(lit(1), lit(30))))
        .drop("copy")
        .repartition(7)
    )
    assert_rows_equal(sample_per_label(duplicated_df, "label", 40), sample)
