"""Raw texts and their numbers in one written table."""

from paddock import schemas
from paddock.plans import jobs


def test_raw_and_parsed_columns_can_be_written(spark, tmp_path):
    # Made-up results, one of them without a driver code.
    landed = [(2024, 1, "1", "AAA", "Red", "3.0", "1.0", "25.0", "Finished", None),
              (2024, 1, "2", None, "Blue", "12.5", "R", None, "Retired", None)]
    spark.createDataFrame(landed, schemas.RACE_RESULTS).write.parquet(f"{tmp_path}/race_results.parquet")
    before = spark.conf.get("spark.sql.caseSensitive")
    rows = jobs.coerce_result_numbers(spark, str(tmp_path))
    rows.write.parquet(f"{tmp_path}/numbers")
    stored = rows.sparkSession.read.parquet(f"{tmp_path}/numbers")
    assert stored.columns == rows.columns
    assert sorted((tuple(r) for r in stored.collect()), key=str) == [
        (2024, 1, "AAA", "3.0", "1.0", "25.0", 3, 1, 25.0), (2024, 1, None, "12.5", "R", None, 12, 0, 0.0)]
    assert spark.conf.get("spark.sql.caseSensitive") == before
