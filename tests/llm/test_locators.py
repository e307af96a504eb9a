from pyspark.sql.functions import col

from pricecast.llm import locators
from pricecast.llm.locators import locator, join_row_flags, write_batches
from tests.support import assert_rows


def test_batches_read_each_file_once_without_shuffle(
    spark, tmp_path, monkeypatch, setting, plans
):
    monkeypatch.setattr(locators, "BITMAPS_PER_WAVE", 6)
    # A high file open cost forces one partition per file.
    setting("spark.sql.files.openCostInBytes", "1g")
    spark.range(0, 140_000, 1, 4).write.parquet(f"{tmp_path}/rows")
    scan = spark.read.parquet(f"{tmp_path}/rows")
    with_locators = scan.select("id", locator(scan))
    flags = {
        "sparse": col("id") % 101 == 0,
        "border": col("id").between(32_760, 32_775),
    }
    batches = join_row_flags(with_locators, with_locators.withColumns(flags).drop("id"))

    assert (
        len(batches) == 3
        and sum(batch.rdd.getNumPartitions() for batch in batches) == 4
    )
    plans.clear()
    actual = write_batches(batches).drop("locator")
    assert len(plans) == 3 and not any("hashpartitioning" in plan for plan in plans)
    rows = [(n, n % 101 == 0, 32_760 <= n <= 32_775) for n in range(140_000)]
    assert_rows(actual, [row for row in rows if any(row[1:])])
