"""Work that used to fall to one task: equal sort values and deep folder trees."""

from pyspark.sql import functions as F

from cairn.operators.ordering import running_totals


def test_equal_sort_values_spread_over_partitions(spark, monkeypatch):
    rows = spark.range(4000).select(
        "id", F.when(F.col("id") % 10 == 0, F.col("id")).otherwise(777).alias("at"),
        (F.col("id") % 3).alias("weight"))
    kept = []
    monkeypatch.setattr("cairn.operators.ordering.checkpointed",
                        lambda df: kept.append(df.checkpoint()) or kept[-1])
    found = running_totals(rows, ["at"], "weight", "total").collect()
    sizes = [r["count"] for r in kept[0].groupBy("_part").count().collect()]
    assert len(sizes) == 8 and max(sizes) < 2 * 4000 / 8
    # in the order of the totals, times never fall and every row adds its own weight
    found.sort(key=lambda r: (r["at"], r["total"], r["weight"] > 0))
    totals = [r["total"] for r in found]
    assert totals == sorted(totals) and totals[-1] == sum(r["weight"] for r in found)
    for time in (0, 770, 777, 3990):
        assert max(r["total"] for r in found if r["at"] <= time) == sum(
            r["weight"] for r in found if r["at"] <= time)
