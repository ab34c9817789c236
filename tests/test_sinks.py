"""Change logs with snapshots read the same table as a full reduction of the log."""

from pyspark.sql import functions as F

from cartlens.streaming.sinks import ChangeLog


def test_snapshots_do_not_change_what_is_read(spark, scratch):
    plain = ChangeLog(f"{scratch}/plain", ["k"], snapshot_every=0)
    snapped = ChangeLog(f"{scratch}/snapped", ["k"], snapshot_every=2)
    for epoch in range(7):
        rows = [(k, epoch * 10 + k) for k in range(epoch % 3, 5)] + [(None, epoch)]
        batch = spark.createDataFrame(rows, "k int, v int")
        plain.write(batch, epoch)
        snapped.write(batch, epoch)
    # The last epoch runs again, as after a failure, with different rows.
    again = spark.createDataFrame([(1, 999)], "k int, v int")
    plain.write(again, 6)
    snapped.write(again, 6)

    def rows(log):
        return sorted((tuple(r) for r in log.read(spark).collect()), key=lambda t: (t[0] is None, t[0] or 0))

    assert rows(snapped) == rows(plain)
    assert (1, 999) in rows(snapped)
    logged = sorted(r.upto for r in spark.read.parquet(f"{scratch}/snapped_snapshot_log").collect())
    assert set(logged) == {2, 4, 6}
    assert snapped.read(spark).where(F.col("k").isNull()).first().v == 5
