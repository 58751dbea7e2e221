import contextlib
import io

from hirescope.operators.sizing import broadcast_if_small, keys_present


def _plan(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_broadcast_only_below_the_limit(spark):
    small = spark.createDataFrame([(str(i),) for i in range(5)], "job_id string")
    big = spark.range(1000).selectExpr("CAST(id AS STRING) AS job_id")
    assert "BroadcastHashJoin" in _plan(big.join(broadcast_if_small(small, 1000), "job_id"))
    checked = broadcast_if_small(big, 1000)
    assert checked is big


def test_keys_present_same_answer_either_way(spark):
    # made-up ids: repeats and NULLs on both sides
    store = spark.createDataFrame([("1",), ("1",), ("2",), (None,), ("4",)], "job_id string")
    batch = spark.createDataFrame([("1",), ("3",), ("3",), (None,), ("4",)], "job_id string")
    probed = sorted(r[0] for r in keys_present(store, batch).collect())
    shuffled = sorted(r[0] for r in keys_present(store, batch, max_bytes=1).collect())
    assert probed == shuffled == ["1", "4"]
    assert "BroadcastHashJoin" in _plan(keys_present(store, batch))


def test_hot_id_is_combined_before_the_shuffle(spark):
    import datetime as dt

    from hirescope.operators.refine import keep_earliest_per_id
    t0 = dt.datetime(2026, 1, 1)
    # made-up rows: one id holds a third of them, NULL ids another third
    rows = ([("hot", f"title {i}", t0 + dt.timedelta(seconds=i)) for i in range(300)]
            + [(None, f"null {i}", t0 + dt.timedelta(seconds=i)) for i in range(300)]
            + [(str(i), f"other {i}", t0) for i in range(300)])
    df = spark.createDataFrame(rows, "job_id string, job_title string, extracted_at timestamp_ntz")
    kept = keep_earliest_per_id(df.repartition(8))
    got = {r["job_id"]: r["job_title"] for r in kept.collect()}
    assert len(got) == 302 and got["hot"] == "title 0" and got[None] == "null 0"
    plan = _plan(kept)
    # a partial aggregate runs before the exchange on job_id
    before_exchange = plan.split("Exchange hashpartitioning(job_id")[1]
    assert "Aggregate" in before_exchange
